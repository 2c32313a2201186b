"""Data-parallel training of a plate-corner model with the corner-plus-log loss.

The model scores every 16 x 16 cell of a square sample: two logits (plate,
background) and six affine terms that place the plate's corners relative to
the cell, each a linear function of the cell's gray pixels and a bias.  The
loss per sample is that of ``training.detection_loss``: the corner L1 on
target cells plus the log loss of both classes.

Each step is one Spark job: the weights (a few thousand numbers) are
broadcast, every task sums its samples' loss and gradients in NumPy, and
Spark adds the per-task sums by parameter index with partial aggregation.
Only that fixed-size vector reaches the driver, which takes an Adam step.
The training table is checkpointed once, so steps never repeat the
augmentation that produced it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.operators.plates import UNIT_CORNERS
from framesift.operators.training import LOG_CLIP

CELL = 16
N_FEATURES = CELL * CELL + 1
OUTPUTS = ("plate_logit", "background_logit", "a0", "a1", "a2", "a3", "a4", "a5")
_U = np.array([u for u, _ in UNIT_CORNERS])
_V = np.array([v for _, v in UNIT_CORNERS])


def cell_features(gray: np.ndarray) -> np.ndarray:
    """``(cells, 257)``: each cell's pixels scaled to [0, 1] plus a bias, row-major cell order."""
    n_y, n_x = gray.shape[0] // CELL, gray.shape[1] // CELL
    cells = gray[: n_y * CELL, : n_x * CELL].reshape(n_y, CELL, n_x, CELL).transpose(0, 2, 1, 3)
    flat = cells.reshape(n_y * n_x, CELL * CELL).astype(np.float64) / 255.0
    return np.hstack([flat, np.ones((flat.shape[0], 1))])


def loss_and_grad(weights: np.ndarray, features: np.ndarray, obj: np.ndarray, corners: np.ndarray):
    """Loss and gradient (same shape as ``weights``, 8 x 257) of one sample.

    ``obj`` marks target cells; ``corners`` holds their 8 interleaved corner
    values (anything for other cells).
    """
    z = features @ weights[:2].T
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    y = np.stack([obj, 1 - obj], axis=1)
    a = features @ weights[2:].T
    a0p, a4p = np.maximum(a[:, 0], 0), np.maximum(a[:, 4], 0)
    qx = a0p[:, None] * _U + a[:, 1:2] * _V + a[:, 2:3]
    qy = a[:, 3:4] * _U + a4p[:, None] * _V + a[:, 5:6]
    dx, dy = qx - corners[:, 0::2], qy - corners[:, 1::2]
    clip = lambda x: np.clip(x, LOG_CLIP, 1.0)
    loss = float((obj * (np.abs(dx).sum(1) + np.abs(dy).sum(1)) - obj * np.log(clip(p[:, 0]))
                  - (1 - obj) * np.log(clip(p[:, 1]))).sum())
    sx, sy = np.sign(dx) * obj[:, None], np.sign(dy) * obj[:, None]
    ga = np.stack([(sx * _U).sum(1) * (a[:, 0] > 0), (sx * _V).sum(1), sx.sum(1),
                   (sy * _U).sum(1), (sy * _V).sum(1) * (a[:, 4] > 0), sy.sum(1)], axis=1)
    grad = np.vstack([(p - y).T @ features, ga.T @ features])
    return loss, grad


def sample_arrays(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, target flags and corners of one training row (``dim, n_channels, data, targets``)."""
    dim, c = row["dim"], row["n_channels"]
    img = np.frombuffer(row["data"], np.uint8).reshape(dim, dim, c).astype(np.float64).mean(axis=2)
    feats = cell_features(img)
    n = dim // CELL
    obj = np.zeros(feats.shape[0])
    corners = np.zeros((feats.shape[0], 8))
    for t in row["targets"] or []:
        k = t["cell_y"] * n + t["cell_x"]
        obj[k] = 1.0
        corners[k] = t["corners"]
    return feats, obj, corners


def _gradient_sums(table: DataFrame, weights: np.ndarray) -> tuple[float, int, np.ndarray]:
    spark = table.sparkSession
    shared = spark.sparkContext.broadcast(weights)

    def run(batches):
        w = shared.value
        total, count, grad = 0.0, 0, np.zeros_like(w)
        for batch in batches:
            for row in batch.to_pylist():
                loss, g = loss_and_grad(w, *sample_arrays(row))
                total += loss
                count += 1
                grad += g
        values = np.concatenate([[total, count], grad.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(values.size, dtype=np.int32)), pa.array(values)],
                                         names=["idx", "value"])

    parts = table.select("dim", "n_channels", "data", "targets").mapInArrow(run, "idx int, value double")
    sums = parts.groupBy("idx").agg(F.sum("value").alias("value")).collect()
    shared.unpersist()
    values = np.zeros(2 + weights.size)
    for r in sums:
        values[r.idx] = r.value
    return values[0], int(values[1]), values[2:].reshape(weights.shape)


@dataclass
class TrainedModel:
    weights: np.ndarray        # (8, 257): rows in OUTPUTS order
    losses: list[float]        # mean loss per sample before each step


def train(table: DataFrame, steps: int = 10, learning_rate: float = 0.01, seed: int = 0) -> TrainedModel:
    """Adam on the mean per-sample loss over ``table`` (``dim, n_channels, data, targets``)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0, 0.01, (len(OUTPUTS), N_FEATURES))
    m, v = np.zeros_like(w), np.zeros_like(w)
    b1, b2, eps = 0.9, 0.999, 1e-8
    losses = []
    for step in range(1, steps + 1):
        total, count, grad = _gradient_sums(table, w)
        if count == 0:
            break
        losses.append(total / count)
        g = grad / count
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        w = w - learning_rate * (m / (1 - b1 ** step)) / (np.sqrt(v / (1 - b2 ** step)) + eps)
    return TrainedModel(w, losses)


def training_table(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Augmented samples with their positive target cells as an array column."""
    keys = ["image_id", "shape_id", "copy"]
    per = targets.groupBy(*keys).agg(F.collect_list(F.struct("cell_y", "cell_x", "corners")).alias("targets"))
    return samples.join(per, keys, "left")


def model_table(spark, model: TrainedModel) -> DataFrame:
    """The trained weights as rows ``output, weights, final_loss, steps``."""
    final = float(model.losses[-1]) if model.losses else None
    rows = [(name, [float(x) for x in model.weights[i]], final, len(model.losses)) for i, name in enumerate(OUTPUTS)]
    return spark.createDataFrame(rows, "output string, weights array<double>, final_loss double, steps int")
