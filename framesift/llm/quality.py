"""Text quality by a byte-level convolutional network in NumPy.

Filters over eight bytes slide over the whole text.  Overlapping chunks each keep a
filter's strongest response; the mean and the maximum over the chunks make one probability.
Each byte carries one more bit: whether it lies in a stretch that repeats the text just before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.llm.batches import append_columns, texts_of
from framesift.llm.language_id import held_out

WIDTH, STRIDE, FILTERS = 8, 4, 16
CHUNK, HOP = 128, 64  # filter places in a chunk, and from one chunk to the next
PERIODS = range(3, 25)
SLICE = 1 << 20
DOCS_PER_LABEL = 1500  # expected size of the fitting sample
EPOCHS, BATCH, RATE = 14, 64, 0.01


def symbols(text: bytes) -> np.ndarray:
    """Bytes, plus 256 where the last eight equal the eight some 3 to 24 bytes before.

    Zero bytes follow up to a whole stride, so that the filters reach the last byte.
    """
    data = np.frombuffer(text.ljust(max(WIDTH, -(-len(text) // STRIDE) * STRIDE), b"\0"), np.uint8)
    eights = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), 0, (1,))
    again = np.zeros(len(data), bool)
    for p in PERIODS:
        if len(eights) > p:
            again[p + 7:] |= eights[p:] == eights[:-p]
    return data + again.astype(np.uint16) * np.uint16(256)


def chunks(places: int) -> np.ndarray:
    """Places of each overlapping chunk; the last one is filled up with the last place."""
    starts = np.arange(0, max(1, places - CHUNK + HOP), HOP)
    return np.minimum(starts[:, None] + np.arange(CHUNK), places - 1)


@dataclass
class QualityNet:
    filters: np.ndarray  # (WIDTH, 512, FILTERS)
    bias: np.ndarray
    weights: np.ndarray  # of the chunks' means and maxima
    offset: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        places = (len(data) - WIDTH) // STRIDE + 1
        out = np.zeros((places, FILTERS), np.float32)
        for k in range(WIDTH):
            out += self.filters[k].take(data[k:k + places * STRIDE:STRIDE][:places], 0)
        return out

    def score(self, text: str) -> float:
        """Probability that the text is good; memory is bounded however long it is."""
        data = text.encode("utf-8", "replace")
        total, most, n = np.zeros(FILTERS), np.zeros(FILTERS), 0
        for start in range(0, max(1, len(data)), SLICE):
            found = self.responses(symbols(data[start:start + SLICE + WIDTH * PERIODS.stop]))
            pooled = np.maximum(found[chunks(len(found))].max(1) + self.bias, 0)
            total, most, n = total + pooled.sum(0), np.maximum(most, pooled.max(0)), n + len(pooled)
        return float(1 / (1 + np.exp(-np.clip(self.weights @ np.r_[total / n, most] + self.offset, -30, 30))))


def fit_net(texts: list[str], labels: np.ndarray, seed: int = 1) -> QualityNet:
    """Adam on the log-loss, both labels weighted alike."""
    rng = np.random.default_rng(seed)
    net = QualityNet(rng.normal(0, 0.1, (WIDTH, 512, FILTERS)).astype(np.float32), np.zeros(FILTERS),
                     rng.normal(0, 0.3, 2 * FILTERS), 0.0)
    if not len(texts) or labels.min() == labels.max():
        net.weights[:] = 0
        net.offset = 4.0 * (2 * float(labels[0]) - 1) if len(texts) else 0.0
        return net
    data = [symbols(t.encode("utf-8", "replace")) for t in texts]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    values = {"filters": net.filters, "bias": net.bias, "weights": net.weights, "offset": np.zeros(1)}
    first, second, step = ({k: np.zeros_like(v) for k, v in values.items()} for _ in range(2)), None, 0
    first, second = first
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), BATCH):
            grads = {k: np.zeros_like(v) for k, v in values.items()}
            rows = order[begin:begin + BATCH]
            for i in rows:
                found = net.responses(data[i])
                where = chunks(len(found))
                inside = found[where]
                top = inside.argmax(1)
                pooled = np.take_along_axis(inside, top[:, None], 1)[:, 0] + net.bias
                active = np.maximum(pooled, 0)
                largest = active.argmax(0)
                features = np.r_[active.mean(0), active[largest, np.arange(FILTERS)]]
                chance = 1 / (1 + np.exp(-np.clip(net.weights @ features + values["offset"][0], -30, 30)))
                slope = (chance - labels[i]) * weight[i] / len(rows)
                grads["weights"] += slope * features
                grads["offset"] += slope
                back = np.tile(slope * net.weights[:FILTERS] / len(active), (len(active), 1))
                back[largest, np.arange(FILTERS)] += slope * net.weights[FILTERS:]
                back *= pooled > 0
                grads["bias"] += back.sum(0)
                at = np.take_along_axis(where, top, 1) * STRIDE
                column = np.broadcast_to(np.arange(FILTERS), at.shape)
                for k in range(WIDTH):
                    np.add.at(grads["filters"][k], (data[i][at + k], column), back)
            step += 1
            rate = RATE * (1 - epoch / EPOCHS) + 1e-3
            for k, v in values.items():
                first[k] += 0.1 * (grads[k] - first[k])
                second[k] += 0.01 * (grads[k] ** 2 - second[k])
                v -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    net.offset = float(values["offset"][0])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL) -> QualityNet:
    """A network from the documents that have a ``quality`` of 0 or 1.

    Fits on about ``docs_per_label`` whole texts of each label, chosen by a hash of their doc_id,
    so that time and memory of the fit don't follow the table's size.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = {r.quality: r["count"] for r in marked.groupBy("quality").count().collect()}
    share = [int((1 << 30) * min(1.0, docs_per_label / sizes.get(q, 1))) for q in (0, 1)]
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.when(F.col("quality") == 0, share[0]).otherwise(share[1]))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    return fit_net([t or "" for t in rows.column("text").to_pylist()], rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, net: QualityNet, keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that the whole text is good; null and empty texts count as eight zero bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def each():
        score = shared.value.score
        return lambda batch: [pa.array(map(score, texts_of(batch)), pa.float64())]

    return append_columns(docs, each, "score double", keep)


def predicted_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Every document's score and whether it passes, by a network fitted on labels that aren't held out."""
    net = fit_quality(docs, labels.where(~held_out()))
    scored = score_quality(docs.select("doc_id", "text", held_out().alias("held_out")), net, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
