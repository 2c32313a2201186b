"""Training-data operators for the plate-corner network.

* ``encode_targets`` turns labelled plate quadrilaterals into the network's
  target grid (positive cells with corner offsets), in column expressions.
* ``detection_loss`` scores recorded network output against such targets
  with the corner-L1-plus-log loss, as a join and a grouped sum.
* ``sample_batches`` draws reproducible training batches with replacement.

A grid is at most (dim / stride)^2 cells per shape, so exploding candidate
cells is bounded per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import iou
from framesift.functions.joins import join_checked
from framesift.operators.plates import corner_offsets
from framesift.operators.running import running_totals

TARGET_DIM = 208
TARGET_STRIDE = 16
# Probabilities are clipped to this range before taking logarithms.
LOG_CLIP = 1e-9


def _cells(lo, hi):
    """Integers lo .. hi-1 as an array (empty when hi <= lo)."""
    return F.when(hi > lo, F.sequence(lo, hi - 1)).otherwise(F.array().cast("array<int>"))


def encode_targets(shapes: DataFrame, dim=TARGET_DIM, stride: int = TARGET_STRIDE) -> DataFrame:
    """Positive target cells of 4-point shapes: ``cell_y, cell_x, obj, corners``.

    ``dim`` is a number or a column (per-row input size).  With
    ``n = dim / stride`` cells a side and ``side = (dim + 40) / 2 / stride``:
    candidate cells span the label's bounding box (clipped to [0, 1]); a cell
    is positive when the label box re-centred on it has IoU > 0.5 with the
    original.  Corners are ``(p * n - (cell + 0.5)) / side``, x and y
    interleaved in point order.  Other columns of ``shapes`` are kept.
    """
    d = F.col(dim).cast("double") if isinstance(dim, str) else F.lit(float(dim))
    n = d / F.lit(float(stride))
    side = (d + 40.0) / 2.0 / F.lit(float(stride))
    quads = shapes.filter(F.size("pts") == 4)
    xs = F.transform("pts", lambda p: p["x"])
    ys = F.transform("pts", lambda p: p["y"])
    boxed = quads.withColumns({"_n": n, "_side": side,
                               "_tlx": F.array_min(xs), "_tly": F.array_min(ys),
                               "_brx": F.array_max(xs), "_bry": F.array_max(ys)})
    span = lambda lo, hi: _cells(F.floor(F.greatest(F.col(lo), F.lit(0.0)) * F.col("_n")).cast("int"),
                                 F.ceil(F.least(F.col(hi), F.lit(1.0)) * F.col("_n")).cast("int"))
    cand = (boxed.withColumn("cell_y", F.explode(span("_tly", "_bry")))
            .withColumn("cell_x", F.explode(span("_tlx", "_brx"))))
    w = F.col("_brx") - F.col("_tlx")
    h = F.col("_bry") - F.col("_tly")
    ccx = (F.col("cell_x") + 0.5) / F.col("_n")
    ccy = (F.col("cell_y") + 0.5) / F.col("_n")
    overlap = iou("_tlx", "_tly", "_brx", "_bry", ccx - w / 2, ccy - h / 2, ccx + w / 2, ccy + h / 2)
    positive = cand.filter(overlap > 0.5)
    corners = F.flatten(F.transform("pts", lambda p: F.array(
        ((p["x"] * F.col("_n") - (F.col("cell_x") + 0.5)) / F.col("_side")).cast("float"),
        ((p["y"] * F.col("_n") - (F.col("cell_y") + 0.5)) / F.col("_side")).cast("float"))))
    out = positive.withColumns({"obj": F.lit(1.0).cast("float"), "corners": corners})
    return out.drop("_n", "_side", "_tlx", "_tly", "_brx", "_bry")


def first_quads(shapes: DataFrame, key: str = "image_id") -> DataFrame:
    """Each image's first 4-point shape (smallest ``shape_id``)."""
    quads = shapes.filter(F.size("pts") == 4)
    first = F.min_by(F.struct("shape_id", "pts"), F.col("shape_id")).alias("_s")
    return quads.groupBy(key).agg(first).select(key, "_s.shape_id", "_s.pts")


def detection_loss(cells: DataFrame, targets: DataFrame, keys=("image_id", "det_id")) -> DataFrame:
    """Per region: ``n_positive`` target cells and the summed training loss.

    ``cells`` are the network's cells (``p_obj, p_bg, affine``); ``targets``
    the positive cells (``corners``) per region key.  Cells without a target
    are negatives: ``loss = sum(obj * L1(corners, q) - obj * ln(p_obj)
    - (1 - obj) * ln(p_bg))`` with probabilities clipped to [1e-9, 1].
    """
    k = list(keys) + ["cell_y", "cell_x"]
    joined = cells.join(targets.select(*k, "corners"), k, "left")
    q = [c for pair in corner_offsets(F.col("affine")) for c in pair]
    l1 = sum(F.abs(F.col("corners").getItem(i).cast("double") - q[i]) for i in range(8))
    clip = lambda p: F.least(F.greatest(F.col(p).cast("double"), F.lit(LOG_CLIP)), F.lit(1.0))
    positive = F.col("corners").isNotNull()
    cell_loss = F.when(positive, l1 - F.log(clip("p_obj"))).otherwise(-F.log(clip("p_bg")))
    return joined.groupBy(*keys).agg(F.count_if(positive).alias("n_positive"), F.sum(cell_loss).alias("loss"))


def sample_batches(samples: DataFrame, n_batches: int, size: int, seed: int, key: str = "image_id") -> DataFrame:
    """``n_batches x size`` draws, uniform with replacement, of ``key`` values.

    Samples get a dense index in ``key`` order, so the draw depends only on
    the seed and the set of samples, never on partitioning.  Draw ``i`` picks index
    ``pmod(xxhash64(seed, i), N)``.
    """
    spark = samples.sparkSession
    ordered = samples.select(key).distinct().withColumn("_all", F.lit(0))
    indexed = running_totals(ordered, ["_all"], [F.col(key).asc()], {"_idx": F.lit(1)}).select(key, (F.col("_idx") - 1).alias("_idx"))
    n = indexed.count()
    if n == 0:
        return spark.createDataFrame([], f"batch_no int, slot int, {key} long")
    draws = spark.range(n_batches * size).select(
        (F.col("id") / size).cast("int").alias("batch_no"), F.pmod(F.col("id"), F.lit(size)).cast("int").alias("slot"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(n)).alias("_idx"))
    return join_checked(indexed, draws, "_idx", "inner", n_batches * size).select("batch_no", "slot", key)
