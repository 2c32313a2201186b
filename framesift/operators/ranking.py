"""Ranking, top-k and greedy non-maximum suppression of detections.

Detections of one frame are the output of one network call, which emits a
bounded number of boxes (at most a few hundred).  Suppression therefore
gathers one frame's (or one frame-and-class's) boxes into an array and runs
the greedy pass with Spark's higher-order functions, JVM-side, in the task
that owns the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesift.functions.columns import iou_struct, score_above

BOX_FIELDS = ("x1", "y1", "x2", "y2")


def _score_order():
    return [F.col("score").desc(), F.col("det_id").asc()]


def top_k_detections(dets: DataFrame, k: int = 100, min_score: float = 0.01, per_class: bool = False,
                     key: str = "image_id") -> DataFrame:
    """Best ``k`` detections per frame (or per frame and class) above ``min_score``.

    Ranked by score descending, then det_id, class and box ascending; ``rank``
    is 1, 2, 3, ... without gaps.  ``row_number() <= k`` plans as a
    group limit, which trims each partition before the shuffle.
    """
    parts = [key, "class_id"] if per_class else [key]
    order = _score_order() + [F.col(c).asc() for c in ("class_id",) + BOX_FIELDS if c in dets.columns]
    w = Window.partitionBy(*parts).orderBy(*order)
    cand = dets.filter(score_above("score", min_score))
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def suppress_overlaps(dets: DataFrame, iou_threshold: float = 0.5, per_class: bool = False,
                      key: str = "image_id") -> DataFrame:
    """Greedy NMS: visit boxes by score descending (ties by det_id); keep a box
    unless its IoU with an already kept box exceeds the threshold.

    Suppressed boxes never suppress others.  NaN scores are dropped; an
    inverted box or zero union has no IoU and is never suppressed by it.
    Returns the kept rows with their original columns.
    """
    parts = [key, "class_id"] if per_class else [key]
    fields = [c for c in dets.columns if c not in parts]
    cand = dets.filter(~F.isnan("score"))
    # Sort key first: -score ascending is score descending; det_id breaks ties.
    packed = F.struct((-F.col("score")).alias("_neg"), *[F.col(c) for c in fields])
    grouped = cand.groupBy(*parts).agg(F.sort_array(F.collect_list(packed)).alias("_boxes"))
    empty = F.array().cast(grouped.schema["_boxes"].dataType)
    kept = F.aggregate(
        "_boxes", empty,
        lambda acc, b: F.when(F.exists(acc, lambda k: iou_struct(k, b) > F.lit(iou_threshold)), acc)
        .otherwise(F.concat(acc, F.array(b))))
    return (grouped.select(*parts, F.explode(kept).alias("_b"))
            .select(*parts, *[F.col(f"_b.{c}").alias(c) for c in fields]))


def keep_apart(boxes: DataFrame, column: str, max_iou: float = 0.5) -> F.Column:
    """Those structs of an array column (with ``x1, y1, x2, y2``), in order, whose IoU with none kept before is above ``max_iou``."""
    none = F.array().cast(boxes.schema[column].dataType)
    covered = lambda kept, b: F.exists(kept, lambda k: F.coalesce(iou_struct(k, b) > F.lit(max_iou), F.lit(False)))
    return F.aggregate(column, none, lambda kept, b: F.when(covered(kept, b), kept).otherwise(F.concat(kept, F.array(b))))


def postprocess_candidates(dets: DataFrame, min_score: float = 0.01, per_class_k: int = 100,
                           iou_threshold: float = 0.6, final_k: int = 100, background: int = 0,
                           key: str = "image_id") -> DataFrame:
    """Detection-output post-processing of a vehicle model.

    Drops the background class, keeps each class's best ``per_class_k``
    above ``min_score``, suppresses per class, then keeps the best
    ``final_k`` of the frame, ranked 1..n by score and det_id.
    """
    cand = dets.filter(F.col("class_id") != background)
    best = top_k_detections(cand, per_class_k, min_score, per_class=True, key=key).drop("rank")
    kept = suppress_overlaps(best, iou_threshold, per_class=True, key=key)
    w = Window.partitionBy(key).orderBy(*_score_order(), F.col("class_id").asc())
    return kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= final_k)
