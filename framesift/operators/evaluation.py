"""Measuring a detector against annotated boxes.

Predictions are matched with labels image by image, greedily by score; an
image's boxes are bounded by a network's output, so this runs in array
expressions.  Precision along the ranking needs running counts over all
predictions of a class, and one class may hold most rows: those counts are
added up across partitions (``operators.running``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import iou_struct
from framesift.operators.running import running_totals

BOX = ("x1", "y1", "x2", "y2")


def match_labels(predictions: DataFrame, labels: DataFrame, min_iou: float = 0.5,
                 keys: tuple[str, ...] = ("image_id", "class_id")) -> DataFrame:
    """``predictions`` with ``hit``: whether each one takes a label of its image and class.

    By descending score (then ``det_id`` and box), a prediction takes the free label of highest IoU, ties going to the
    smaller ``det_id``, if that IoU is above ``min_iou``.  Both sides hold ``keys, det_id, x1, y1, x2, y2``.
    """
    guess = F.struct((-F.col("score")).alias("_neg"), "det_id", *BOX, "score")
    guesses = predictions.groupBy(*keys).agg(F.sort_array(F.collect_list(guess)).alias("_guesses"))
    truths = labels.groupBy(*keys).agg(F.collect_list(F.struct("det_id", *BOX)).alias("_truths"))
    start = F.struct(F.array().cast("array<int>").alias("taken"), F.array().cast("array<boolean>").alias("hits"))

    def take(state, box):
        near = F.transform("_truths", lambda t: F.struct(iou_struct(t, box).alias("iou"), (-t["det_id"]).alias("label")))
        best = F.array_max(F.filter(near, lambda c: (c["iou"] > min_iou) & ~F.array_contains(state["taken"], c["label"])))
        found = F.filter(F.array(best["label"]), lambda label: label.isNotNull())
        return F.struct(F.concat(state["taken"], found).alias("taken"),
                        F.concat(state["hits"], F.array(F.size(found) > 0)).alias("hits"))

    matched = guesses.join(truths, list(keys), "left").withColumn(
        "_hits", F.when(F.col("_truths").isNotNull(), F.aggregate("_guesses", start, take)["hits"]))
    rows = matched.select(*keys, F.posexplode("_guesses").alias("_at", "_g"), "_hits")
    hit = F.coalesce(F.get("_hits", F.col("_at")), F.lit(False))
    return rows.select(*keys, *[F.col(f"_g.{c}").alias(c) for c in ("det_id", "score", *BOX)], hit.alias("hit"))


def evaluate_classes(predictions: DataFrame, labels: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """Per class: labels, predictions, hits, precision, recall and average precision.

    Average precision adds up the precision at every hit, in order of score, over the number of labels.  Predictions
    with a NaN score are left out.  A ratio without a denominator is null.
    """
    matched = match_labels(predictions.filter(~F.isnan("score")), labels, min_iou)
    order = [F.col("score").desc(), *[F.col(c).asc() for c in ("image_id", "det_id", *BOX)]]
    ranked = running_totals(matched, ["class_id"], order, {"seen": F.lit(1), "hits": F.col("hit").cast("long")})
    found = ranked.groupBy("class_id").agg(
        F.count("*").alias("n_predictions"), F.count_if(F.col("hit")).alias("n_hits"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("hits") / F.col("seen"))), F.lit(0.0)).alias("_precisions"))
    wanted = labels.groupBy("class_id").agg(F.count("*").alias("n_labels"))
    both = wanted.join(found, "class_id", "full").fillna(0, ["n_labels", "n_predictions", "n_hits", "_precisions"])
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b))
    return both.select("class_id", "n_labels", "n_predictions", "n_hits", ratio("n_hits", "n_predictions").alias("precision"),
                       ratio("n_hits", "n_labels").alias("recall"), ratio("_precisions", "n_labels").alias("average_precision"))
