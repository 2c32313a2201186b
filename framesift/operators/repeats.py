"""Footage that several uploads share, found without comparing frames one by one.

Frames are reduced to runs of identical pictures, so a still scene of any length is one row.  A shared stretch either lies
within one run of both uploads, or holds a change of picture that both make at the same place.  Only the first and the last
shared change of a stretch leave the join: the others have the same change before and after them on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_FRAMES = 14


def picture_runs(frames: DataFrame) -> DataFrame:
    """Runs of consecutive identical frames: ``upload_id, start, n, picture``; a missing frame ends a run.

    ``frames`` holds unique ``(upload_id, frame_idx)`` with ``picture``, a digest.  One upload is one recording: its narrow
    rows are sorted together, and spill where they don't fit.
    """
    order = Window.partitionBy("upload_id").orderBy("frame_idx")
    goes_on = (F.lag("frame_idx").over(order) == F.col("frame_idx") - 1) & (F.lag("picture").over(order) == F.col("picture"))
    numbered = frames.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
    return (numbered.groupBy("upload_id", "run")
            .agg(F.min("frame_idx").alias("start"), F.count("*").alias("n"), F.first("picture").alias("picture")).drop("run"))


def _within_one_run(runs: DataFrame, min_frames: int) -> DataFrame:
    """Stretches of a single picture.  Of each upload's runs of a picture, only those longer than all earlier ones matter."""
    earlier = Window.partitionBy("upload_id", "picture").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    longer = (runs.filter(F.col("n") >= min_frames).withColumn("longest", F.max("n").over(earlier))
              .filter(F.col("longest").isNull() | (F.col("n") > F.col("longest"))))
    a, b = longer.alias("a"), longer.alias("b")
    return (a.join(b, (F.col("a.picture") == F.col("b.picture")) & (F.col("a.upload_id") < F.col("b.upload_id")))
            .select(F.col("a.upload_id").alias("upload_a"), F.col("b.upload_id").alias("upload_b"),
                    F.least("a.n", "b.n").alias("n_frames"), F.col("a.start").alias("start_a"), F.col("b.start").alias("start_b")))


def _across_changes(runs: DataFrame, min_frames: int) -> DataFrame:
    """Stretches with at least one change of picture, each as long as it can be."""
    order = Window.partitionBy("upload_id").orderBy("start")
    joined = F.coalesce(F.lag("start").over(order) + F.lag("n").over(order) == F.col("start"), F.lit(False))
    changes = (runs.withColumns({"joined": joined, "old": F.lag("picture").over(order), "n_old": F.lag("n").over(order)})
               .withColumns({
                   "came": F.when(F.lag("joined").over(order), F.struct(F.lag("old").over(order), "n_old")),
                   "goes": F.when(F.lead("joined").over(order), F.struct(F.lead("picture").over(order), "n"))})
               .filter("joined").drop("joined"))
    a, b = changes.alias("a"), changes.alias("b")
    same = lambda c: F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(False))
    before, after = F.least("a.n_old", "b.n_old"), F.least("a.n", "b.n")
    inside = same("came") & same("goes")
    short = ~same("came") & ~same("goes") & (before + after < min_frames)
    ends = a.join(b, (F.col("a.old") == F.col("b.old")) & (F.col("a.picture") == F.col("b.picture"))
                  & (F.col("a.upload_id") < F.col("b.upload_id")) & ~inside & ~short).select(
        F.col("a.upload_id").alias("upload_a"), F.col("b.upload_id").alias("upload_b"),
        F.col("a.start").alias("at"), (F.col("a.start") - F.col("b.start")).alias("shift"),
        before.alias("before"), after.alias("after"), (~same("came")).alias("first"), (~same("goes")).alias("last"))
    along = Window.partitionBy("upload_a", "upload_b", "shift").orderBy("at")
    stop = F.when(F.col("last"), F.col("at") + F.col("after")).otherwise(F.lead(F.col("at") + F.col("after")).over(along))
    start = F.col("at") - F.col("before")
    return (ends.withColumn("stop", stop).filter("first")
            .select("upload_a", "upload_b", (F.col("stop") - start).alias("n_frames"), start.alias("start_a"),
                    (start - F.col("shift")).alias("start_b")))


def repeated_footage(frames: DataFrame, min_frames: int = MIN_FRAMES) -> DataFrame:
    """Pairs of uploads and their longest shared stretch: ``upload_a, upload_b, n_frames, start_a, start_b``.

    A stretch is a row of consecutive frames of either upload whose pictures agree one by one; it may start at different
    frame numbers.  Pairs have ``upload_a < upload_b`` and share at least ``min_frames``; of equally long stretches the one
    with the smallest ``start_a``, then ``start_b``, is given.  ``frames``: see ``picture_runs``.
    """
    runs = picture_runs(frames)
    found = _within_one_run(runs, min_frames).unionByName(_across_changes(runs, min_frames)).filter(F.col("n_frames") >= min_frames)
    best = F.min(F.struct((-F.col("n_frames")).alias("order"), "start_a", "start_b")).alias("best")
    return found.groupBy("upload_a", "upload_b").agg(best).select(
        "upload_a", "upload_b", (-F.col("best.order")).alias("n_frames"), "best.start_a", "best.start_b")
