"""What detecting only every s-th frame saves and costs, to choose the keyframe stride."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesift.operators.detect import BrightPlateDetector, run_detector
from framesift.operators.timeline import BAG_SIZE
from framesift.operators.verdicts import fill_gaps, positive_frames, resolve_verdicts
from framesift.plans.archive_jobs import archive_frames_for_search
from framesift.plans.plate_frames import hash_frames, unique_frames
from framesift.session import checkpoint_dir
from framesift.sources.tables import ROW_ADDRESS, rows_at

STRIDES = (1, 2, 3, 4, 6, 12)


def compare_strides(frames: DataFrame, detector, strides=STRIDES, order_key: str | None = None) -> DataFrame:
    """Per ``video_id`` and ``stride``: detector calls, and how the listed plate frames differ from those that show a plate.

    ``frames`` are as for ``plate_frames``, with row addresses.  The detector runs once per distinct payload, whatever the number
    of strides; each stride then only resolves keys and verdicts.  A payload that is no image shows no plate.
    """
    checkpoint_dir(frames.sparkSession)
    keys = unique_frames(hash_frames(frames, "video_id", order_key), "video_id", order_key).checkpoint(eager=True)
    picked = keys.groupBy("sha1").agg(F.min(F.struct(*ROW_ADDRESS)).alias("_r")).select("sha1", "_r.*").checkpoint(eager=True)
    verdicts = run_detector(rows_at(frames.select("payload", *ROW_ADDRESS), picked), detector).select(
        "sha1", F.coalesce("has_plate", F.lit(False)).alias("det"))
    known = (keys.select("video_id", "bag_idx", "frame_idx", "sha1").join(verdicts, "sha1")
             .withColumn("cached", F.lit(None).cast("boolean")).checkpoint(eager=True))

    def listed(stride: int) -> DataFrame:
        resolved = resolve_verdicts(known, stride=stride, size=BAG_SIZE)
        return fill_gaps(positive_frames(resolved), max_gap=2 * stride + 1).select("video_id", "frame_idx", F.lit(stride).alias("stride"))

    truth = known.select("video_id", "frame_idx", F.col("det").alias("shown"))
    found = reduce(DataFrame.unionByName, map(listed, strides)).join(truth, ["video_id", "frame_idx"], "left")
    found = found.groupBy("video_id", "stride").agg(
        F.count("*").alias("n_listed"), F.count_if(F.col("shown")).alias("n_hit"), F.count_if(~F.col("shown")).alias("n_wrong"),
        F.count_if(F.col("shown").isNull()).alias("n_absent"))
    stride = F.explode(F.array(*map(F.lit, strides))).alias("stride")
    totals = known.groupBy("video_id").agg(F.count("*").alias("n_frames"), F.count_if(F.col("det")).alias("n_true"))
    calls = (known.select("video_id", "sha1", "frame_idx", stride).filter(F.pmod("frame_idx", "stride") == 0)
             .select("video_id", "stride", "sha1").distinct().groupBy("video_id", "stride").agg(F.count("*").alias("n_detector_calls")))
    both = (totals.select("*", stride).join(calls, ["video_id", "stride"], "left").join(found, ["video_id", "stride"], "left")
            .fillna(0, ["n_detector_calls", "n_listed", "n_hit", "n_wrong", "n_absent"]))
    return both.select("video_id", "stride", "n_frames", "n_true", "n_detector_calls", "n_listed",
                       (F.col("n_true") - F.col("n_hit")).alias("n_missed"), "n_wrong", "n_absent")


def compare_keyframe_strides(spark: SparkSession, base: str) -> DataFrame:
    """Strides 1 to 12 compared on every archived video."""
    return compare_strides(archive_frames_for_search(spark, base), BrightPlateDetector(), order_key="image_id")
