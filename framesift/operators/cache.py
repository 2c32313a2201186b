"""The verdict cache: detector verdicts keyed by frame content hash.

The cache is an append-only table ``(detector_id, sha1, has_plate, run_id)``.
Its current state — the *snapshot* — is, per hash, the verdict of the latest
run; when that run stored both verdicts, true wins.  Memoising by content
means static scenes and re-uploads never reach the detector twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import file_name, is_sha1

DEFAULT_DETECTOR_ID = "plate-2stage-v1"


def _latest(cache: DataFrame, keys: list[str]) -> DataFrame:
    # max(struct(run_id, has_plate)) picks the largest run and, within it,
    # true over false; it aggregates partially before the shuffle.
    best = F.max(F.struct(F.col("run_id"), F.col("has_plate"))).alias("_best")
    return (cache.groupBy(*keys).agg(best)
            .select(*keys, F.col("_best.has_plate").alias("has_plate"),
                    F.col("_best.run_id").alias("run_id")))


def cache_snapshot(cache: DataFrame, detector_id: str = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Current verdict per valid hash of one detector: ``sha1, has_plate, run_id``."""
    rows = cache.filter((F.col("detector_id") == F.lit(detector_id)) & is_sha1("sha1"))
    return _latest(rows.select("sha1", "run_id", "has_plate"), ["sha1"])


def lookup_verdicts(frames: DataFrame, snapshot: DataFrame, out: str = "cached") -> DataFrame:
    """Adds the snapshot verdict of every frame's hash (null when unknown)."""
    snap = snapshot.select("sha1", F.col("has_plate").alias(out))
    return frames.join(snap, "sha1", "left")


def pending_hashes(keyframes: DataFrame, cache: DataFrame, detector_id: str = DEFAULT_DETECTOR_ID) -> DataFrame:
    """Keyframe rows whose hash has no cache row of the detector (exact match)."""
    known = cache.filter(F.col("detector_id") == F.lit(detector_id)).select("sha1")
    return keyframes.join(known, "sha1", "left_anti")


def merge_verdicts(cache: DataFrame, new: DataFrame | None = None, run_id: int | None = None) -> DataFrame:
    """Upsert: one current row per ``(detector_id, sha1)``.

    ``new`` holds ``sha1, detector_id, has_plate`` and is stamped with
    ``run_id`` when it has no run column.  Rows whose hash is not 40
    lower-case hex digits are dropped here; ``rejected_verdicts`` lists them.
    """
    rows = cache.select("detector_id", "sha1", "has_plate", "run_id")
    if new is not None:
        if "run_id" not in new.columns:
            new = new.withColumn("run_id", F.lit(run_id).cast("long"))
        rows = rows.unionByName(new.select("detector_id", "sha1", "has_plate", "run_id"))
    return _latest(rows.filter(is_sha1("sha1")), ["detector_id", "sha1"])


def rejected_verdicts(rows: DataFrame) -> DataFrame:
    """Verdict rows whose hash is malformed, with the reason."""
    return (rows.filter(~is_sha1("sha1"))
            .withColumn("reason", F.lit("sha1 is not 40 lower-case hex digits")))


def markers_to_verdicts(markers: DataFrame) -> DataFrame:
    """Old marker folder listing -> ``sha1, has_plate``.

    A marker is a file whose name is exactly 40 characters; an empty file is
    a negative verdict, any content a positive one.
    """
    name = file_name("path")
    return (markers.select(name.alias("sha1"), (F.col("length") > 0).alias("has_plate"))
            .filter(F.length("sha1") == 40))


def next_run_id(cache: DataFrame) -> int:
    """One more than the largest stored run (a single aggregate)."""
    top = cache.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1
