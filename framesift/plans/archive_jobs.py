"""Jobs over the frame archive and the verdict cache.

Each job takes a session and the folder holding the service's tables and
returns a DataFrame; files they publish go under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesift.functions.columns import sha1_hex
from framesift.operators import cache as vc
from framesift.operators import timeline
from framesift.operators.detect import BrightPlateDetector, run_detector
from framesift.operators.two_stage import BrightPlateModel, BrightVehicleModel, TwoStageDetector
from framesift.operators.verdicts import fill_gaps
from framesift.plans.plate_frames import plate_frames, run_summary
from framesift.session import checkpoint_dir, lasting_folder, scratch_path
from framesift.sources.tables import ROW_ADDRESS, read_table, rows_at, with_row_address
from framesift.sources.verdict_store import VerdictStore, compact_verdicts

DETECTOR_ID = vc.DEFAULT_DETECTOR_ID


def _archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "archived_frames")


def _cache(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "verdict_cache")


def archive_frames_for_search(spark: SparkSession, base: str) -> DataFrame:
    """Archived frames in the search's shape: ``video_id, frame_idx, image_id, payload`` and the row's address."""
    return with_row_address(_archive(spark, base)).select(
        F.col("video_name").alias("video_id"), "frame_idx", "image_id", "payload", *ROW_ADDRESS)


def verdict_home(spark: SparkSession, base: str, detector: str) -> VerdictStore:
    """The lasting verdict store of one detector's runs over the tables in ``base``."""
    tables = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:12]
    return VerdictStore(spark, lasting_folder(spark, f"verdicts/{tables}/{detector}"))


def search_archive(spark: SparkSession, base: str, detector, store: VerdictStore, cached: bool = True) -> DataFrame:
    """Plate frames of every archived video, with the fresh verdicts kept in ``store`` as the run after the cache's last.

    The run sees the cache as it stood before it.  When it is repeated, the verdicts it stored
    itself spare it the detector, and the result stays the same.
    """
    cache = _cache(spark, base) if cached else None
    run_id = vc.next_run_id(cache) if cached else 0
    known = store.verdicts().filter((F.col("run_id") == run_id) & (F.col("detector_id") == DETECTOR_ID))
    run = plate_frames(archive_frames_for_search(spark, base), detector, cache=cache, detector_id=DETECTOR_ID,
                       order_key="image_id", known=known.select("sha1", "has_plate"))
    store.put(run.new_verdicts.select("sha1", "has_plate")
              .unionByName(run.unreadable.withColumn("has_plate", F.lit(None).cast("boolean"))), DETECTOR_ID, run_id)
    return run.result.select("video_id", "frame_idx")


def plate_frames_cold(spark: SparkSession, base: str) -> DataFrame:
    """Plate frames of every archived video with no cache: detection, inheritance, bridging."""
    return search_archive(spark, base, BrightPlateDetector(), verdict_home(spark, base, "bright-plate"), cached=False)


def plate_frames_warm(spark: SparkSession, base: str) -> DataFrame:
    """Plate frames with the verdict cache; the fresh verdicts are stored under a new run."""
    return search_archive(spark, base, BrightPlateDetector(), verdict_home(spark, base, "bright-plate"))


def live_plate_frames(spark: SparkSession, base: str, vehicle_model=None, plate_model=None,
                      store: VerdictStore | None = None) -> DataFrame:
    """Plate frames with the verdict cache and the live detector: vehicles first, then plates inside them.

    Pass model factories (e.g. ``two_stage.OnnxModel(path)``) and the store that belongs to them; without them
    model-free stand-ins run.  Keyframes are shrunk to 853 x 480 before detection.  Payloads that are no images are
    listed in the store's ``unreadable`` table and never cached.
    """
    detector = TwoStageDetector(vehicle_model or BrightVehicleModel(), plate_model or BrightPlateModel())
    return search_archive(spark, base, detector, store or verdict_home(spark, base, "bright-two-stage"))


def resolve_frame_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every archived frame's verdict and the rule that produced it, before bridging."""
    run = plate_frames(archive_frames_for_search(spark, base), BrightPlateDetector(), cache=_cache(spark, base),
                       detector_id=DETECTOR_ID, order_key="image_id")
    return run.resolved.select(F.col("video_id").alias("video_name"), "frame_idx", "verdict", "origin")


def plate_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per video: how a warm run obtained its verdicts, and its result size."""
    run = plate_frames(archive_frames_for_search(spark, base), BrightPlateDetector(), cache=_cache(spark, base),
                       detector_id=DETECTOR_ID, order_key="image_id")
    return run_summary(run).withColumnRenamed("video_id", "video_name")


def cached_plate_frames(archived: DataFrame, cache: DataFrame, detector_id: str = DETECTOR_ID) -> DataFrame:
    """Plate frames from cached verdicts alone (no detector), bridged.

    A frame is positive when any stored row of it has a hash whose snapshot
    verdict is true.
    """
    snap = vc.cache_snapshot(cache, detector_id).filter("has_plate").select("sha1")
    hashed = archived.select("video_name", "frame_idx", sha1_hex("payload").alias("sha1"))
    marked = hashed.join(snap.withColumn("_hit", F.lit(True)), "sha1", "left")
    positives = (marked.groupBy("video_name", "frame_idx")
                 .agg(F.bool_or(F.coalesce(F.col("_hit"), F.lit(False))).alias("_pos"))
                 .filter("_pos"))
    return fill_gaps(positives, video="video_name")


def archived_plate_frames_from_cache(spark: SparkSession, base: str) -> DataFrame:
    return cached_plate_frames(_archive(spark, base), _cache(spark, base))


def assign_bags(spark: SparkSession, base: str) -> DataFrame:
    """Every archived frame's count-based bag of 204 frames."""
    frames = _archive(spark, base).select("image_id", "video_name", "frame_idx").distinct()
    return timeline.assign_bags(frames)


def mark_keyframes(spark: SparkSession, base: str) -> DataFrame:
    """Keyframe flag, inherited keyframe and whether that keyframe exists."""
    frames = _archive(spark, base).select("image_id", "video_name", "frame_idx").distinct()
    marked = timeline.with_key_presence(timeline.mark_keyframes(frames))
    return marked.select("image_id", "video_name", "frame_idx", "is_key", "key_idx", "key_present")


def fingerprint_frames(spark: SparkSession, base: str) -> DataFrame:
    """Content hash and size of every archived frame."""
    hashed = timeline.fingerprint_frames(_archive(spark, base))
    return hashed.select("image_id", "sha1", "n_bytes").dropDuplicates(["image_id"])


def frame_cache_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every archived frame's snapshot verdict, keyframe or not."""
    hashed = fingerprint_frames(spark, base).select("image_id", "sha1")
    snap = vc.cache_snapshot(_cache(spark, base), DETECTOR_ID)
    return vc.lookup_verdicts(hashed, snap).select("image_id", "sha1", "cached")


def _keyframe_hashes(spark: SparkSession, base: str) -> DataFrame:
    rows = _archive(spark, base).filter(F.pmod("frame_idx", F.lit(timeline.KEYFRAME_STRIDE)) == 0)
    return rows.select("image_id", sha1_hex("payload").alias("sha1"))


def pending_keyframes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keyframe hashes with no cached verdict, with frame counts."""
    pending = vc.pending_hashes(_keyframe_hashes(spark, base), _cache(spark, base), DETECTOR_ID)
    return pending.groupBy("sha1").agg(F.count_distinct("image_id").alias("n_frames"),
                                        F.min("image_id").alias("first_image_id"))


def detect_pending_keyframes(archived: DataFrame, cache: DataFrame, detector,
                             detector_id: str = DETECTOR_ID) -> DataFrame:
    """Detector verdicts for every distinct keyframe hash the cache lacks, persisted.

    ``archived`` is a table with row addresses: one stored row is picked per pending hash by keys alone and
    its payload read in place.  The verdicts are checkpointed so later actions never re-run the detector.
    """
    checkpoint_dir(archived.sparkSession)
    keys = archived.filter(F.pmod("frame_idx", F.lit(timeline.KEYFRAME_STRIDE)) == 0)
    pending = vc.pending_hashes(keys.select(sha1_hex("payload").alias("sha1"), *ROW_ADDRESS), cache, detector_id)
    picked = (pending.groupBy("sha1").agg(F.min(F.struct(*ROW_ADDRESS)).alias("_r"))
              .select("sha1", "_r.*").checkpoint(eager=True))
    return run_detector(rows_at(archived.select("payload", *ROW_ADDRESS), picked), detector).checkpoint(eager=True)


def run_detector_on_keyframes(spark: SparkSession, base: str) -> DataFrame:
    return detect_pending_keyframes(with_row_address(_archive(spark, base)), _cache(spark, base), BrightPlateDetector())


def upsert_verdict_cache(spark: SparkSession, base: str, new: DataFrame | None = None,
                         run_id: int | None = None) -> DataFrame:
    """The stored cache merged with a batch of new verdicts (none by default) to one
    current verdict per detector and hash, published atomically; malformed
    hashes are written to a rejected table.  Returns the published table."""
    out = scratch_path(spark, "verdict-cache")
    cache = _cache(spark, base)
    if new is not None and run_id is None:
        run_id = vc.next_run_id(cache)
    return compact_verdicts(spark, cache, new, run_id, f"{out}/verdicts", f"{out}/rejected")


def import_cache_markers(spark: SparkSession, base: str, detector_id: str = DETECTOR_ID) -> DataFrame:
    """The old marker folder as verdict rows, kept in the verdict store under one new run."""
    checkpoint_dir(spark)
    verdicts = vc.markers_to_verdicts(read_table(spark, base, "cache_markers")).checkpoint(eager=True)
    verdict_home(spark, base, "markers").put(verdicts, detector_id, vc.next_run_id(_cache(spark, base)))
    return verdicts


def plate_segments(spark: SparkSession, base: str) -> DataFrame:
    """Contiguous runs of plate frames per video in the warm result: first, last and length.

    Frames are numbered per video from per-bucket counts (no single-task sort
    of a long video); a run is the frames whose ``frame_idx - line_no`` is
    equal, and its bounds are partial aggregates.
    """
    from framesift.sources.frame_lists import numbered_lines
    frames = plate_frames_warm(spark, base)
    numbered = numbered_lines(frames)
    return (numbered.groupBy("video_id", (F.col("frame_idx") - F.col("line_no")).alias("_run"))
            .agg(F.min("frame_idx").alias("first_idx"), F.max("frame_idx").alias("last_idx"),
                 F.count("*").alias("n_frames"))
            .drop("_run"))


def detector_agreement(spark: SparkSession, base: str, baseline: str = DETECTOR_ID) -> DataFrame:
    """Each other detector's current verdicts compared with the baseline detector's, hash by hash.

    Both snapshots hold one row per (detector, hash), so the comparison is a
    one-to-one join on the hash; counts are partial aggregates per detector.
    """
    merged = vc.merge_verdicts(_cache(spark, base))
    ref = merged.filter(F.col("detector_id") == baseline).select("sha1", F.col("has_plate").alias("_ref"))
    others = merged.filter(F.col("detector_id") != baseline)
    joined = others.join(ref, "sha1", "left")
    shared = F.col("_ref").isNotNull()
    return joined.groupBy("detector_id").agg(
        F.count("*").alias("n_hashes"),
        F.count_if(shared).alias("n_shared"),
        F.count_if(shared & (F.col("has_plate") == F.col("_ref"))).alias("n_agree"),
        F.count_if(shared & F.col("has_plate") & ~F.col("_ref")).alias("n_plate_only_here"),
        F.count_if(shared & ~F.col("has_plate") & F.col("_ref")).alias("n_plate_only_baseline"))
