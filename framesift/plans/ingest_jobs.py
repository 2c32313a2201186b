"""Jobs over uploads, bag files, recorded captures, marker and annotation files.

Jobs that publish files or tables write them under a fresh folder of the
session's shared checkpoint folder and return what they wrote, read back
from storage where the job's result is the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesift.operators import boxes as bx
from framesift.operators import cache as vc
from framesift.operators.repeats import repeated_footage
from framesift.operators.timeline import distinct_frames
from framesift.plans.archive_jobs import DETECTOR_ID, cached_plate_frames
from framesift.plans.plate_frames import plate_frames
from framesift.operators.detect import BrightPlateDetector
from framesift.session import checkpoint_dir, scratch_path
from framesift.sources import bags, captures, frame_lists, labels, uploads
from framesift.sources.tables import read_table
from framesift.sources.verdict_store import compact_verdicts


def _landing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_bags")


def scan_landing_bags(spark: SparkSession, base: str) -> DataFrame:
    """Bag files in the landing folder with video folder and frame range from the path."""
    return bags.scan_bags(_landing(spark, base)).select(
        "path", "upload_dir", "video_folder", "frame_start", "frame_end", "n_bytes")


def unpack_landing_bags(spark: SparkSession, base: str) -> DataFrame:
    """Every frame of every well-formed bag, completed upload or not; rejected bags are listed."""
    scanned = bags.scan_bags(_landing(spark, base)).select("path", "frame_start", "content")
    out = scratch_path(spark, "unpacked")
    rows = _write_and_read(bags.frames_and_rejects(scanned).select("path", "frame_idx", "n_bytes", "sha1", "reason"), f"{out}/rows")
    rows.filter("reason is not null").select("path", "reason").write.parquet(f"{out}/rejected-bags")
    return rows.filter("reason is null").drop("reason")


def latest_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Per video, the completed upload that replaces the earlier ones."""
    return uploads.latest_uploads(read_table(spark, base, "uploads"))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_landing_bags(spark: SparkSession, base: str) -> DataFrame:
    """Frame table of each video's latest completed upload; rejects go to a quarantine table.  Every bag is unpacked once."""
    up = read_table(spark, base, "uploads")
    out = scratch_path(spark, "ingest")
    rows = _write_and_read(uploads.ingest_landing_bags(up, _landing(spark, base)), f"{out}/rows")
    uploads.ingest_quarantine(up, rows).write.parquet(f"{out}/quarantine")
    return rows.filter("reason is null").drop("path", "reason")


def ingest_capture_files(spark: SparkSession, base: str) -> DataFrame:
    """Frames of valid recorded uploads; invalid captures go to a quarantine table."""
    listing = read_table(spark, base, "capture_files")
    out = scratch_path(spark, "captures")
    rows = _write_and_read(captures.frames_and_rejects(listing).drop("modification_time", "payload"), f"{out}/rows")
    rows.filter("reason is not null").select("path", "video_name", "reason").write.parquet(f"{out}/quarantine")
    return rows.filter("reason is null").select("path", "video_name", "frame_idx", "n_bytes", "sha1")


def repack_archived_bags(spark: SparkSession, base: str) -> DataFrame:
    """Write each archived video as a new set of 204-frame bag files, make it current; returns the manifest."""
    checkpoint_dir(spark)
    frames = distinct_frames(read_table(spark, base, "archived_frames").select(
        "video_name", "frame_idx", "image_id", "payload"))
    folder = scratch_path(spark, "bags")
    manifest = bags.write_bags(frames, folder).checkpoint(eager=True)
    bags.publish_bag_sets(manifest, folder).count()
    return manifest.select("video_name", "frame_start", "frame_end", "n_frames", "n_bytes", "first_idx", "last_idx")


def write_plate_frame_lists(spark: SparkSession, base: str) -> DataFrame:
    """Publish each archived video's cached plate frames as a text file; returns the written lines."""
    checkpoint_dir(spark)
    archived = read_table(spark, base, "archived_frames")
    result = (cached_plate_frames(archived, read_table(spark, base, "verdict_cache"))
              .select(F.col("video_name").alias("video_id"), "frame_idx").checkpoint(eager=True))
    videos = archived.select(F.col("video_name").alias("video_id"))
    frame_lists.write_frame_lists(result, videos, scratch_path(spark, "lists")).count()
    return frame_lists.numbered_lines(result)


def _box_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "box_label_files")


def _shape_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shape_files")


def read_box_label_files(spark: SparkSession, base: str) -> DataFrame:
    """Box label files parsed into corner boxes; malformed lines are quarantined."""
    files = _box_files(spark, base)
    labels.malformed_box_lines(files).write.parquet(scratch_path(spark, "label-quarantine"))
    return labels.read_box_labels(files)


def write_box_label_files(spark: SparkSession, base: str) -> DataFrame:
    """Parsed labels written back, one file per image; returns the written lines."""
    parsed = labels.read_box_labels(_box_files(spark, base))
    labels.write_box_labels(parsed, scratch_path(spark, "labels")).count()
    return labels.format_box_lines(parsed)


def read_shape_files(spark: SparkSession, base: str) -> DataFrame:
    """Polygon files parsed into point lists; malformed lines are quarantined."""
    files = _shape_files(spark, base)
    labels.malformed_shape_lines(files).write.parquet(scratch_path(spark, "shape-quarantine"))
    return labels.read_shapes(files)


def write_shape_files(spark: SparkSession, base: str) -> DataFrame:
    """Parsed polygons of at least three points written back; returns the written lines."""
    parsed = labels.read_shapes(_shape_files(spark, base))
    labels.write_shapes(parsed, scratch_path(spark, "shapes")).count()
    return labels.format_shape_lines(parsed)


def box_label_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Size, centre, area and the other two corners of every parsed label."""
    geo = bx.with_box_geometry(labels.read_box_labels(_box_files(spark, base)))
    return geo.select("image_id", "det_id", "w", "h", "cx", "cy", "area", "tr_x", "tr_y", "bl_x", "bl_y")


def _publish_run(spark: SparkSession, run, cache: DataFrame, videos: DataFrame, name: str) -> None:
    """Upsert a run's fresh verdicts into the cache and write every video's frame list."""
    out = scratch_path(spark, name)
    new = run.new_verdicts.select("sha1", F.lit(DETECTOR_ID).alias("detector_id"), "has_plate")
    compact_verdicts(spark, cache, new, vc.next_run_id(cache), f"{out}/verdicts", f"{out}/rejected-verdicts")
    frame_lists.write_frame_lists(run.result, videos, f"{out}/lists").count()


def plate_frames_from_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Whole service job: latest uploads' bags -> plate frames, cache upsert, frame lists."""
    up = read_table(spark, base, "uploads")
    cache = read_table(spark, base, "verdict_cache")
    frames = ingest_landing_bags(spark, base)
    run = plate_frames(frames, BrightPlateDetector(), cache=cache, detector_id=DETECTOR_ID, video="video_id")
    videos = uploads.latest_uploads(up).select("video_id")
    _publish_run(spark, run, cache, videos, "uploads-publish")
    return run.result.select("video_id", "frame_idx")


def plate_frames_from_captures(spark: SparkSession, base: str) -> DataFrame:
    """Plate frames of recorded uploads (newest capture per name), with the cache."""
    listing = read_table(spark, base, "capture_files")
    cache = read_table(spark, base, "verdict_cache")
    out = scratch_path(spark, "captures")
    checked = _write_and_read(captures.capture_validity(listing), f"{out}/checked")
    checked.filter("reason is not null").select("path", "video_name", "reason").write.parquet(f"{out}/quarantine")
    frames = _write_and_read(captures.latest_capture_frames(listing).select("video_id", "frame_idx", "payload"),
                             f"{out}/frames")
    run = plate_frames(frames, BrightPlateDetector(), cache=cache, detector_id=DETECTOR_ID, video="video_id")
    videos = checked.filter("reason is null").select(F.col("video_name").alias("video_id"))  # those without frames get an empty list
    _publish_run(spark, run, cache, videos, "captures-publish")
    return run.result.select("video_id", "frame_idx")


def audit_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Whether every completed upload's frames have all arrived intact."""
    return uploads.audit_uploads(read_table(spark, base, "uploads"), _landing(spark, base))


def find_repeated_footage(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of uploads that hold the same stretch of footage, whatever their names.  Every bag is unpacked once."""
    frames = uploads.received_frames(read_table(spark, base, "uploads"), _landing(spark, base))
    return repeated_footage(_write_and_read(frames, f"{scratch_path(spark, 'footage')}/frames"))
