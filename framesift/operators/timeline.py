"""Frame timeline operators: de-duplication, bags, keyframes and fingerprints.

A video is cut into count-based "bags" of ``size`` frames (files of the
upload format), and inference runs on one frame in ``stride`` — the
keyframe — whose verdict the following frames inherit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import sha1_hex

BAG_SIZE = 204
KEYFRAME_STRIDE = 6


def distinct_frames(archived: DataFrame, video_col: str = "video_name") -> DataFrame:
    """One frame per (video, frame_idx): the stored row with the smallest image_id.

    Identical replayed rows collapse too.  ``min_by`` aggregates partially on
    the map side, so replays are dropped before the shuffle.
    """
    other = [c for c in archived.columns if c not in (video_col, "frame_idx", "image_id")]
    packed = F.struct(*[F.col(c) for c in ["image_id"] + other])
    return (archived.groupBy(video_col, "frame_idx")
            .agg(F.min_by(packed, F.col("image_id")).alias("_row"))
            .select(video_col, "frame_idx", "_row.*"))


def distinct_images(archived: DataFrame) -> DataFrame:
    """One row per image_id (rows sharing an image_id are identical copies)."""
    return archived.dropDuplicates(["image_id"])


def assign_bags(frames: DataFrame, size: int = BAG_SIZE, idx: str = "frame_idx") -> DataFrame:
    """Count-based tumbling window: bag number, nominal first/last index and file stem."""
    bag = F.floor(F.col(idx) / F.lit(size)).cast("long")
    start = bag * F.lit(size)
    end = start + F.lit(size - 1)
    return frames.withColumns({
        "bag_idx": bag,
        "frame_start": start,
        "frame_end": end,
        "bag_name": F.concat_ws("_", start.cast("string"), end.cast("string")),
    })


def mark_keyframes(frames: DataFrame, stride: int = KEYFRAME_STRIDE, idx: str = "frame_idx") -> DataFrame:
    """``is_key`` for every stride-th frame; ``key_idx`` is the keyframe at or before it."""
    offset = F.pmod(F.col(idx), F.lit(stride))
    return frames.withColumns({"is_key": offset == 0, "key_idx": F.col(idx) - offset})


def fingerprint_frames(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds the 40-digit lower-case SHA-1 of the encoded bytes and their length."""
    return frames.withColumns({"sha1": sha1_hex(payload),
                               "n_bytes": F.length(F.col(payload)).cast("long")})


def with_key_presence(marked: DataFrame, video_col: str = "video_name") -> DataFrame:
    """Adds ``key_present``: whether the video has a frame at ``key_idx``.

    A semi-join of each frame's ``(video, key_idx)`` against the keyframes that
    exist; both sides shuffle only keys.
    """
    keys = (marked.filter("is_key")
            .select(F.col(video_col).alias("_v"), F.col("frame_idx").alias("_k"))
            .distinct())
    joined = marked.join(keys, (marked[video_col] == keys["_v"]) & (marked["key_idx"] == keys["_k"]), "left")
    return joined.withColumn("key_present", F.col("_k").isNotNull()).drop("_v", "_k")
