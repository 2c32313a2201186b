"""Following vehicles from frame to frame of a fixed camera.

Boxes of neighbouring frames are linked one to one, so every track is a chain with one box a frame.  A parked vehicle's
chain may span any number of frames: tasks follow the links inside blocks of frames, and the pieces are then joined over
the blocks' borders, looking back twice as far in every round.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.operators.spatial import overlap_join
from framesift.session import checkpoint_dir

BLOCK_FRAMES = 1024  # frames whose links one task follows at a time


def link_boxes(boxes: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """Links ``box_id, next_id`` between boxes of neighbouring frames of a video, whatever their classes.

    Between two frames, pairs with an IoU above ``min_iou`` are visited by IoU descending, then by the earlier and the
    later ``box_id``; a pair is linked unless one of its boxes already is.  A frame's boxes are one network call's output.
    """
    def side(first_frame):
        return boxes.select(F.struct("video_name", first_frame.alias("frame_idx")).alias("step"),
                            F.col("box_id").alias("det_id"), "x1", "y1", "x2", "y2")

    near = overlap_join(side(F.col("frame_idx")), min_iou, "step", other=side(F.try_subtract("frame_idx", F.lit(1))))
    pair = F.struct((-F.col("iou")).alias("order"), F.col("det_a").alias("box_id"), F.col("det_b").alias("next_id"))
    steps = near.groupBy("step").agg(F.sort_array(F.collect_list(pair)).alias("pairs"))
    clash = lambda p: lambda link: (link["box_id"] == p["box_id"]) | (link["next_id"] == p["next_id"])
    links = F.aggregate("pairs", F.array().cast(steps.schema["pairs"].dataType),
                        lambda links, p: F.when(F.exists(links, clash(p)), links).otherwise(F.concat(links, F.array(p))))
    return steps.select(F.inline(links)).select("box_id", "next_id")


def _follow(block: pa.Table) -> pa.Table:
    """The first box of each box's chain within the block, and the box before it, if that lies in an earlier block."""
    block = block.sort_by("frame_idx")
    first, before = {}, {}
    for box, previous in zip(block["box_id"].to_pylist(), block["previous_id"].to_pylist()):
        first[box] = first.get(previous, box)
        before[box] = None if previous in first else previous
    return (block.select(["box_id", "video_name", "frame_idx", "class_id"])
            .append_column("piece", pa.array(first.values(), pa.int64()))
            .append_column("before_id", pa.array(before.values(), pa.int64())))


def _chain_starts(steps: DataFrame) -> DataFrame:
    """``piece, start``: where the chain of each piece begins, from each piece's predecessor ``piece, start``."""
    steps = steps.checkpoint(eager=True)
    while True:
        further = steps.select(F.col("piece").alias("start"), F.col("start").alias("further"))
        moved = steps.join(further, "start", "left").checkpoint(eager=True)
        steps = moved.select("piece", F.coalesce("further", "start").alias("start"))
        if moved.filter(F.col("further").isNotNull()).isEmpty():
            return steps


def track_boxes(boxes: DataFrame, min_iou: float = 0.5, block_frames: int = BLOCK_FRAMES) -> DataFrame:
    """One row per chain of linked boxes: ``first_box_id, video_name, first_idx, last_idx, n_boxes, class_id``.

    ``boxes`` holds ``box_id`` (unique), ``video_name, frame_idx, class_id, x1, y1, x2, y2``.  A box without links is a
    track of its own; a frame without boxes ends all tracks.  ``class_id`` is the most frequent one, ties going to the smallest.
    """
    checkpoint_dir(boxes.sparkSession)
    links = link_boxes(boxes, min_iou).select(F.col("next_id").alias("box_id"), F.col("box_id").alias("previous_id"))
    linked = (boxes.select("box_id", "video_name", "frame_idx", "class_id").join(links, "box_id", "left")
              .withColumn("block", F.floor(F.col("frame_idx") / block_frames)))
    followed = linked.groupBy("video_name", "block").applyInArrow(
        _follow, "box_id long, video_name string, frame_idx long, class_id int, piece long, before_id long").checkpoint(eager=True)

    entered = followed.filter(F.col("before_id").isNotNull()).select("piece", F.col("before_id").alias("box_id"))
    starts = _chain_starts(entered.join(followed.select("box_id", F.col("piece").alias("start")), "box_id").select("piece", "start"))
    counts = followed.groupBy("piece", "video_name", "class_id").agg(
        F.count("*").alias("n"), F.min("frame_idx").alias("first_idx"), F.max("frame_idx").alias("last_idx"))
    by_class = (counts.join(starts, "piece", "left").withColumn("first_box_id", F.coalesce("start", "piece"))
                .groupBy("first_box_id", "video_name", "class_id")
                .agg(F.sum("n").alias("n"), F.min("first_idx").alias("first_idx"), F.max("last_idx").alias("last_idx")))
    return by_class.groupBy("first_box_id", "video_name").agg(
        F.min("first_idx").alias("first_idx"), F.max("last_idx").alias("last_idx"), F.sum("n").alias("n_boxes"),
        F.min_by("class_id", F.struct(-F.col("n"), "class_id")).alias("class_id"))
