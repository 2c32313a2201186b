"""Jobs over recorded detector output: vehicle boxes, plate cells, counts and suppression.

Each job takes a session and the folder holding the service's tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesift.functions.columns import VEHICLE_CLASSES, score_above
from framesift.operators import boxes as bx
from framesift.operators import plates, ranking, spatial
from framesift.operators.evaluation import evaluate_classes
from framesift.operators.tracks import track_boxes
from framesift.sources import labels
from framesift.sources.tables import read_table


def detections(spark: SparkSession, base: str) -> DataFrame:
    """Detections with top-level box corners."""
    return bx.flatten_boxes(read_table(spark, base, "detections"))


def frame_sizes(spark: SparkSession, base: str) -> DataFrame:
    """``image_id, W, H`` of each archived frame (no pixels are read)."""
    return (read_table(spark, base, "archived_frames")
            .select("image_id", F.col("width").alias("W"), F.col("height").alias("H"))
            .dropDuplicates(["image_id"]))


def frame_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "archived_frames").select("image_id").distinct()


def vehicle_detections(spark: SparkSession, base: str) -> DataFrame:
    """Raw detections that count as vehicles (classes 2, 3, 4, 6, 8; score > 0.3f)."""
    return bx.filter_detections(detections(spark, base)).select(
        "image_id", "det_id", "class_id", "score", "x1", "y1", "x2", "y2")


def vehicle_pixel_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle detections as clamped pixel boxes on their frames."""
    vehicles = bx.filter_detections(detections(spark, base))
    return bx.to_pixel_boxes(vehicles.join(frame_sizes(spark, base), "image_id"))


def pixel_vehicle_boxes(spark: SparkSession, base: str) -> DataFrame:
    return vehicle_pixel_boxes(spark, base).select(
        "image_id", "det_id", "left", "top", "right", "bottom", "width", "height")


def search_regions(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle regions the live detector searches: non-empty, aspect at most 2.5."""
    return bx.filter_aspect(vehicle_pixel_boxes(spark, base))


def plate_search_regions(spark: SparkSession, base: str) -> DataFrame:
    """Regions worth a plate search and the plate network's input size (base 192, float)."""
    return bx.plan_plate_inputs(search_regions(spark, base)).select(
        "image_id", "det_id", "width", "height", "in_w", "in_h")


def plate_input_sizes_wide(spark: SparkSession, base: str) -> DataFrame:
    """Input sizes as the library path computes them: base 288, double, no aspect filter."""
    rois = vehicle_pixel_boxes(spark, base).filter((F.col("width") > 0) & (F.col("height") > 0))
    return bx.plan_plate_inputs(rois, base=bx.WIDE_PLATE_BASE, single_precision=False).select(
        "image_id", "det_id", "in_w", "in_h")


def plate_quads(spark: SparkSession, base: str) -> DataFrame:
    """Plate quadrilaterals decoded from confident cells."""
    return plates.decode_plate_quads(read_table(spark, base, "plate_cells")).select(
        "image_id", "det_id", "cell_y", "cell_x", "score", "pts", "x_min", "y_min", "x_max", "y_max")


def plate_quads_in_frame(spark: SparkSession, base: str) -> DataFrame:
    """Decoded quads mapped into frame coordinates through their vehicle boxes."""
    quads = plates.decode_plate_quads(read_table(spark, base, "plate_cells"))
    return plates.to_frame_coords(quads, detections(spark, base)).select(
        "image_id", "det_id", "cell_y", "cell_x", "pts")


def locate_plates(spark: SparkSession, base: str) -> DataFrame:
    """Where the plates of each archived frame are: outlines of all vehicle regions in frame coordinates, each plate once."""
    quads = plates.decode_plate_quads(read_table(spark, base, "plate_cells"))
    found = plates.distinct_plates(plates.to_frame_coords(quads, detections(spark, base)))
    frames = read_table(spark, base, "archived_frames").select("image_id", "video_name", "frame_idx").dropDuplicates(["image_id"])
    return found.join(frames, "image_id").select("image_id", "plate_no", "video_name", "frame_idx", "det_id", "score", "pts")


def read_plate_numbers(spark: SparkSession, base: str) -> DataFrame:
    """The plate numbers that each video shows, in how many frames, and from which frame to which."""
    numbers = plates.read_numbers(read_table(spark, base, "character_detections"))
    frames = read_table(spark, base, "archived_frames").select("image_id", "video_name", "frame_idx").dropDuplicates(["image_id"])
    shown = numbers.join(frames, "image_id").select("video_name", "number", "frame_idx").distinct()
    return shown.groupBy("video_name", "number").agg(
        F.count("*").alias("n_frames"), F.min("frame_idx").alias("first_idx"), F.max("frame_idx").alias("last_idx"))


def evaluate_detections(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and average precision of the vehicle detector per class, on the images that have a label file."""
    files = read_table(spark, base, "box_label_files")
    labelled = files.select(labels.image_id_of(F.col("path")).alias("image_id")).distinct()
    return evaluate_classes(detections(spark, base).join(labelled, "image_id", "left_semi"), labels.read_box_labels(files))


def normalize_character_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Character detections as fractional boxes on their straightened plate picture, with the code point as class."""
    found = read_table(spark, base, "character_detections").select(
        "image_id", "plate_no", "char_no", F.col("label").alias("char"), "prob", "box.*", "plate_w", "plate_h")
    return bx.normalize_center_boxes(found, "plate_w", "plate_h").select(
        "image_id", "plate_no", "char_no", "class_id", "score", "x1", "y1", "x2", "y2")


def region_plate_presence(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle region: plate found, cells above 0.5, best p_obj."""
    return plates.plate_presence(read_table(spark, base, "plate_cells")).select(
        "image_id", "det_id", "has_plate", "n_cells", "max_p_obj")


def two_stage_plate_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Live two-stage detector on recorded outputs: first vehicle region with a plate, per frame."""
    presence = plates.plate_presence(read_table(spark, base, "plate_cells")).select(
        "image_id", "det_id", "has_plate")
    cands = (search_regions(spark, base).select("image_id", "det_id")
             .join(presence, ["image_id", "det_id"], "left")
             .fillna(False, ["has_plate"]))
    firsts = plates.first_plate_vehicle(cands)
    out = frame_ids(spark, base).join(firsts, "image_id", "left")
    count = F.when(F.col("plate_det_id").isNotNull(), 1).otherwise(0)
    return out.select("image_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
                      "plate_det_id", count.alias("count"), (count > 0).alias("has_plate"))


def ssd_plate_counts(spark: SparkSession, base: str) -> DataFrame:
    """Single-stage preset: boxes of any class with score >= 0.3f, counted per frame."""
    passing = bx.filter_detections(detections(spark, base), classes=None, inclusive=True)
    counts = passing.groupBy("image_id").agg(F.count("*").alias("n_plates"))
    out = frame_ids(spark, base).join(counts, "image_id", "left")
    n = F.coalesce("n_plates", F.lit(0)).cast("long")
    return out.select("image_id", n.alias("n_plates"), (n > 0).alias("has_plate"))


def detections_per_frame(spark: SparkSession, base: str) -> DataFrame:
    """Per archived frame: detections, vehicles and best non-NaN score (frames with none kept)."""
    dets = detections(spark, base)
    vehicle = F.col("class_id").isin(list(VEHICLE_CLASSES)) & score_above("score", 0.3)
    agg = dets.groupBy("image_id").agg(
        F.count("*").alias("n_detections"),
        F.count_if(vehicle).alias("n_vehicles"),
        F.max(F.when(~F.isnan("score"), F.col("score"))).alias("max_score"))
    out = frame_ids(spark, base).join(agg, "image_id", "left")
    return out.select("image_id", F.coalesce("n_detections", F.lit(0)).alias("n_detections"),
                      F.coalesce("n_vehicles", F.lit(0)).alias("n_vehicles"), "max_score")


def top_k_detections(spark: SparkSession, base: str) -> DataFrame:
    """Best 100 detections per frame above 0.01, across classes."""
    return ranking.top_k_detections(detections(spark, base), k=100, min_score=0.01).select(
        "image_id", "det_id", "class_id", "score", "rank")


def suppress_overlapping_detections(spark: SparkSession, base: str) -> DataFrame:
    """Greedy suppression per frame at IoU 0.5 across classes."""
    dets = detections(spark, base).select("image_id", "det_id", "class_id", "score", "x1", "y1", "x2", "y2")
    return ranking.suppress_overlaps(dets, 0.5).select("image_id", "det_id", "class_id", "score")


def overlapping_detection_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Box pairs of one frame with IoU above 0.5."""
    return spatial.overlap_join(detections(spark, base), 0.5)


def nested_detections(spark: SparkSession, base: str) -> DataFrame:
    """Boxes wholly inside another box of the same frame."""
    return spatial.containment_join(detections(spark, base))


def postprocess_vehicle_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle-model post-processing: cut, per-class top 100, per-class NMS 0.6, best 100."""
    dets = detections(spark, base).select("image_id", "det_id", "class_id", "score", "x1", "y1", "x2", "y2")
    return ranking.postprocess_candidates(dets).select("image_id", "det_id", "class_id", "score", "rank")


def yolo_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in YOLO network rows built from recorded detections of archived frames.

    Each detection gives ``values = [cx, cy, w, h, 0, score]`` in single
    precision, with its frame's stored size ``W, H``.
    """
    d = detections(spark, base)
    values = F.array(((F.col("x1") + F.col("x2")) / 2).cast("float"), ((F.col("y1") + F.col("y2")) / 2).cast("float"),
                     (F.col("x2") - F.col("x1")).cast("float"), (F.col("y2") - F.col("y1")).cast("float"),
                     F.lit(0.0).cast("float"), F.col("score").cast("float"))
    return d.join(frame_sizes(spark, base), "image_id").select("image_id", "det_id", values.alias("values"), "W", "H")


def decode_yolo_rows(spark: SparkSession, base: str) -> DataFrame:
    """YOLO-style rows above confidence 0.5 decoded into integer pixel boxes (no clamping)."""
    return bx.decode_center_boxes(yolo_rows(spark, base), threshold=0.5).select(
        "image_id", "det_id", "left", "top", "width", "height", "score")


def yolo_plate_counts(spark: SparkSession, base: str) -> DataFrame:
    """YOLO-path plate counts: decode, greedy suppression at IoU 0.4, count per frame."""
    boxes = bx.decode_center_boxes(yolo_rows(spark, base), threshold=0.5).select(
        "image_id", "det_id", "score",
        F.col("left").alias("x1"), F.col("top").alias("y1"),
        (F.col("left") + F.col("width")).alias("x2"), (F.col("top") + F.col("height")).alias("y2"))
    kept = ranking.suppress_overlaps(boxes, 0.4)
    counts = kept.groupBy("image_id").agg(F.count("*").alias("n_plates"))
    n = F.coalesce("n_plates", F.lit(0)).cast("long")
    return frame_ids(spark, base).join(counts, "image_id", "left").select("image_id", n.alias("n_plates"),
                                                                         (n > 0).alias("has_plate"))


def track_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles followed from frame to frame on fixed cameras, so that traffic is counted in vehicles, not boxes."""
    return track_boxes(bx.filter_detections(bx.flatten_boxes(read_table(spark, base, "camera_boxes")))).select(
        "first_box_id", "video_name", "first_idx", "last_idx", "n_boxes", "class_id")
