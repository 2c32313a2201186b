"""Detection-box operators: filters, pixel boxes, network input sizes, decoders.

Detections carry corners as fractions of the frame (``x1, y1, x2, y2``).
Arithmetic follows the detectors' own precision: products with the frame
size are formed in single precision and truncated toward zero, so the
column expressions cast to ``float`` before multiplying (Spark keeps
``float * float`` in single precision but widens ``float * int``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import VEHICLE_CLASSES, ceil_to, col, score_above

VEHICLE_THRESHOLD = 0.3
MAX_ASPECT = 2.5
# Plate-network input planning: live detector base, library base and the
# largest bound on the short side.
LIVE_PLATE_BASE = 192
WIDE_PLATE_BASE = 288
MAX_PLATE_BOUND = 608
PLATE_STRIDE = 16


def flatten_boxes(dets: DataFrame) -> DataFrame:
    """``box`` struct -> top-level ``x1, y1, x2, y2`` columns."""
    if "box" not in dets.columns:
        return dets
    return dets.select(*[c for c in dets.columns if c != "box"],
                       *[F.col(f"box.{k}").alias(k) for k in ("x1", "y1", "x2", "y2")])


def filter_detections(dets: DataFrame, classes=VEHICLE_CLASSES, threshold: float = VEHICLE_THRESHOLD,
                      inclusive: bool = False) -> DataFrame:
    """Keep rows of the given classes (all when None) whose score passes the threshold.

    Vehicles: classes 2, 3, 4, 6, 8 and score strictly above 0.3f.  The
    single-stage plate preset takes every class with score at least 0.3f.
    """
    cond = score_above("score", threshold, inclusive)
    if classes is not None:
        cond = cond & F.col("class_id").isin(list(classes))
    return dets.filter(cond)


def _saturated(value) -> F.Column:
    """Truncate to int; values beyond its range become its ends, NaN becomes 0 and null stays null."""
    value = value.cast("double")
    kept = F.least(F.greatest(value, F.lit(-2.0**31)), F.lit(2.0**31 - 1)).cast("int")
    return F.when(F.isnan(value), 0).when(value.isNotNull(), kept)


def _f32_product(frac, size) -> F.Column:
    return _saturated((col(frac).cast("float") * col(size).cast("float")).cast("float"))


def pixel_box_columns(x1, y1, x2, y2, width, height, clamp: bool = True) -> dict:
    """``left, top, right, bottom, width, height`` expressions for one box (usable in lambdas)."""
    left, top = _f32_product(x1, width), _f32_product(y1, height)
    right, bottom = _f32_product(x2, width), _f32_product(y2, height)
    if clamp:
        left = F.greatest(left, F.lit(0))
        top = F.greatest(top, F.lit(0))
        right = F.least(right, col(width) - 1)
        bottom = F.least(bottom, col(height) - 1)
    return {"left": left, "top": top, "right": right, "bottom": bottom,
            "width": _saturated(right.cast("long") - left), "height": _saturated(bottom.cast("long") - top)}


def to_pixel_boxes(dets: DataFrame, width: str = "W", height: str = "H", clamp: bool = True) -> DataFrame:
    """Scale fractional corners by the frame size and truncate.

    With ``clamp``: left and top are raised to 0, right lowered to W - 1 and
    bottom to H - 1.  ``width = right - left`` and ``height = bottom - top``
    may be zero or negative.
    """
    return dets.withColumns(pixel_box_columns("x1", "y1", "x2", "y2", width, height, clamp))


def aspect_ok(width, height, max_ratio: float = MAX_ASPECT) -> F.Column:
    """Non-empty region whose long side / short side (single precision) is at most ``max_ratio``."""
    w, h = col(width), col(height)
    ratio = F.try_divide(F.greatest(w, h).cast("double"), F.least(w, h).cast("double")).cast("float")
    return (w > 0) & (h > 0) & (ratio <= F.lit(max_ratio))


def filter_aspect(rois: DataFrame, max_ratio: float = MAX_ASPECT) -> DataFrame:
    """Keep non-empty regions whose long side / short side (single precision) is at most ``max_ratio``."""
    return rois.filter(aspect_ok("width", "height", max_ratio))


def plan_plate_inputs(rois: DataFrame, base: int = LIVE_PLATE_BASE, single_precision: bool = True,
                      bound_max: int = MAX_PLATE_BOUND) -> DataFrame:
    """Plate-network input size of each region (``in_w``, ``in_h``).

    ``ratio = long / short``; ``side = trunc(ratio * base)``;
    ``bound = min(side + side % 16, 608)``; ``factor = bound / short``; each
    dimension is ``trunc(factor * dim)`` rounded up to a multiple of 16.  The
    live detector holds ratio, factor and the products in single precision;
    the library path uses double throughout.
    """
    in_w, in_h = plate_input_columns("width", "height", base, single_precision, bound_max)
    return rois.withColumns({"in_w": in_w, "in_h": in_h})


def plate_input_columns(width, height, base: int = LIVE_PLATE_BASE, single_precision: bool = True,
                        bound_max: int = MAX_PLATE_BOUND):
    """``(in_w, in_h)`` expressions of the plate-input rule for one region (usable in lambdas)."""
    w = col(width)
    h = col(height)
    long_side = F.greatest(w, h).cast("double")
    short_side = F.least(w, h).cast("double")
    ratio = long_side / short_side
    if single_precision:
        ratio = ratio.cast("float").cast("double")
    side = (ratio * F.lit(float(base))).cast("long")
    bound = F.least(side + F.pmod(side, F.lit(PLATE_STRIDE)), F.lit(bound_max))
    factor = bound.cast("double") / short_side
    if single_precision:
        factor = factor.cast("float")
        in_w = (factor * w.cast("float")).cast("int")
        in_h = (factor * h.cast("float")).cast("int")
    else:
        in_w = (factor * w.cast("double")).cast("int")
        in_h = (factor * h.cast("double")).cast("int")
    return ceil_to(in_w, PLATE_STRIDE), ceil_to(in_h, PLATE_STRIDE)


def decode_center_boxes(rows: DataFrame, threshold: float = 0.5, width: str = "W", height: str = "H") -> DataFrame:
    """YOLO-style rows ``values = [cx, cy, w, h, _, score, ...]`` -> integer pixel boxes.

    Rows whose element 5 exceeds ``threshold`` (NaN never does) are decoded:
    centre and size are truncated single-precision products with the frame
    size; ``left = cx - w div 2``, ``top = cy - h div 2``; no clamping.
    """
    v = F.col("values")
    score = v.getItem(5)
    cx = _f32_product(v.getItem(0), width)
    cy = _f32_product(v.getItem(1), height)
    bw = _f32_product(v.getItem(2), width)
    bh = _f32_product(v.getItem(3), height)
    kept = rows.filter(score_above(score, threshold))
    return kept.select(
        "*",
        (cx - (bw / 2).cast("int")).alias("left"),
        (cy - (bh / 2).cast("int")).alias("top"),
        bw.alias("width"), bh.alias("height"), score.alias("score"),
    ).drop("values")


def normalize_center_boxes(chars: DataFrame, width: str = "W", height: str = "H") -> DataFrame:
    """Character detections ``(char, prob, cx, cy, w, h)`` in pixels -> fractional corner labels.

    The class is the character's code point; the box is centre +- half size,
    divided by the image size.
    """
    cx = F.col("cx").cast("double") / F.col(width)
    cy = F.col("cy").cast("double") / F.col(height)
    hw = F.col("w").cast("double") / F.col(width) / 2
    hh = F.col("h").cast("double") / F.col(height) / 2
    return chars.withColumns({
        "class_id": F.ascii(F.col("char")),
        "score": F.col("prob").cast("double"),
        "x1": cx - hw, "y1": cy - hh, "x2": cx + hw, "y2": cy + hh,
    })


def with_box_geometry(boxes: DataFrame, resize_to=None) -> DataFrame:
    """Adds size, centre, area and the top-right / bottom-left corners.

    ``resize_to = (w, h)`` (numbers or columns) first re-sizes every box
    about its centre.
    """
    if resize_to is not None:
        boxes = resize_boxes(boxes, *resize_to)
    w = F.col("x2") - F.col("x1")
    h = F.col("y2") - F.col("y1")
    return boxes.withColumns({
        "w": w, "h": h,
        "cx": (F.col("x1") + F.col("x2")) / 2, "cy": (F.col("y1") + F.col("y2")) / 2,
        "area": w * h,
        "tr_x": F.col("x2"), "tr_y": F.col("y1"), "bl_x": F.col("x1"), "bl_y": F.col("y2"),
    })


def resize_boxes(boxes: DataFrame, new_w, new_h) -> DataFrame:
    """Re-size boxes about their centres to ``new_w`` x ``new_h`` (fractions)."""
    cx = (F.col("x1") + F.col("x2")) / 2
    cy = (F.col("y1") + F.col("y2")) / 2
    hw = col(new_w) / 2 if not isinstance(new_w, (int, float)) else F.lit(new_w / 2)
    hh = col(new_h) / 2 if not isinstance(new_h, (int, float)) else F.lit(new_h / 2)
    return boxes.withColumns({"x1": cx - hw, "y1": cy - hh, "x2": cx + hw, "y2": cy + hh})


def plate_input_size(w: int, h: int, base: int = LIVE_PLATE_BASE, single_precision: bool = True,
                     bound_max: int = MAX_PLATE_BOUND) -> tuple[int, int]:
    """The plate-input rule of ``plan_plate_inputs`` for one region, in Python."""
    import numpy as np
    real = np.float32 if single_precision else float
    long_side, short_side = max(w, h), min(w, h)
    ratio = real(long_side / short_side)
    side = int(float(ratio) * base)
    bound = min(side + side % PLATE_STRIDE, bound_max)
    factor = real(bound / short_side)
    dims = [int(factor * real(d)) for d in (w, h)]
    return tuple(d if d % PLATE_STRIDE == 0 else (d // PLATE_STRIDE + 1) * PLATE_STRIDE for d in dims)


def count_detections(images: DataFrame, dets: DataFrame, key: str = "image_id") -> DataFrame:
    """Per image: ``n_detections`` and ``has_plate = n > 0``; images without rows count 0.

    Detections are counted with a partial aggregate before they meet the
    image keys, so only one row per image is joined.
    """
    counts = dets.groupBy(key).agg(F.count("*").alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return (images.select(key).distinct().join(counts, key, "left")
            .select(key, n.alias("n_detections"), (n > 0).alias("has_plate")))
