"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle classes of the COCO-style detector: bicycle, car, motorcycle, bus, truck.
VEHICLE_CLASSES = (2, 3, 4, 6, 8)
# Stored verdict hashes: 40 lower-case hexadecimal digits.
SHA1_PATTERN = "^[0-9a-f]{40}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha1_hex(payload) -> Column:
    """Lower-case hexadecimal SHA-1 of a binary column."""
    return F.sha1(col(payload))


def is_sha1(c) -> Column:
    return col(c).rlike(SHA1_PATTERN)


def f32(value: float) -> Column:
    """A literal rounded to single precision, to compare with float scores."""
    return F.lit(value).cast("float")


def score_above(score, threshold: float, inclusive: bool = False) -> Column:
    """``score > threshold`` (or ``>=``) in single precision; NaN never passes."""
    s = col(score)
    cmp = s >= f32(threshold) if inclusive else s > f32(threshold)
    return cmp & ~F.isnan(s)


def trunc_int(c) -> Column:
    """Truncate toward zero and cast to int (Spark's float->int cast truncates)."""
    return col(c).cast("int")


def ceil_to(c, multiple: int) -> Column:
    """Round an int column up to the next multiple (unchanged when already one)."""
    c = col(c)
    return F.when(c % multiple == 0, c).otherwise((F.floor(c / multiple) + 1) * multiple).cast("int")


def iou(ax1, ay1, ax2, ay2, bx1, by1, bx2, by2) -> Column:
    """Intersection over union of two corner boxes, in double precision.

    Overlap sides floor at zero; an inverted box or a zero union gives null,
    which never passes a threshold test.
    """
    ax1, ay1, ax2, ay2, bx1, by1, bx2, by2 = (col(c).cast("double") for c in
                                              (ax1, ay1, ax2, ay2, bx1, by1, bx2, by2))
    iw = F.greatest(F.least(ax2, bx2) - F.greatest(ax1, bx1), F.lit(0.0))
    ih = F.greatest(F.least(ay2, by2) - F.greatest(ay1, by1), F.lit(0.0))
    inter = iw * ih
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - inter
    inverted = (ax2 < ax1) | (ay2 < ay1) | (bx2 < bx1) | (by2 < by1)
    return F.when(inverted | (union == 0), F.lit(None).cast("double")).otherwise(inter / union)


def iou_struct(a: Column, b: Column) -> Column:
    """IoU of two ``struct<x1,y1,x2,y2>`` values (usable inside lambdas)."""
    return iou(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"], b["x2"], b["y2"])


def basename_no_ext(path) -> Column:
    """File name after the last '/' without its last extension."""
    name = F.regexp_extract(col(path), r"([^/]*)$", 1)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def file_name(path) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def parent_dir(path) -> Column:
    return F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)
