"""Spatial self-joins of boxes within a frame, without pairing every box with every other.

Boxes are spread over a coarse grid of cells (fractions of the frame, with
one overflow cell on each side for coordinates outside [0, 1]).  Two boxes
whose closed extents overlap share at least one cell; each pair is kept
only in the cell holding the low corner of their overlap, so every pair is
produced exactly once and only nearby boxes are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import iou

GRID = 8


def _cell(c, grid: int):
    return F.least(F.greatest(F.floor(c * F.lit(grid)), F.lit(-1)), F.lit(grid)).cast("int")


def _spread(boxes: DataFrame, key: str, grid: int) -> DataFrame:
    lo_x = F.least("x1", "x2")
    hi_x = F.greatest("x1", "x2")
    lo_y = F.least("y1", "y2")
    hi_y = F.greatest("y1", "y2")
    return (boxes.withColumns({"_lx": lo_x, "_ly": lo_y})
            .withColumn("_cx", F.explode(F.sequence(_cell(lo_x, grid), _cell(hi_x, grid))))
            .withColumn("_cy", F.explode(F.sequence(_cell(lo_y, grid), _cell(hi_y, grid)))))


def box_pairs(boxes: DataFrame, key: str = "image_id", grid: int = GRID, other: DataFrame | None = None) -> DataFrame:
    """Ordered pairs ``(a, b)`` of one ``key`` whose extents overlap, touching edges included.

    ``a`` rows come from ``boxes`` and ``b`` rows from ``other`` (default:
    ``boxes`` itself, so a row also pairs with itself).  Columns of each side
    are prefixed ``a_`` and ``b_``.
    """
    other = boxes if other is None else other

    def side(df: DataFrame, prefix: str) -> DataFrame:
        cols = [c for c in df.columns if c != key]
        spread = _spread(df, key, grid)
        return spread.select(key, "_cx", "_cy", *[F.col(c).alias(f"{prefix}{c}") for c in cols + ["_lx", "_ly"]])

    pairs = side(boxes, "a_").join(side(other, "b_"), [key, "_cx", "_cy"])
    home_x = _cell(F.greatest("a__lx", "b__lx"), grid)
    home_y = _cell(F.greatest("a__ly", "b__ly"), grid)
    pairs = pairs.filter((F.col("_cx") == home_x) & (F.col("_cy") == home_y))
    return pairs.drop("_cx", "_cy", "a__lx", "a__ly", "b__lx", "b__ly")


def overlap_join(boxes: DataFrame, min_iou: float = 0.5, key: str = "image_id", grid: int = GRID,
                 other: DataFrame | None = None) -> DataFrame:
    """Box pairs of one frame with IoU above ``min_iou``: ``key, det_a, det_b, iou``.

    Without ``other`` the boxes are paired among themselves with
    ``det_a < det_b``; with it, every box of ``boxes`` is paired with every
    overlapping box of ``other`` (say, detections with labels).  Inverted
    boxes have no IoU and never pair, so they are left out before the join.
    """
    def upright(df: DataFrame) -> DataFrame:
        return (df.filter((F.col("x2") >= F.col("x1")) & (F.col("y2") >= F.col("y1")))
                .select(key, "det_id", "x1", "y1", "x2", "y2"))
    pairs = box_pairs(upright(boxes), key, grid, None if other is None else upright(other))
    if other is None:
        pairs = pairs.filter(F.col("a_det_id") < F.col("b_det_id"))
    score = iou("a_x1", "a_y1", "a_x2", "a_y2", "b_x1", "b_y1", "b_x2", "b_y2")
    return (pairs.withColumn("iou", score).filter(F.col("iou") > F.lit(min_iou))
            .select(key, F.col("a_det_id").alias("det_a"), F.col("b_det_id").alias("det_b"), "iou"))


def containment_join(boxes: DataFrame, key: str = "image_id", grid: int = GRID, outer: DataFrame | None = None,
                     how: str = "inner") -> DataFrame:
    """Boxes lying wholly inside another box of the same frame, edges included.

    ``how="inner"`` gives ``(inner_det_id, outer_det_id)`` pairs; ``"semi"``
    and ``"anti"`` give the rows of ``boxes`` that lie inside some / no box
    of ``outer`` (default: ``boxes`` itself, a box never containing itself).
    The four corner comparisons are applied as stated, inverted boxes
    included; such pairs always have overlapping extents, so the grid finds
    them all.
    """
    same = outer is None
    sel = lambda df: df.select(key, "det_id", "x1", "y1", "x2", "y2")
    pairs = box_pairs(sel(boxes), key, grid, None if same else sel(outer))
    inside = ((F.col("a_x1") >= F.col("b_x1")) & (F.col("a_y1") >= F.col("b_y1"))
              & (F.col("a_x2") <= F.col("b_x2")) & (F.col("a_y2") <= F.col("b_y2")))
    if same:
        inside = inside & (F.col("a_det_id") != F.col("b_det_id"))
    found = (pairs.filter(inside)
             .select(key, F.col("a_det_id").alias("inner_det_id"), F.col("b_det_id").alias("outer_det_id"))
             .distinct())
    if how == "inner":
        return found
    if how not in ("semi", "anti"):
        raise ValueError(f"how must be inner, semi or anti, not {how!r}")
    inner_keys = found.select(key, F.col("inner_det_id").alias("det_id")).distinct()
    return boxes.join(inner_keys, [key, "det_id"], "left_semi" if how == "semi" else "left_anti")
