"""Plate-network output operators.

The plate network scores a grid of cells over a vehicle crop (one cell per
16 input pixels).  Each cell has an object probability, a background
probability and six affine terms that place a unit square — the plate —
relative to the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import score_above
from framesift.operators.ranking import keep_apart

PLATE_THRESHOLD = 0.5
# Corners of the unit square in output order: top-left, top-right,
# bottom-right, bottom-left.
UNIT_CORNERS = ((-0.5, -0.5), (0.5, -0.5), (0.5, 0.5), (-0.5, 0.5))
# Half-extent of the canonical plate in cells: (208 + 40) / 2 / 16.
PLATE_SIDE = 7.75
CELL_PIXELS = 16


def corner_offsets(affine: F.Column) -> list[tuple[F.Column, F.Column]]:
    """Per corner ``(qx, qy)``: ``qx = max(a0,0)u + a1 v + a2``, ``qy = a3 u + max(a4,0) v + a5``."""
    a = [affine.getItem(i).cast("double") for i in range(6)]
    out = []
    for u, v in UNIT_CORNERS:
        qx = F.greatest(a[0], F.lit(0.0)) * u + a[1] * v + a[2]
        qy = a[3] * u + F.greatest(a[4], F.lit(0.0)) * v + a[5]
        out.append((qx, qy))
    return out


def decode_plate_quads(cells: DataFrame, threshold: float = PLATE_THRESHOLD) -> DataFrame:
    """Each cell with ``p_obj > threshold`` -> quadrilateral ``pts`` (fractions of the
    region), its bounding box and its score.  No suppression between quads.
    """
    kept = cells.filter(score_above("p_obj", threshold))
    grid_w = F.col("in_w").cast("double") / CELL_PIXELS
    grid_h = F.col("in_h").cast("double") / CELL_PIXELS
    pts = []
    for qx, qy in corner_offsets(F.col("affine")):
        px = (F.lit(PLATE_SIDE) * qx + F.col("cell_x") + 0.5) / grid_w
        py = (F.lit(PLATE_SIDE) * qy + F.col("cell_y") + 0.5) / grid_h
        pts.append(F.struct(px.alias("x"), py.alias("y")))
    out = kept.withColumns({"score": F.col("p_obj"), "pts": F.array(*pts)})
    xs = F.transform("pts", lambda p: p["x"])
    ys = F.transform("pts", lambda p: p["y"])
    return out.withColumns({"x_min": F.array_min(xs), "y_min": F.array_min(ys),
                            "x_max": F.array_max(xs), "y_max": F.array_max(ys)})


def to_frame_coords(quads: DataFrame, regions: DataFrame, keys=("image_id", "det_id")) -> DataFrame:
    """Region-relative quad points -> frame fractions: ``x1 + px (x2 - x1)``, likewise y.

    ``regions`` carries the vehicle boxes ``x1, y1, x2, y2`` per key; a quad
    is mapped once per matching region row and dropped without one.
    """
    boxes = regions.select(*keys, F.col("x1").alias("_rx1"), F.col("y1").alias("_ry1"),
                           F.col("x2").alias("_rx2"), F.col("y2").alias("_ry2"))
    joined = quads.join(boxes, list(keys))
    mapped = F.transform("pts", lambda p: F.struct(
        (F.col("_rx1") + p["x"] * (F.col("_rx2") - F.col("_rx1"))).alias("x"),
        (F.col("_ry1") + p["y"] * (F.col("_ry2") - F.col("_ry1"))).alias("y")))
    return joined.withColumn("pts", mapped).drop("_rx1", "_ry1", "_rx2", "_ry2")


def plate_presence(cells: DataFrame, threshold: float = PLATE_THRESHOLD,
                   keys=("image_id", "det_id")) -> DataFrame:
    """Per region: ``has_plate``, number of cells above the threshold, best ``p_obj``."""
    counting = score_above("p_obj", threshold)
    return (cells.groupBy(*keys)
            .agg(F.count_if(counting).alias("n_cells"),
                 F.max(F.when(~F.isnan("p_obj"), F.col("p_obj"))).alias("max_p_obj"))
            .withColumn("has_plate", F.col("n_cells") > 0))


def first_plate_vehicle(candidates: DataFrame, key: str = "image_id") -> DataFrame:
    """Per frame: number of candidate regions and the first (smallest det_id) with a plate.

    ``candidates`` has ``key, det_id, has_plate``.  The live detector stops
    at the first such vehicle, so its count is 0 or 1.
    """
    return (candidates.groupBy(key)
            .agg(F.count("*").alias("n_candidates"),
                 F.min(F.when(F.col("has_plate"), F.col("det_id"))).alias("plate_det_id")))


def is_finite(c: F.Column) -> F.Column:
    """Neither null nor NaN nor infinite."""
    return F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))


def outline_is_finite(pts: str = "pts") -> F.Column:
    return F.coalesce(F.forall(pts, lambda p: is_finite(p["x"]) & is_finite(p["y"])), F.lit(False))


def outline_box(pts: str = "pts") -> list[F.Column]:
    """``x1, y1, x2, y2`` of the box around an outline's points."""
    side = lambda pick, axis: pick(F.transform(pts, lambda p: p[axis]))
    return [side(F.array_min, "x").alias("x1"), side(F.array_min, "y").alias("y1"),
            side(F.array_max, "x").alias("x2"), side(F.array_max, "y").alias("y2")]


def read_numbers(characters: DataFrame, max_iou: float = 0.5, keys: tuple[str, ...] = ("image_id", "plate_no")) -> DataFrame:
    """``keys, number``: each plate's characters from left to right.

    ``characters`` holds ``keys, char_no, label, prob`` and ``box`` (centre and size).  Of guesses for one place, boxes with an IoU
    above ``max_iou``, the most probable stays.  Characters with a NaN probability or an impossible box are left
    out, and so are plates without any other.
    """
    b = F.col("box")
    sound = ~F.isnan("prob") & is_finite(b.cx) & is_finite(b.cy) & is_finite(b.w) & is_finite(b.h) & (b.w > 0) & (b.h > 0)
    packed = F.struct((-F.col("prob")).alias("_neg"), "char_no", "label", b.cx.alias("cx"), b.cy.alias("cy"), b.w.alias("w"), b.h.alias("h"),
                      (b.cx - b.w / 2).alias("x1"), (b.cy - b.h / 2).alias("y1"), (b.cx + b.w / 2).alias("x2"), (b.cy + b.h / 2).alias("y2"))
    plates = characters.filter(sound).groupBy(*keys).agg(F.sort_array(F.collect_list(packed)).alias("_chars"))
    kept = F.transform(keep_apart(plates, "_chars", max_iou), lambda c, i: F.struct(c["x1"].alias("left"), i.alias("visit"), c["label"].alias("label")))
    return plates.select(*keys, F.array_join(F.transform(F.sort_array(kept), lambda c: c["label"]), "").alias("number"))


def distinct_plates(quads: DataFrame, max_iou: float = 0.5, key: str = "image_id") -> DataFrame:
    """Each plate of a frame once: ``key, plate_no, det_id, score, pts``.

    ``quads`` holds frame-relative quads of all regions of a frame with ``det_id, cell_y, cell_x, score, pts``.  They are
    visited by descending score, then region, cell and points; one is kept unless its bounding box has an IoU above
    ``max_iou`` with that of a kept one.  Quads with a missing or non-finite coordinate are dropped.  A frame's
    quads are bounded by its regions' grids, so each frame is handled in one array expression.
    """
    packed = F.struct((-F.col("score")).alias("_neg"), "det_id", "cell_y", "cell_x", "pts", "score", *outline_box())
    frames = quads.filter(outline_is_finite()).groupBy(key).agg(F.sort_array(F.collect_list(packed)).alias("_quads"))
    return frames.select(key, F.posexplode(keep_apart(frames, "_quads", max_iou)).alias("_at", "_q")).select(
        key, (F.col("_at") + 1).alias("plate_no"), "_q.det_id", "_q.score", "_q.pts")
