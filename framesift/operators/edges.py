"""Model-free plate candidates: edge contours and their bounding boxes.

Per frame (inside ``mapInArrow``): gray, bilateral filter, Canny edges, then
8-connected edge components as contours; every contour point is emitted as a
row.  Spark then aggregates the points of each contour into its bounding box
(the per-image grouping is map-side, so only one row per contour crosses the
shuffle), keeps boxes large enough to hold a plate, and counts them.

The filters follow the usual definitions (Gaussian spatial and range
weights with reflected borders; Sobel gradients with the L1 magnitude,
non-maximum suppression and hysteresis), so results match other
implementations closely but not pixel for pixel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.png import decode_image, to_gray

# Bilateral filter: neighbourhood diameter, colour and space sigmas.
BILATERAL = (11, 17.0, 17.0)
# Canny hysteresis thresholds (low, high).
CANNY = (50.0, 200.0)
# A contour box needs at least this many points and must exceed this size.
MIN_POINTS = 4
MIN_WIDTH = 25
MIN_HEIGHT = 15

POINTS_SCHEMA = "image_id long, row_id long, contour_id int, x int, y int"


def bilateral(gray: np.ndarray, diameter: int = 11, sigma_color: float = 17.0, sigma_space: float = 17.0) -> np.ndarray:
    """Edge-preserving smoothing of a uint8 image over a disc of ``diameter`` pixels.

    Range weights come from a 256-entry table of gray-level differences.
    """
    r = diameter // 2
    img = gray.astype(np.int16)
    pad = np.pad(img, r, mode="reflect") if min(img.shape) > r else np.pad(img, r, mode="edge")
    h, w = img.shape
    range_lut = np.exp(-(np.arange(256, dtype=np.float32) ** 2) / (2 * sigma_color ** 2)).astype(np.float32)
    num = np.zeros((h, w), np.float32)
    den = np.zeros((h, w), np.float32)
    for dy in range(-r, r + 1):
        for dx in range(-r, r + 1):
            d2 = dx * dx + dy * dy
            if d2 > r * r:
                continue
            shifted = pad[r + dy:r + dy + h, r + dx:r + dx + w]
            wgt = range_lut[np.abs(shifted - img)] * np.float32(np.exp(-d2 / (2 * sigma_space ** 2)))
            num += wgt * shifted
            den += wgt
    return np.clip(np.rint(num / den), 0, 255).astype(np.uint8)


def _label(mask: np.ndarray) -> np.ndarray:
    """8-connected component labels (smallest pixel index of the component), -1 outside."""
    h, w = mask.shape
    big = h * w
    labels = np.where(mask, np.arange(big).reshape(h, w), big)
    while True:
        pad = np.pad(labels, 1, constant_values=big)
        best = labels.copy()
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                np.minimum(best, pad[1 + dy:1 + dy + h, 1 + dx:1 + dx + w], out=best)
        best = np.where(mask, best, big)
        flat = best.ravel()
        inside = flat < big
        flat[inside] = np.minimum(flat[inside], flat[flat[inside]])
        if np.array_equal(best, labels):
            return np.where(mask, labels, -1)
        labels = best


def canny(gray: np.ndarray, low: float = 50.0, high: float = 200.0) -> np.ndarray:
    """Boolean edge map: Sobel L1 magnitude, non-maximum suppression, hysteresis."""
    img = np.pad(gray.astype(np.float32), 1, mode="reflect") if min(gray.shape) > 1 else np.pad(
        gray.astype(np.float32), 1, mode="edge")
    gx = (img[:-2, 2:] + 2 * img[1:-1, 2:] + img[2:, 2:]) - (img[:-2, :-2] + 2 * img[1:-1, :-2] + img[2:, :-2])
    gy = (img[2:, :-2] + 2 * img[2:, 1:-1] + img[2:, 2:]) - (img[:-2, :-2] + 2 * img[:-2, 1:-1] + img[:-2, 2:])
    mag = np.abs(gx) + np.abs(gy)
    m = np.pad(mag, 1)
    h, w = mag.shape
    angle = (np.rad2deg(np.arctan2(gy, gx)) + 180.0) % 180.0
    # Neighbours along the gradient for the four quantised directions.
    pairs = {0: ((0, 1), (0, -1)), 45: ((1, 1), (-1, -1)), 90: ((1, 0), (-1, 0)), 135: ((1, -1), (-1, 1))}
    bins = np.select([(angle < 22.5) | (angle >= 157.5), angle < 67.5, angle < 112.5], [0, 45, 90], 135)
    keep = np.zeros_like(mag, dtype=bool)
    for b, ((ay, ax), (by, bx)) in pairs.items():
        a = m[1 + ay:1 + ay + h, 1 + ax:1 + ax + w]
        c = m[1 + by:1 + by + h, 1 + bx:1 + bx + w]
        keep |= (bins == b) & (mag > a) & (mag >= c)
    candidate = keep & (mag > low)
    labels = _label(candidate)
    strong = np.unique(labels[candidate & (mag > high)])
    return candidate & np.isin(labels, strong)


def contour_points(gray: np.ndarray, bilateral_params=BILATERAL, canny_params=CANNY):
    """``(contour_id, xs, ys)`` of the edge components of a gray image."""
    edges = canny(bilateral(gray, *bilateral_params), *canny_params)
    labels = _label(edges)
    ys, xs = np.nonzero(edges)
    ids = labels[ys, xs]
    _, dense = np.unique(ids, return_inverse=True)
    return dense.astype(np.int32), xs.astype(np.int32), ys.astype(np.int32)


def edge_points(frames: DataFrame) -> DataFrame:
    """Contour points of every frame row: ``image_id, row_id, contour_id, x, y``.

    ``row_id`` tells stored copies of one frame apart, so a replayed frame
    never merges its points into the original's contours.
    """
    def run(batches):
        for batch in batches:
            out_id, out_r, out_c, out_x, out_y = [], [], [], [], []
            for image_id, row_id, payload in zip(batch.column("image_id").to_pylist(),
                                                 batch.column("row_id").to_pylist(),
                                                 batch.column("payload").to_pylist()):
                pixels = decode_image(payload)
                if pixels is None:
                    continue
                cid, xs, ys = contour_points(to_gray(pixels))
                out_id.append(np.full(len(cid), image_id, np.int64))
                out_r.append(np.full(len(cid), row_id, np.int64))
                out_c.append(cid)
                out_x.append(xs)
                out_y.append(ys)
            cat = lambda parts, dt: np.concatenate(parts) if parts else np.zeros(0, dt)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cat(out_id, np.int64)), pa.array(cat(out_r, np.int64)), pa.array(cat(out_c, np.int32)),
                 pa.array(cat(out_x, np.int32)), pa.array(cat(out_y, np.int32))],
                names=["image_id", "row_id", "contour_id", "x", "y"])
    rows = frames.select("image_id", F.monotonically_increasing_id().alias("row_id"), "payload")
    return rows.mapInArrow(run, POINTS_SCHEMA)


def contour_boxes(points: DataFrame, min_points: int = MIN_POINTS, min_width: int = MIN_WIDTH,
                  min_height: int = MIN_HEIGHT) -> DataFrame:
    """Bounding box of each contour with enough points, kept when wider than
    ``min_width`` and taller than ``min_height`` (width = max x - min x)."""
    boxes = points.groupBy("image_id", "row_id", "contour_id").agg(
        F.count("*").alias("n_points"), F.min("x").alias("left"), F.min("y").alias("top"),
        F.max("x").alias("right"), F.max("y").alias("bottom"))
    boxes = boxes.withColumns({"width": F.col("right") - F.col("left"), "height": F.col("bottom") - F.col("top")})
    kept = boxes.filter((F.col("n_points") >= min_points) & (F.col("width") > min_width)
                        & (F.col("height") > min_height))
    # Copies of one frame give identical boxes: keep one per frame and contour.
    return kept.drop("row_id").dropDuplicates(["image_id", "contour_id"])
