"""Warping and augmenting labelled plate images for training.

A sample is a frame and one labelled 4-point plate outline.  Warping maps
the outline onto a rectangle of a square canvas with a homography, then
applies a 3-D rotation seen through a pinhole; image and points move
together.  Augmentation draws the rectangle, angles, colour shift and mirror
from a generator seeded by ``(seed, image_id, shape_id, copy)``, so every
copy is reproducible however the table is partitioned.

Each frame's outlines arrive as an array column next to its payload and the
pixel work runs in ``mapInArrow`` with NumPy.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.arrow import BatchBuilder
from framesift.functions.png import decode_image

SAMPLE_DIM = 208
# Pinhole used for the 3-D rotation: centre of projection and scale.
Z_COP = 1000.0
DPP = 1000.0
# Augmentation ranges.
MAX_ANGLES = (80.0, 80.0, 45.0)
ANGLE_SUM_LIMIT = 120.0
ANGLE_SUM_DIVISOR = 205.0
HUE_SHIFT_DEG = 54.0
SAT_VAL_SHIFT = 0.15


def homography(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """3 x 3 matrix mapping four ``src`` points (2 x 4) onto ``dst`` (2 x 4)."""
    rows = []
    for (x, y), (u, v) in zip(src.T, dst.T):
        rows.append([-x, -y, -1, 0, 0, 0, u * x, u * y, u])
        rows.append([0, 0, 0, -x, -y, -1, v * x, v * y, v])
    _, _, vt = np.linalg.svd(np.asarray(rows, np.float64))
    h = vt[-1].reshape(3, 3)
    return h / h[2, 2] if abs(h[2, 2]) > 1e-12 else h


def rect_points(x1: float, y1: float, x2: float, y2: float) -> np.ndarray:
    """Corners of a rectangle in outline order: top-left, top-right, bottom-right, bottom-left."""
    return np.array([[x1, x2, x2, x1], [y1, y1, y2, y2]], np.float64)


def rotation_homography(w: float, h: float, angles_deg) -> np.ndarray:
    """Homography of a ``w x h`` canvas rotated in 3-D about its centre and projected back."""
    ax, ay, az = np.deg2rad(np.asarray(angles_deg, np.float64))
    rx = np.array([[1, 0, 0], [0, np.cos(ax), np.sin(ax)], [0, -np.sin(ax), np.cos(ax)]])
    ry = np.array([[np.cos(ay), 0, -np.sin(ay)], [0, 1, 0], [np.sin(ay), 0, np.cos(ay)]])
    rz = np.array([[np.cos(az), np.sin(az), 0], [-np.sin(az), np.cos(az), 0], [0, 0, 1]])
    corners = rect_points(0, 0, w, h)
    centred = np.vstack([corners - np.array([[w / 2], [h / 2]]), np.zeros((1, 4))])
    turned = rx @ ry @ rz @ centred
    scale = (Z_COP - turned[2]) / DPP
    projected = turned[:2] / scale + np.array([[w / 2], [h / 2]])
    return homography(corners, projected)


def warp_image(img: np.ndarray, t: np.ndarray, dim: int) -> np.ndarray:
    """``dim x dim`` bilinear inverse warp of a float ``(h, w, c)`` image; outside is black."""
    inv = np.linalg.inv(t)
    ys, xs = np.mgrid[0:dim, 0:dim].astype(np.float64)
    src = inv @ np.stack([xs.ravel(), ys.ravel(), np.ones(dim * dim)])
    with np.errstate(divide="ignore", invalid="ignore"):
        sx, sy = src[0] / src[2], src[1] / src[2]
    h, w, c = img.shape
    x0, y0 = np.floor(sx), np.floor(sy)
    fx, fy = sx - x0, sy - y0
    out = np.zeros((dim * dim, c), np.float64)
    for dy, wy in ((0, 1 - fy), (1, fy)):
        for dx, wx in ((0, 1 - fx), (1, fx)):
            xi, yi = x0 + dx, y0 + dy
            ok = np.isfinite(xi) & np.isfinite(yi) & (xi >= 0) & (xi < w) & (yi >= 0) & (yi < h)
            idx = np.where(ok)[0]
            out[idx] += (wx * wy)[idx, None] * img[yi[idx].astype(np.int64), xi[idx].astype(np.int64)]
    return out.reshape(dim, dim, c)


def apply_points(t: np.ndarray, pts: np.ndarray) -> np.ndarray:
    p = t @ np.vstack([pts, np.ones((1, pts.shape[1]))])
    return p[:2] / p[2]


def warp_sample(pixels: np.ndarray, pts: np.ndarray, rect, angles, dim: int = SAMPLE_DIM):
    """Map the outline ``pts`` (2 x 4, fractions of the frame) onto ``rect``
    (pixels of the canvas), rotate, and warp.  Returns the float image in
    [0, 1] and the moved points as fractions of ``dim``."""
    h, w = pixels.shape[:2]
    src = pts * np.array([[w], [h]], np.float64)
    t = rotation_homography(dim, dim, angles) @ homography(src, rect_points(*rect))
    img = warp_image(pixels.astype(np.float64) / 255.0, t, dim)
    return img, apply_points(t, src) / dim


def _rgb_to_hsv(rgb):
    r, g, b = rgb[..., 0], rgb[..., 1], rgb[..., 2]
    v = rgb.max(-1)
    c = v - rgb.min(-1)
    s = np.where(v > 0, c / np.where(v > 0, v, 1), 0)
    safe = np.where(c > 0, c, 1)
    hue = np.select([c == 0, v == r, v == g], [0.0, ((g - b) / safe) % 6, (b - r) / safe + 2], (r - g) / safe + 4)
    return np.stack([hue * 60.0, s, v], -1)


def _hsv_to_rgb(hsv):
    hue, s, v = hsv[..., 0] % 360.0, hsv[..., 1], hsv[..., 2]
    c = v * s
    x = c * (1 - np.abs((hue / 60.0) % 2 - 1))
    m = v - c
    k = (hue // 60).astype(int) % 6
    zero = np.zeros_like(c)
    r = np.choose(k, [c, x, zero, zero, x, c])
    g = np.choose(k, [x, c, c, x, zero, zero])
    b = np.choose(k, [zero, zero, x, c, c, x])
    return np.stack([r + m, g + m, b + m], -1)


def hsv_shift(rgb: np.ndarray, dh: float, ds: float, dv: float) -> np.ndarray:
    """Shift hue (degrees), saturation and value of a float RGB image, clipped to [0, 1]."""
    hsv = _rgb_to_hsv(np.clip(rgb, 0, 1))
    hsv[..., 0] += dh
    hsv[..., 1] = np.clip(hsv[..., 1] + ds, 0, 1)
    hsv[..., 2] = np.clip(hsv[..., 2] + dv, 0, 1)
    return np.clip(_hsv_to_rgb(hsv), 0, 1)


def sample_rng(seed: int, image_id: int, shape_id: int, copy: int) -> np.random.Generator:
    """A generator determined by the seed and the sample's key."""
    digest = hashlib.sha256(f"{seed}:{image_id}:{shape_id}:{copy}".encode()).digest()
    return np.random.default_rng(int.from_bytes(digest[:16], "little"))


def augment_sample(pixels: np.ndarray, pts: np.ndarray, rng: np.random.Generator, dim: int = SAMPLE_DIM):
    """One augmented copy: random rectangle, angles, colour shift and mirror.

    Angles are uniform in [0, 80] x [0, 80] x [0, 45] degrees; when they sum
    past 120 each becomes ``(angle / sum) * (its maximum / 205)``.  Returns
    the float RGB image and the moved points as fractions of ``dim``.
    """
    angles = rng.uniform(0, 1, 3) * np.asarray(MAX_ANGLES)
    total = angles.sum()
    if total > ANGLE_SUM_LIMIT:
        angles = (angles / total) * (np.asarray(MAX_ANGLES) / ANGLE_SUM_DIVISOR)
    width = rng.uniform(0.2 * dim, dim)
    height = width / rng.uniform(2.0, 4.0)
    x0 = rng.uniform(0, dim - width)
    y0 = rng.uniform(0, dim - height)
    rgb = pixels[:, :, :3] if pixels.shape[2] >= 3 else np.repeat(pixels[:, :, :1], 3, axis=2)
    img, moved = warp_sample(rgb, pts, (x0, y0, x0 + width, y0 + height), angles, dim)
    img = hsv_shift(img, rng.uniform(-HUE_SHIFT_DEG, HUE_SHIFT_DEG), rng.uniform(-SAT_VAL_SHIFT, SAT_VAL_SHIFT),
                    rng.uniform(-SAT_VAL_SHIFT, SAT_VAL_SHIFT))
    if rng.uniform() > 0.5:
        img = img[:, ::-1]
        moved = np.vstack([1.0 - moved[0], moved[1]])[:, [1, 0, 3, 2]]
    return img, moved


SAMPLE_SCHEMA = ("image_id long, shape_id int, copy int, dim int, n_channels int, data binary, "
                 "pts array<struct<x:double,y:double>>, x1 double, y1 double, x2 double, y2 double")


def _emit(out, image_id, shape_id, copy, img, moved):
    data = np.clip(np.rint(img * 255), 0, 255).astype(np.uint8).tobytes()
    out.append({"image_id": image_id, "shape_id": shape_id, "copy": copy, "dim": img.shape[0],
                "n_channels": img.shape[2], "data": data,
                "pts": [{"x": float(x), "y": float(y)} for x, y in moved.T],
                "x1": float(moved[0].min()), "y1": float(moved[1].min()),
                "x2": float(moved[0].max()), "y2": float(moved[1].max())}, len(data))


def _samples(frames: DataFrame, make):
    schema = pa.schema([
        ("image_id", pa.int64()), ("shape_id", pa.int32()), ("copy", pa.int32()), ("dim", pa.int32()),
        ("n_channels", pa.int32()), ("data", pa.binary()),
        ("pts", pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))),
        ("x1", pa.float64()), ("y1", pa.float64()), ("x2", pa.float64()), ("y2", pa.float64())])

    def run(batches):
        out = BatchBuilder(schema)
        for batch in batches:
            for image_id, payload, shapes in zip(batch.column("image_id").to_pylist(),
                                                 batch.column("payload").to_pylist(),
                                                 batch.column("shapes").to_pylist()):
                pixels = decode_image(payload)
                if pixels is None:
                    continue
                for s in shapes or []:
                    pts = np.array([[p["x"] for p in s["pts"]], [p["y"] for p in s["pts"]]], np.float64)
                    for copy, img, moved in make(image_id, s["shape_id"], pixels, pts):
                        _emit(out, image_id, s["shape_id"], copy, img, moved)
                        if out.full:
                            yield out.take()
        yield out.take()
    return frames.select("image_id", "payload", "shapes").mapInArrow(run, SAMPLE_SCHEMA)


def quads_per_image(shapes: DataFrame) -> DataFrame:
    """4-point outlines grouped per image: ``image_id, shapes array<struct<shape_id, pts>>``."""
    quads = shapes.filter(F.size("pts") == 4)
    return quads.groupBy("image_id").agg(F.collect_list(F.struct("shape_id", "pts")).alias("shapes"))


def warp_samples(frames: DataFrame, rect=None, angles=(15.0, 10.0, 5.0), dim: int = SAMPLE_DIM) -> DataFrame:
    """Warp every outline of ``frames`` (``image_id, payload, shapes``) onto ``rect``
    (default: a centred 3:1 rectangle half the canvas wide) with a fixed rotation."""
    rect = rect or (dim * 0.25, dim * (0.5 - 1 / 12), dim * 0.75, dim * (0.5 + 1 / 12))

    def make(image_id, shape_id, pixels, pts):
        img, moved = warp_sample(pixels, pts, rect, angles, dim)
        yield 0, img, moved
    return _samples(frames, make)


def augment_samples(frames: DataFrame, copies: int, seed: int, dim: int = SAMPLE_DIM) -> DataFrame:
    """``copies`` augmented copies of every outline of ``frames``, seeded per copy."""
    def make(image_id, shape_id, pixels, pts):
        for copy in range(copies):
            img, moved = augment_sample(pixels, pts, sample_rng(seed, image_id, shape_id, copy), dim)
            yield copy, img, moved
    return _samples(frames, make)
