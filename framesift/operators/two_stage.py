"""Plate detection with user-supplied models, in one stage or two.

The two-stage detector runs a vehicle model on every frame and a plate model
on the vehicles worth a search, in the first model's output order, and stops
at the first vehicle with a plate (so a frame's count is 0 or 1).  It is a
detector like any other (see ``operators.detect``): the plate-frame search,
the upload stream and the detection runs all take it.

Models are picklable factories with ``load()``, which runs once per task and
returns a callable; ``OnnxModel`` adapts an ONNX file through onnxruntime.
A vehicle model takes an ``(N, 3, 300, 300)`` float32 batch and returns, per
image, rows ``[_, class, score, x1, y1, x2, y2]`` (fractions); a plate model
takes one ``(1, h, w, 3)`` input and returns its ``(h/16, w/16, 8)`` cell grid
(p_obj, p_bg, six affine terms).  A model whose ``takes_pixels`` is true gets
the decoded ``(h, w, c)`` pixels of one frame or region instead, and as a
plate model it answers yes or no.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.functions.columns import VEHICLE_CLASSES, score_above
from framesift.functions.png import decode_image, to_gray
from framesift.operators import boxes as bx
from framesift.operators import ranking
from framesift.operators.images import MAX_FRAME_H, MAX_FRAME_W, resize_bicubic, to_tensor
from framesift.operators.plates import PLATE_THRESHOLD

# Frames that meet the vehicle network in one call.
VEHICLE_BATCH = 16


class OnnxModel:
    """A model file run with onnxruntime (CPU), loaded once per task."""

    def __init__(self, path: str):
        self.path = path

    def load(self):
        import onnxruntime as ort
        session = ort.InferenceSession(self.path, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name
        return lambda batch: session.run(None, {name: batch})[0]


class WholeFrameVehicleModel:
    """Model-free vehicle stage: one car covering each whole frame, score 1."""

    def load(self):
        def run(batch):
            return np.tile(np.array([[[0, 3, 1.0, 0.0, 0.0, 1.0, 1.0]]], np.float32), (len(batch), 1, 1))
        return run


class BrightCellPlateModel:
    """Model-free plate stage: a cell holds a plate when it contains a pixel
    at least ``level`` (on the network's [0, 1] scale)."""

    def __init__(self, level: float = 0.98):
        self.level = level

    def load(self):
        level = self.level

        def run(tensor):
            img = tensor[0].max(axis=2)
            h, w = img.shape
            cells = img[: h // 16 * 16, : w // 16 * 16].reshape(h // 16, 16, w // 16, 16).max(axis=(1, 3))
            p = (cells >= level).astype(np.float32)
            out = np.zeros((h // 16, w // 16, 8), np.float32)
            out[:, :, 0], out[:, :, 1] = p, 1 - p
            return out
        return run


class BrightVehicleModel:
    """Model-free vehicle stage: one car from the first to the last column and row that hold
    a gray value of ``level`` or more, none without such a value."""

    takes_pixels = True

    def __init__(self, level: int = 90):
        self.level = level

    def load(self):
        def run(pixels):
            bright = to_gray(pixels) >= self.level
            if not bright.any():
                return []
            h, w = bright.shape
            columns, rows = np.flatnonzero(bright.any(0)), np.flatnonzero(bright.any(1))
            # The middle of a pixel stays inside it whatever the rounding.
            return [[0, 3, 1.0, (columns[0] + .5) / w, (rows[0] + .5) / h, (columns[-1] + .5) / w, (rows[-1] + .5) / h]]
        return run


class BrightPlateModel:
    """Model-free plate stage: a region shows a plate when a gray value reaches ``level``."""

    takes_pixels = True

    def __init__(self, level: int = 255):
        self.level = level

    def load(self):
        return lambda pixels: bool((to_gray(pixels) >= self.level).any())


class BrightQuarterModel:
    """Model-free single-stage model: a box for each quarter of the frame, scored 0.3 if a gray
    value in it reaches ``level`` and 0.29 otherwise."""

    takes_pixels = True

    def __init__(self, level: int = 255):
        self.level = level

    def load(self):
        def run(pixels):
            gray = to_gray(pixels)
            h, w = gray.shape
            return [[0, 1, 0.3 if (gray[rows, columns] >= self.level).any() else 0.29, x, y, x + .5, y + .5]
                    for y, rows in ((0, slice(h // 2)), (.5, slice(h // 2, h)))
                    for x, columns in ((0, slice(w // 2)), (.5, slice(w // 2, w)))]
        return run


@dataclass
class FrameSearch:
    """What the two stages found on one frame: regions worth a search, and the vehicle whose plate was seen."""

    n_regions: int
    plate_det_id: int | None


class TwoStageDetector:
    """Vehicles first, then a plate inside one of them.

    ``decoder`` turns a payload into ``(h, w, c)`` pixels, or None for one it
    can't read, which has no count.  Frames larger than ``max_w`` x ``max_h``
    are shrunk to fit before the first model.
    """

    def __init__(self, vehicle_model, plate_model, decoder=decode_image, max_w: int = MAX_FRAME_W,
                 max_h: int = MAX_FRAME_H, threshold: float = PLATE_THRESHOLD):
        self.vehicle_model, self.plate_model, self.decoder = vehicle_model, plate_model, decoder
        self.max_w, self.max_h, self.threshold = max_w, max_h, threshold

    def _fitted(self, payload) -> np.ndarray | None:
        pixels = self.decoder(payload)
        if pixels is None or pixels.size == 0:
            return None
        h, w, _ = pixels.shape
        factor = min(self.max_w / w, self.max_h / h, 1.0)
        return resize_bicubic(pixels, max(1, int(w * factor)), max(1, int(h * factor))) if factor < 1 else pixels

    def load_search(self):
        """A function from payloads to a ``FrameSearch`` each, None for those that can't be read."""
        find, see = self.vehicle_model.load(), self.plate_model.load()

        def vehicles(frames):
            if getattr(self.vehicle_model, "takes_pixels", False):
                return map(find, frames)
            return find(np.concatenate([to_tensor(f, "vehicle") for f in frames])) if frames else []

        def has_plate(region):
            if getattr(self.plate_model, "takes_pixels", False):
                return see(region)
            size = bx.plate_input_size(region.shape[1], region.shape[0])
            return bool((see(to_tensor(region, "plate", size))[:, :, 0] > self.threshold).any())

        def search(payloads):
            for start in range(0, len(payloads), VEHICLE_BATCH):
                frames = [self._fitted(p) for p in payloads[start:start + VEHICLE_BATCH]]
                found = iter(vehicles([f for f in frames if f is not None]))
                for frame in frames:
                    if frame is None:
                        yield None
                        continue
                    regions = search_regions(next(found), frame.shape[1], frame.shape[0])
                    plate = next((det_id for det_id, left, top, right, bottom in regions
                                  if has_plate(frame[top:bottom, left:right])), None)
                    yield FrameSearch(len(regions), plate)
        return search

    def load(self):
        search = self.load_search()
        return lambda payloads: [f and int(f.plate_det_id is not None) for f in search(payloads)]


def search_regions(detections, width: int, height: int) -> list[tuple[int, int, int, int, int]]:
    """``(det_id, left, top, right, bottom)`` of the vehicles worth a plate search, in output order.

    The rules of ``boxes.filter_detections``, ``to_pixel_boxes`` and ``filter_aspect`` for one frame's rows; like
    there, a side beyond the frame ends at it and NaN counts as 0.
    """
    found = []
    for det_id, row in enumerate(detections):
        if int(row[1]) not in VEHICLE_CLASSES or not np.float32(row[2]) > np.float32(bx.VEHICLE_THRESHOLD):
            continue
        corners = np.array(row[3:7], np.float32) * np.array([width, height] * 2, np.float32)
        left, top, right, bottom = np.clip(np.nan_to_num(corners, posinf=2**30, neginf=-2**30), -2**30, 2**30).astype(int).tolist()
        left, top, right, bottom = max(left, 0), max(top, 0), min(right, width - 1), min(bottom, height - 1)
        w, h = right - left, bottom - top
        if w > 0 and h > 0 and np.float32(max(w, h) / min(w, h)) <= bx.MAX_ASPECT:
            found.append((det_id, left, top, right, bottom))
    return found


def detect_two_stage(frames: DataFrame, vehicle_model, plate_model, decoder=decode_image) -> DataFrame:
    """``image_id, n_regions, plate_det_id, count, has_plate`` for every row of ``image_id, payload``.

    Both stages run in the task that read the frame, in one pass.  A payload
    that can't be read keeps its row, with nulls in the other columns.
    """
    detector = TwoStageDetector(vehicle_model, plate_model, decoder)

    def run(batches):
        search = None
        for batch in batches:
            search = search or detector.load_search()
            found = list(search(batch.column("payload").to_pylist()))
            counts = [f and int(f.plate_det_id is not None) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("image_id"), pa.array([f and f.n_regions for f in found], pa.int32()),
                 pa.array([f and f.plate_det_id for f in found], pa.int32()), pa.array(counts, pa.int32())],
                names=["image_id", "n_regions", "plate_det_id", "count"])

    found = frames.select("image_id", "payload").mapInArrow(run, "image_id long, n_regions int, plate_det_id int, count int")
    return found.withColumn("has_plate", F.col("count") > 0)


def batch_pixels(batch: pa.RecordBatch, decoder):
    """Pixels of each row: of its ``payload``, or of the image table's columns (colour stored as BGR); None if unreadable."""
    if "payload" in batch.schema.names:
        yield from map(decoder, batch.column("payload").to_pylist())
        return
    columns = (batch.column(c).to_pylist() for c in ("height", "width", "n_channels", "data"))
    for height, width, channels, data in zip(*columns):
        if height <= 0 or width <= 0:
            yield None
            continue
        pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
        yield pixels if channels < 3 else pixels[:, :, [2, 1, 0, 3][:channels]]


def run_model_rows(frames: DataFrame, model, preset: str, decoder=decode_image) -> DataFrame:
    """Run a single-stage model on every frame: ``image_id, W, H, rows``.

    ``frames`` holds ``image_id`` and either ``payload`` or an image table's
    ``height, width, n_channels, data``.  ``model.load()`` returns a callable taking one preset tensor (or
    pixels, with ``takes_pixels``) and returning its output rows, one array of
    floats per candidate.  Unreadable frames keep their row, with nulls.
    """
    def run(batches):
        fn = None
        for batch in batches:
            fn = fn or model.load()
            ws, hs, rows = [], [], []
            for pixels in batch_pixels(batch, decoder):
                readable = pixels is not None
                ws.append(pixels.shape[1] if readable else None)
                hs.append(pixels.shape[0] if readable else None)
                taken = pixels if not readable or getattr(model, "takes_pixels", False) else to_tensor(pixels, preset)
                rows.append([[float(x) for x in row] for row in fn(taken)] if readable else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("image_id"), pa.array(ws, pa.int32()), pa.array(hs, pa.int32()),
                 pa.array(rows, pa.list_(pa.list_(pa.float32())))], names=["image_id", "W", "H", "rows"])
    wanted = ["payload"] if "payload" in frames.columns else ["height", "width", "n_channels", "data"]
    kind = frames.schema["image_id"].dataType.simpleString()
    return frames.select("image_id", *wanted).mapInArrow(run, f"image_id {kind}, W int, H int, rows array<array<float>>")


def detect_single_stage(frames: DataFrame, model, preset: str = "ssd", decoder=decode_image) -> DataFrame:
    """``image_id, readable, width, height, n_plates, has_plate`` of each frame, from a single-stage model.

    ``ssd``: rows ``[_, class, score, x1, y1, x2, y2]``; boxes of any class
    with score at least 0.3 are counted, in place.  ``yolo``: rows ``[cx, cy, w, h, _,
    score, ...]``; rows above 0.5 are decoded to pixel boxes, suppressed at
    IoU 0.4 and counted.  Unreadable frames keep their row, with null counts.
    """
    rows = run_model_rows(frames, model, preset, decoder)
    if preset == "ssd":
        counted = rows.withColumn("n", F.size(F.filter("rows", lambda r: score_above(r[2], 0.3, inclusive=True))))
    elif preset == "yolo":
        rows = rows.distinct()
        candidates = rows.select("image_id", "W", "H", F.posexplode("rows").alias("det_id", "values"))
        boxes = bx.decode_center_boxes(candidates, threshold=0.5)
        kept = ranking.suppress_overlaps(boxes.select(
            "image_id", "det_id", "score", F.col("left").alias("x1"), F.col("top").alias("y1"),
            (F.col("left") + F.col("width")).alias("x2"), (F.col("top") + F.col("height")).alias("y2")), 0.4)
        counts = kept.groupBy("image_id").agg(F.count("*").alias("n"))
        counted = rows.join(counts, "image_id", "left").fillna(0, ["n"])
    else:
        raise ValueError(f"no single-stage preset {preset!r}")
    readable = F.col("rows").isNotNull()
    n = F.when(readable, F.col("n").cast("int"))
    return counted.select("image_id", readable.alias("readable"), F.col("W").alias("width"), F.col("H").alias("height"),
                          n.alias("n_plates"), (n > 0).alias("has_plate"))
