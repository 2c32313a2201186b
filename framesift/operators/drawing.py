"""Annotated image tables: detection boxes and plate outlines drawn on frames.

Outlines are one pixel wide, black on gray frames and green on colour
frames.  Each frame's boxes and polygons arrive as array columns next to its
payload, and drawing runs in ``mapInArrow`` in the task holding the frame.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from framesift.functions.arrow import BatchBuilder
from framesift.functions.png import decode_image, to_gray
from framesift.operators.images import IMAGE_TABLE

# Outline colours: black on gray frames, green (RGB) on colour frames.
GRAY_INK = (0,)
COLOUR_INK = (0, 255, 0)


def draw_line(img: np.ndarray, x0: float, y0: float, x1: float, y1: float, ink) -> None:
    """Draw a straight segment (pixel centres rounded), clipped to the image."""
    n = int(max(abs(x1 - x0), abs(y1 - y0))) + 1
    xs = np.rint(np.linspace(x0, x1, n)).astype(np.int64)
    ys = np.rint(np.linspace(y0, y1, n)).astype(np.int64)
    inside = (xs >= 0) & (xs < img.shape[1]) & (ys >= 0) & (ys < img.shape[0])
    img[ys[inside], xs[inside]] = ink


def draw_rect(img: np.ndarray, left: int, top: int, right: int, bottom: int, ink) -> None:
    for a, b in (((left, top), (right, top)), ((right, top), (right, bottom)),
                 ((right, bottom), (left, bottom)), ((left, bottom), (left, top))):
        draw_line(img, a[0], a[1], b[0], b[1], ink)


def draw_polygon(img: np.ndarray, pts, ink) -> None:
    """Closed outline through ``pts`` given as fractions of the frame."""
    h, w = img.shape[:2]
    px = [(p["x"] * w, p["y"] * h) for p in pts]
    for a, b in zip(px, px[1:] + px[:1]):
        draw_line(img, a[0], a[1], b[0], b[1], ink)


def annotate(frames: DataFrame, decoder=decode_image) -> DataFrame:
    """Draw each frame's ``boxes`` (pixel ``left, top, right, bottom``) and
    ``shapes`` (arrays of fractional points) onto its decoded pixels.

    Returns the image table (``image_id, height, width, n_channels, data``)
    plus ``n_boxes`` and ``n_shapes``; undecodable payloads
    keep their row, with nulls.
    """
    schema = pa.schema([("image_id", pa.int64()), ("height", pa.int32()), ("width", pa.int32()),
                        ("n_channels", pa.int32()), ("data", pa.binary()), ("n_boxes", pa.int32()),
                        ("n_shapes", pa.int32())])

    def run(batches):
        out = BatchBuilder(schema)
        for batch in batches:
            for image_id, payload, boxes, shapes in zip(batch.column("image_id").to_pylist(),
                                                        batch.column("payload").to_pylist(),
                                                        batch.column("boxes").to_pylist(),
                                                        batch.column("shapes").to_pylist()):
                pixels = decoder(payload)
                if pixels is None:
                    out.append(dict.fromkeys(schema.names) | {"image_id": image_id})
                    continue
                img = np.array(pixels[:, :, :3] if pixels.shape[2] >= 3 else pixels[:, :, :1])
                ink = GRAY_INK if img.shape[2] == 1 else COLOUR_INK
                for b in boxes or []:
                    draw_rect(img, b["left"], b["top"], b["right"], b["bottom"], ink)
                for pts in shapes or []:
                    draw_polygon(img, pts, ink)
                out.append({"image_id": image_id, "height": img.shape[0], "width": img.shape[1],
                            "n_channels": img.shape[2], "data": img.tobytes(), "n_boxes": len(boxes or []),
                            "n_shapes": len(shapes or [])}, img.nbytes)
                if out.full:
                    yield out.take()
        yield out.take()
    return frames.select("image_id", "payload", "boxes", "shapes").mapInArrow(
        run, IMAGE_TABLE + ", n_boxes int, n_shapes int")


def black_out(frames: DataFrame, decoder=decode_image) -> DataFrame:
    """Gray frames with the inside of each of their ``boxes`` (``x1, y1, x2, y2``, fractions of the frame) set to 0.

    ``frames`` holds ``image_id, payload, boxes``.  Returns ``image_id, width, height, n_hidden`` (pixels inside any box) and
    ``pixels``, one byte each from the top left.  A pixel that a box touches is hidden.  Undecodable payloads
    keep their row, with nulls.
    """
    schema = pa.schema([("image_id", pa.int64()), ("width", pa.int32()), ("height", pa.int32()), ("n_hidden", pa.int64()), ("pixels", pa.binary())])

    def span(low: float, high: float, size: int) -> slice:
        # Clamped before rounding: plates may lie far outside the frame.
        low, high = (min(max(v * size, -1.0), size + 1.0) for v in (low, high))
        return slice(max(math.floor(low), 0), max(math.ceil(high), 0))

    def run(batches):
        out = BatchBuilder(schema)
        for batch in batches:
            for image_id, payload, boxes in zip(*(batch.column(c).to_pylist() for c in ("image_id", "payload", "boxes"))):
                decoded = decoder(payload)
                if decoded is None:
                    out.append(dict.fromkeys(schema.names) | {"image_id": image_id})
                    continue
                gray = np.array(to_gray(decoded))
                hidden = np.zeros(gray.shape, bool)
                for b in boxes or []:
                    hidden[span(b["y1"], b["y2"], gray.shape[0]), span(b["x1"], b["x2"], gray.shape[1])] = True
                gray[hidden] = 0
                out.append({"image_id": image_id, "width": gray.shape[1], "height": gray.shape[0],
                            "n_hidden": int(hidden.sum()), "pixels": gray.tobytes()}, gray.nbytes)
                if out.full:
                    yield out.take()
        yield out.take()
    return frames.select("image_id", "payload", "boxes").mapInArrow(run, "image_id long, width int, height int, n_hidden long, pixels binary")
