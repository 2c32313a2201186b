"""Small PNG and JPEG helpers used inside Arrow batches.

Frames are stored as PNG (gray or colour) or JPEG bytes.  No imaging library
is assumed on the executors, so PNG is decoded here with ``zlib`` and NumPy.
JPEG pixels need a codec; for JPEG only the header is read (size, channels,
and a structural check), and pixel work takes a user-supplied decoder.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour type -> samples per pixel (gray, RGB, gray+alpha, RGBA).
PNG_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the per-scanline PNG filters; rows includes the filter byte."""
    kinds = rows[:, 0]
    data = rows[:, 1:]
    if not kinds.any():
        return data
    out = np.empty_like(data)
    prev = np.zeros(data.shape[1], dtype=np.uint8)
    for r in range(data.shape[0]):
        line = data[r]
        kind = kinds[r]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        elif kind == 2:
            cur = line + prev
        elif kind in (3, 4):
            cur = line.astype(np.int32)
            up = prev.astype(np.int32)
            for i in range(cur.shape[0]):
                left = cur[i - bpp] if i >= bpp else 0
                if kind == 3:
                    cur[i] = (cur[i] + ((left + up[i]) >> 1)) & 0xFF
                else:
                    upleft = up[i - bpp] if i >= bpp else 0
                    cur[i] = (cur[i] + _paeth(left, up[i], upleft)) & 0xFF
            cur = cur.astype(np.uint8)
        else:
            raise ValueError(f"bad PNG filter {kind}")
        out[r] = cur
        prev = cur
    return out


def png_header(data: bytes):
    """(width, height, channels) from a PNG header, or None."""
    if len(data) < 33 or data[:8] != PNG_SIGNATURE or data[12:16] != b"IHDR":
        return None
    width, height, depth, ctype = struct.unpack(">IIBB", data[16:26])
    if ctype not in PNG_CHANNELS:
        return (width, height, 3) if ctype == 3 else None
    return width, height, PNG_CHANNELS[ctype]


def decode_png(data: bytes) -> np.ndarray | None:
    """Decode 8-bit, non-interlaced PNG bytes to an ``(h, w, c)`` uint8 array.

    Returns None for anything that is not such a PNG or is damaged.
    """
    try:
        if data[:8] != PNG_SIGNATURE:
            return None
        pos = 8
        header = None
        idat = []
        palette = None
        while pos + 8 <= len(data):
            (length,) = struct.unpack(">I", data[pos:pos + 4])
            kind = data[pos + 4:pos + 8]
            body = data[pos + 8:pos + 8 + length]
            if len(body) < length:
                return None
            pos += 12 + length
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                break
        if header is None or not idat:
            return None
        width, height, depth, ctype, _, _, interlace = header
        if depth != 8 or interlace != 0 or width == 0 or height == 0:
            return None
        bpp = 1 if ctype == 3 else PNG_CHANNELS.get(ctype)
        if bpp is None:
            return None
        raw = zlib.decompress(b"".join(idat))
        stride = width * bpp + 1
        if len(raw) < stride * height:
            return None
        rows = np.frombuffer(raw, dtype=np.uint8)[:stride * height].reshape(height, stride)
        pixels = _unfilter(rows, bpp).reshape(height, width, bpp)
        if ctype == 3:
            if palette is None:
                return None
            pixels = palette[np.minimum(pixels[:, :, 0], len(palette) - 1)]
        return pixels
    except (ValueError, zlib.error, struct.error):
        return None


# JPEG start-of-frame markers that carry the image size (baseline,
# progressive and the other coding processes), i.e. SOF0..SOF15 except
# DHT (C4), JPG (C8) and DAC (CC).
JPEG_SOF_MARKERS = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7,
                    0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}


def jpeg_header(data: bytes):
    """(width, height, channels) of a structurally sound JPEG, or None.

    Walks the marker segments up to the start of scan and requires an end
    marker; pixel decoding is left to a codec.
    """
    if len(data) < 4 or data[:2] != b"\xff\xd8" or data[-2:] != b"\xff\xd9":
        return None
    pos = 2
    size = None
    while pos + 4 <= len(data):
        if data[pos] != 0xFF:
            return None
        marker = data[pos + 1]
        if marker == 0xFF:
            pos += 1
            continue
        (length,) = struct.unpack(">H", data[pos + 2:pos + 4])
        if length < 2 or pos + 2 + length > len(data):
            return None
        if marker in JPEG_SOF_MARKERS:
            if length < 8:
                return None
            height, width = struct.unpack(">HH", data[pos + 5:pos + 9])
            size = (width, height, data[pos + 9])
        if marker == 0xDA:
            return size if size and size[0] > 0 and size[1] > 0 else None
        pos += 2 + length
    return None


def decode_image(data: bytes) -> np.ndarray | None:
    """Pixels of a PNG payload as ``(h, w, c)`` uint8; None otherwise."""
    if data is None:
        return None
    return decode_png(bytes(data))


def image_info(data: bytes):
    """(width, height, channels) of a PNG or JPEG payload, or None if it does not decode."""
    if data is None:
        return None
    data = bytes(data)
    if data[:8] == PNG_SIGNATURE:
        pixels = decode_png(data)
        if pixels is None:
            return None
        return pixels.shape[1], pixels.shape[0], pixels.shape[2]
    return jpeg_header(data)


def to_gray(pixels: np.ndarray) -> np.ndarray:
    """BT.601 luma of an ``(h, w, c)`` image as uint8 ``(h, w)``; gray passes through."""
    if pixels.shape[2] in (1, 2):
        return pixels[:, :, 0]
    rgb = pixels[:, :, :3].astype(np.float32)
    luma = 0.299 * rgb[:, :, 0] + 0.587 * rgb[:, :, 1] + 0.114 * rgb[:, :, 2]
    return np.clip(np.rint(luma), 0, 255).astype(np.uint8)
