"""Words of many texts at once, as 64-bit hashes, straight from their UTF-8 bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
GROUP_BYTES = 4 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)

# Words between white space, and words of digits, letters and all non-ASCII characters (A-Z in lower case).
VISIBLE = np.ones(256, bool)
VISIBLE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * SPREAD
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(SLICE, x, np.uint64)]) for x in (BASE, pow(BASE, -1, 1 << 64)))


def text_groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text borders of runs of texts of about GROUP_BYTES (or one longer text); null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + GROUP_BYTES, "right")) - 1)
        yield data[borders[first]:borders[last]], borders[first:last + 1] - borders[first]
        first = last


def hash_words(data: np.ndarray, borders: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and for each border how many words lie before it."""
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = borders[(borders > 0) & (borders < len(data))]
    opens[cuts], closes[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    power, inverse = powers()
    i = 0
    while i < len(starts):  # in slices, so that memory beyond the hashes stays bounded
        low = starts[i]
        j = int(np.searchsorted(ends, low + SLICE, "right"))
        if j <= i:  # a word longer than a slice
            word = LOWER[data[low:ends[i]]].tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        part = data[low:ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(VALUE[LOWER[part]] * power[:len(part)], out=sums[1:])
        hashes[i:j] = mixed((sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low])
        i = j
    return hashes, np.searchsorted(starts, borders)
