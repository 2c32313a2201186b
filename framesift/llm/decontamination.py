"""Finding benchmark passages in training text with suffix arrays.

Each run of training texts (a shard) gets an array of its word suffixes in
sorted order; every benchmark suffix is looked up in it by binary search.
Suffixes that start with words which no benchmark item has can't match, so a
shard's array holds only those that can.  Nothing is shuffled: the benchmark
goes to the documents, in blocks of bounded size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.llm.batches import append_columns
from framesift.llm.words import ALPHANUMERIC, hash_words, text_groups

WINDOW = 10
MATCH_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.int64())]))
BLOCK_BYTES = 8 << 20
MATCHES = "array<struct<start:long,n_words:long,item_id:long>>"


class BenchmarkIndex:
    """The windows of a block of benchmark items, as fixed-length strings of word numbers that sort like the words."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.ids = [i for i, _ in items]
        column = pa.array([t for _, t in items], pa.string())
        words, owner, self.vocabulary = [], [], np.zeros(0, np.uint64)
        at = 0
        for data, borders in text_groups(column):
            hashes, before = hash_words(data, borders, ALPHANUMERIC)
            words += [hashes[a:b] for a, b in zip(before, before[1:])]
        if words:
            self.vocabulary = np.unique(np.concatenate(words))
        keys, lengths = [], []
        for at, item in enumerate(words):
            if len(item):
                n = min(window, len(item))
                numbers = np.searchsorted(self.vocabulary, item) + 1
                found = np.zeros((len(item) - n + 1, window), ">u4")
                found[:, :n] = np.lib.stride_tricks.sliding_window_view(numbers, n)
                keys.append(found)
                lengths += [n] * len(found)
                owner += [at] * len(found)
        self.window, self.owner, self.lengths = window, np.array(owner, int), np.array(lengths, int)
        self.keys = (np.concatenate(keys) if keys else np.zeros((0, window))).astype(">u4")
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0
        self.seen = np.zeros(1 << 16, bool)
        self.seen[(self.vocabulary & np.uint64(0xFFFF)).astype(int)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1; 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.seen[(hashes & np.uint64(0xFFFF)).astype(int)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[place] == hashes[maybe]
        out[maybe[same]] = place[same] + 1
        return out

    def find(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of a shard's words where windows occur, and which windows those are."""
        none = np.zeros(0, int), np.zeros(0, int)
        if not len(self.keys) or not len(hashes):
            return none
        numbers = self.numbers(hashes)
        # How many words from each place on belong to the vocabulary and to the same text.
        stops = np.union1d(np.flatnonzero(numbers == 0), before)
        known = np.flatnonzero(numbers)
        room = stops[np.searchsorted(stops, known, "right")] - known
        starts, room = known[room >= self.shortest], room[room >= self.shortest]
        if not len(starts):
            return none
        padded = np.r_[numbers, np.zeros(self.window, np.int64)]
        suffixes = np.zeros((len(starts), self.window), ">u4")
        for k in range(self.window):
            suffixes[:, k] = np.where(room > k, padded[starts + k], 0)
        array = suffixes.view(f"S{4 * self.window}").ravel()
        order = np.argsort(array)
        array = array[order]
        # A window of fewer words matches every suffix that it starts, so its range ends at the next larger string.
        low = self.keys.view(f"S{4 * self.window}").ravel()
        above = self.keys.copy()
        above[np.arange(len(above)), self.lengths - 1] += 1
        first = np.searchsorted(array, low, "left")
        last = np.searchsorted(array, above.view(f"S{4 * self.window}").ravel(), "left")
        count = last - first
        windows = np.repeat(np.arange(len(count)), count)
        offsets = np.arange(len(windows)) - np.repeat(np.cumsum(count) - count, count)
        return starts[order[first[windows] + offsets]], windows

    def matches(self, places: np.ndarray, windows: np.ndarray) -> list[tuple[int, int, int]]:
        """Longest verbatim matches (start, words, item number) of one text: runs of windows of one item."""
        item, shift = self.owner[windows], places - windows
        order = np.lexsort((places, shift, item))
        places, item, shift, size = places[order], item[order], shift[order], self.lengths[windows[order]]
        new = np.r_[True, (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (places[1:] != places[:-1] + 1)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(places)] - 1
        return list(zip(places[first].tolist(), (places[last] + size[last] - places[first]).tolist(), item[first].tolist()))


def benchmark_blocks(benchmark: DataFrame, block_bytes: int):
    """The benchmark's (item_id, text) rows in blocks of about ``block_bytes``."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append ``n_words`` and ``matches``, the longest verbatim matches with benchmark items.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    A match covers ``window`` consecutive words of an item at least, or all of an item of
    fewer.  Null and empty texts have no words; repeated rows get the same result each;
    an item without an id is found, with a null item_id; an empty benchmark matches nothing.
    """
    context, kept = docs.sparkSession.sparkContext, [c for c in keep or docs.columns if c.lower() not in ("n_words", "matches")]
    out = docs.withColumn("matches", F.expr(f"cast(array() as {MATCHES})"))
    for block in benchmark_blocks(benchmark, block_bytes):
        shared = context.broadcast(BenchmarkIndex(block, window))
        out = append_columns(out.withColumnRenamed("matches", "matches so far"), partial(scanner, shared),
                             f"n_words long, matches {MATCHES}", docs.columns)
    return out.select(*kept, "n_words", "matches")


def scanner(shared):
    index = shared.value

    def scan(batch: pa.RecordBatch) -> list:
        counts, found = [], []
        for data, borders in text_groups(batch.column("text")):
            hashes, before = hash_words(data, borders, ALPHANUMERIC)
            counts.append(np.diff(before))
            rows = [[] for _ in range(len(borders) - 1)]
            places, windows = index.find(hashes, before)
            owner = np.searchsorted(before, places, "right") - 1
            for row in np.unique(owner).tolist():
                here = owner == row
                rows[row] = [{"start": a, "n_words": n, "item_id": index.ids[i]}
                             for a, n, i in index.matches(places[here] - before[row], windows[here])]
            found += rows
        found = [a + b for a, b in zip(batch.column("matches so far").to_pylist(), found)]
        return [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(found, MATCH_TYPE)]

    return scan


# Words inside any of the matches, each counted once.
COVERED = """aggregate(array_sort(matches), struct(0L as upto, 0L as n), (s, m) -> struct(
    greatest(s.upto, m.start + m.n_words) as upto,
    s.n + greatest(0L, m.start + m.n_words - greatest(s.upto, m.start)) as n), s -> s.n)"""


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document its words, how many lie in benchmark passages, and digests of the items they are from."""
    items = F.expr("array_sort(transform(array_distinct(filter(matches.item_id, i -> i is not null)), i -> cast(i as string)))")
    found = find_passages(docs.select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select("doc_id", "n_words", F.expr(COVERED).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    own = {c: f"own {c}" for c in docs.columns if c != "text"}
    found = find_passages(docs.withColumnsRenamed(own), benchmark).where(F.size("matches") == 0).drop("n_words", "matches")
    return found.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)
