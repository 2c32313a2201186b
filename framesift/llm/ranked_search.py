"""Exact ranked search for texts, with ball trees over sparse term vectors.

A document's score for an item is an inner product: how often each term occurs in the document, dampened by its length, times the
term's weight, summed over the item's terms.  Each task packs its documents into blocks, and arranges a block as a
tree of balls: documents split by which of two far ones they are closer to, each node with its centroid and the
distance of the furthest document.  No document of a node scores above

    item . centroid + |item| * radius

so the search opens the most promising node first and stops when none can reach the tenth best score so far.  Bounds are
rounded up by more than floating point can err, and scores are exact integers, so the result is that of scoring everything.

Items are searched in blocks of bounded size.  A document's vector holds only terms that the block's items use.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesift.llm.batches import append_columns, texts_of
from framesift.llm.saved import saved

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
B_PERCENT = 75  # how much a document's length counts
ITEM_CHARS = 2_000_000  # of a block of items
BLOCK_CELLS = 8 << 20  # documents times terms of a block
LEAF = 32
VECTOR = np.dtype([("term", "<u4"), ("count", "<u4")])


def terms_of(text: str) -> list[str]:
    # Other characters than A-Z stay as they are, so the text is not lower-cased as a whole.
    return TERM.findall(text.lower() if text.isascii() else text.translate(LOWER))


def item_blocks(items: DataFrame, max_chars: int) -> Iterator[list[tuple[int, Counter]]]:
    """Items with their terms, in blocks of about ``max_chars`` (or one longer item); one block is held at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        text = row["text"] or ""
        if block and size + len(text) > max_chars:
            yield block
            block, size = [], 0
        block.append((row["item_id"], Counter(terms_of(text))))
        size += len(text)
    if block:
        yield block


def term_vectors(docs: DataFrame, places) -> DataFrame:
    """``doc_id``, ``n_terms`` and ``vector``: the places and counts of those terms that ``places`` (a broadcast dict) knows."""
    def start():
        known = places.value

        def each(batch: pa.RecordBatch) -> list:
            sizes, vectors = [], []
            for text in texts_of(batch):
                terms = terms_of(text)
                found = Counter(filter(known.__contains__, terms))
                sizes.append(len(terms))
                vectors.append(np.array([(known[t], n) for t, n in found.items()], VECTOR).tobytes())
            return [pa.array(sizes, pa.int64()), pa.array(vectors, pa.binary())]
        return each

    return append_columns(docs.select("doc_id", "text"), start, "n_terms long, vector binary", ["doc_id"])


def document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the block; one row for each term comes to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            for vector in batch.column(0).to_pylist():
                held[np.frombuffer(vector, VECTOR)["term"]] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(held[some], pa.int64())], names=["term", "held"])

    counted = vectors.select("vector").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    found = counted.toArrow()
    frequencies = np.zeros(n_terms, np.int64)
    frequencies[found.column("term").to_numpy()] = found.column("held").to_numpy()
    return frequencies


def dampened(counts: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """A term's part in the score before its weight: grows with its count, ever slower, and shrinks in long documents."""
    # In Python integers, because the product with the number of documents may pass 64 bits.
    length = np.array([100 - B_PERCENT + B_PERCENT * n * n_docs // all_terms for n in n_terms.tolist()], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class BallTree:
    """Rows of a matrix of weighted term vectors, arranged so that every node is a run of rows."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(points))
        self.nodes: list[tuple[int, int, int]] = []  # first row, row after the last, first child (0: leaf)
        centroids, radii = [], []

        def add(first: int, last: int) -> None:
            self.nodes.append((first, last, 0))
            rows = points[self.order[first:last]]
            centroids.append(rows.mean(0))
            radii.append(float(np.sqrt(np.square(rows - centroids[-1]).sum(1, dtype=np.float64).max())))

        add(0, len(points))
        at = 0
        while at < len(self.nodes):
            first, last, _ = self.nodes[at]
            if last - first > leaf and radii[at]:
                part = self.order[first:last]
                rows = points[part]
                one = rows[np.square(rows - centroids[at]).sum(1).argmax()]
                two = rows[np.square(rows - one).sum(1).argmax()]
                part = part[np.argsort(rows @ (two - one), kind="stable")]
                middle = (first + last) // 2
                self.order[first:last] = part
                self.nodes[at] = first, last, len(self.nodes)
                add(first, middle)
                add(middle, last)
            at += 1
        self.centroids, self.radii = np.array(centroids), np.array(radii)

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """For each node (row) and item (column) a value that no inner product in the node exceeds."""
        lengths = np.sqrt(np.square(items, dtype=np.float64).sum(1))
        reach = (self.centroids @ items.T).astype(np.float64) + np.outer(self.radii, lengths)
        # Single precision errs by less than one part in 10,000 of the summed magnitudes, all of them positive.
        return reach * 1.0001 + 1


class Best:
    """The k best documents of an item: highest score first, then smallest doc_id; null doc_ids come last."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    @property
    def floor(self) -> int:
        """A score below this one can't enter."""
        return self.heap[0][0] if len(self.heap) == self.k else 1

    def offer(self, score: int, doc_id: int | None) -> None:
        entry = score, doc_id is not None, -(doc_id or 0)
        if len(self.heap) < self.k:
            heapq.heappush(self.heap, entry)
        elif entry > self.heap[0]:
            heapq.heapreplace(self.heap, entry)


def search_block(doc_ids: list, counts: np.ndarray, weights: np.ndarray, items: list, asked: np.ndarray, best: list[Best]) -> None:
    """Offer each item the documents of one block, whose dampened ``counts`` have a row for each document."""
    tree = BallTree((counts * weights).astype(np.float32))
    counts = counts[tree.order]
    bounds = tree.bounds(asked)
    for n, ((terms, factors), found) in enumerate(zip(items, best)):
        if not len(terms):
            continue
        bound = bounds[:, n]
        open_nodes = [(-bound[0], 0)]
        while open_nodes and -open_nodes[0][0] >= found.floor:
            first, last, child = tree.nodes[heapq.heappop(open_nodes)[1]]
            if child:
                for node in (child, child + 1):
                    if bound[node] >= found.floor:
                        heapq.heappush(open_nodes, (-bound[node], node))
                continue
            scores = counts[first:last, terms].astype(np.int64) @ factors
            for at in np.flatnonzero(scores >= found.floor).tolist():
                found.offer(int(scores[at]), doc_ids[tree.order[first + at]])


def search_items(docs: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    """The k best documents for each item of one block: ``item``, its place in the block, ``doc_id`` and ``score``."""
    context = docs.sparkSession.sparkContext
    places: dict[str, int] = {}
    for _, terms in items:
        for term in terms:
            places.setdefault(term, len(places))
    vectors = saved(term_vectors(docs, context.broadcast(places)), "term-vectors")
    n_docs, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = document_frequencies(vectors, len(places))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    packed = [(np.array([places[t] for t in terms], np.int64), np.array([n * weights[places[t]] for t, n in terms.items()], np.int64))
              for _, terms in items]
    asked = context.broadcast((weights, packed, [list(terms.values()) for _, terms in items]))
    width = max(1, len(places))
    rows = max(LEAF, BLOCK_CELLS // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, packed, times = asked.value
        best = [Best(k) for _ in packed]
        # The tree's points carry the weights, so an item's coordinates are how often it holds a term.
        step = max(1, BLOCK_CELLS // width)
        parts = []
        for first in range(0, len(packed), step):
            part = np.zeros((min(step, len(packed) - first), width), np.float32)
            for row, ((terms, _), n) in enumerate(zip(packed[first:first + step], times[first:first + step])):
                part[row, terms] = n
            parts.append((slice(first, first + step), part))
        for batch in batches:
            for start in range(0, len(batch), rows):
                piece = batch.slice(start, rows)
                doc_ids, n_terms, vectors = (c.to_pylist() for c in piece.columns)
                flat = np.frombuffer(b"".join(vectors), VECTOR)
                sizes = np.array([len(v) // VECTOR.itemsize for v in vectors])
                counts = np.zeros((len(doc_ids), width), np.int32)
                row = np.repeat(np.arange(len(doc_ids)), sizes)
                values = dampened(flat["count"].astype(np.int64), np.repeat(np.array(n_terms, np.int64), sizes), n_docs, all_terms)
                counts[row, flat["term"]] = values
                for some, part in parts:
                    search_block(doc_ids, counts, weights, packed[some], part, best[some])
        found = [(n, -doc_id if known else None, score) for n, b in enumerate(best) for score, known, doc_id in b.heap]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["item", "doc_id", "score"])

    return vectors.where("octet_length(vector) > 0").mapInArrow(run, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, max_chars: int = ITEM_CHARS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the k documents that score highest for each item's text.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.  Only scores above 0 count.  Of equal scores the smaller
    doc_id comes first, and null doc_ids last.  Repeated rows are documents of their own, and repeated items are
    ranked each.  Null and empty texts have no terms.
    """
    spark = docs.sparkSession
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    results = []
    for number, block in enumerate(item_blocks(items, max_chars)):
        ids = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], "item long, item_id long")
        best = search_items(docs, block, k).withColumn("block", F.lit(number)).withColumn("rank", F.row_number().over(order))
        results.append(best.where(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results, empty)
