"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into blocks, queries into blocks of their own.  Each block of queries meets each block of candidates
once, as one matrix product that keeps the best k for each query; these short lists are merged in two steps.  The number of
tiles follows the number of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesift.llm.saved import saved

BLOCK = 1024  # vectors
SIDE = 8  # blocks of queries, and of candidates, that a tile brings together
SCALE = 256
BLOCK_TYPE = "first long, dim int, wanted boolean, ids binary, vectors binary"


def block(wanted: bool, dim: int, rows: list[tuple]) -> pa.RecordBatch:
    """One block of ``(row, vec_id, vector)``, by vec_id."""
    rows = sorted(rows, key=lambda r: r[1])
    ids = np.array([r[:2] for r in rows], np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([rows[0][0]], pa.int64()), pa.array([dim], pa.int32()), pa.array([wanted]), pa.array([ids.tobytes()], pa.binary()),
        pa.array([np.array([r[2] for r in rows]).tobytes()], pa.binary())], names=["first", "dim", "wanted", "ids", "vectors"])


def pack(every: int):
    """Blocks of up to BLOCK vectors of one length, as ids and components floor(SCALE * x); queries fill blocks of their own as well."""
    def run(batches):
        waiting: dict[tuple[bool, int], list[tuple]] = {}
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("row", "vec_id", "embedding")]
            for row, vec_id, x in zip(*columns):
                if vec_id is None or not x or None in x:
                    continue
                scaled = np.floor(SCALE * np.array(x, float))
                if not np.isfinite(scaled).all():
                    continue
                for wanted in (False, True)[:1 + (vec_id % every == 0)]:
                    found = waiting.setdefault((wanted, len(x)), [])
                    found.append((row, vec_id, scaled))
                    if len(found) == BLOCK:
                        yield block(wanted, len(x), waiting.pop((wanted, len(x))))
        for (wanted, dim), found in waiting.items():
            yield block(wanted, dim, found)
    return run


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond the range of a long they are cut to it."""
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if bound < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.array([[int(v) for v in q] for q in queries], object) @ np.array([[int(v) for v in x] for x in vectors], object).T
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def best_of_tile(k: int):
    """The k best candidates of each query of a tile; ties go to the smaller id."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                dim, tile = batch.column("dim")[i].as_py(), batch.column("tile")[i].as_py()
                load = lambda name, kind, width: np.frombuffer(batch.column(name)[i].as_buffer(), kind).reshape(-1, width)
                query_ids, ids = load("q_ids", np.int64, 2), load("ids", np.int64, 2)
                score = products(load("q_vectors", float, dim), load("vectors", float, dim))
                own = query_ids[:, :1] == ids[None, :, 0]
                # Candidates stand by id, so a stable sort settles ties; one place more makes room for the query itself.
                if len(ids) > k + 1:
                    least = -np.partition(-score, k, axis=1)[:, k:k + 1]
                    rows, columns = np.nonzero((score >= least) & ~own)
                else:
                    rows, columns = np.nonzero(~own)
                order = np.lexsort((columns, ~score[rows, columns], rows))
                rows, columns = rows[order], columns[order]
                first = np.searchsorted(rows, rows)
                keep = np.arange(len(rows)) - first < k
                rows, columns = rows[keep], columns[keep]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    query_ids[rows, 0], query_ids[rows, 1], ids[columns, 0], ids[columns, 1], score[rows, columns],
                    np.full(len(rows), tile, np.int32))], names=["query", "query_id", "row", "vec_id", "score", "tile"])
    return run


def top_k(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the k best other rows for each vec_id divisible by ``every``.

    The score is the inner product of the components floor(256 * x).  Vectors that are null, empty or hold null or
    non-finite components take no part, nor do those without a vec_id; vectors of different lengths don't meet.
    Rows that repeat a vec_id are rows of their own, as queries too.
    """
    rows = vectors.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id())
    blocks = saved(rows.mapInArrow(pack(every), BLOCK_TYPE), "vector-blocks")
    sizes = {r.wanted: r["count"] for r in blocks.groupBy("wanted").count().collect()}
    rows_of_tiles, tiles = (-(-sizes.get(wanted, 1) // SIDE) for wanted in (True, False))
    # Every block of queries goes to all tiles of its row, every block of candidates to all tiles of its column.
    group = lambda n: F.pmod(F.xxhash64("first"), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = blocks.where("wanted").select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                                            group(rows_of_tiles).alias("tile_row"), each_of(tiles).alias("tile"))
    shards = blocks.where("not wanted").select("dim", "ids", "vectors", each_of(rows_of_tiles).alias("tile_row"), group(tiles).alias("tile"))
    found = queries.join(shards, ["dim", "tile_row", "tile"]).mapInArrow(
        best_of_tile(k), "query long, query_id long, row long, vec_id long, score long, tile int")
    for keys in (["query", "tile"], ["query"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
