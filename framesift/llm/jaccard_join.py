"""Exact near-duplicate links by the Jaccard similarity of word shingles.

Two texts that share 80 % of their shingles must share one of the first few in
any common order, so each text goes to a tile for each of its first shingles and its size band,
and texts meet only inside tiles.  There, 1024-bit signatures bound the
overlap from above by a bit count; only pairs that pass meet in full and are intersected as sorted arrays.

Equal shingle sets count as one from the start.  In a few rounds each text is compared with two
partners in each tile, one that all its members share and the one before it in an order that puts similar sets
side by side, and with more members of clusters that have grown large.  Min-hashes first sort out partners that are
hardly similar, as texts that only share a common line are.  What links becomes a cluster, and after that only
members that have other clusters of similar size in their tile are compared with one another, across clusters.  A
large group of near copies so costs about one comparison a member, and no link between clusters is lost.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framesift.llm.batches import append_columns
from framesift.llm.components import smallest_reachable
from framesift.llm.saved import saved
from framesift.llm.words import SPREAD, VISIBLE, hash_words, mixed, text_groups

WORDS, PERCENT = 5, 80
BROADCAST_SETS = 1_000_000  # of three numbers each
ROUNDS = 3
TRIES = 12  # members of large clusters that a text is compared with in a tile and round
LARGE_CLUSTER = 10
HEAD = 8  # first shingles by which two texts know where they meet first
PIECE_BYTES = 1 << 20  # of texts whose shingles are held at once
ORDER_PARTS = np.random.default_rng(5).integers(1, 1 << 63, 4, np.uint64) | np.uint64(1)
LANES = 16  # 64-bit words of a signature
WIDE_LANES, LARGE = 128, 1000  # sets of more shingles fill that one up, so they have a wider one too
SAMPLE_DOCS, COMMON_DOCS = 20_000, 10  # shingles in so many of about so many sampled texts come last in the order
SIGNATURE = ["n_shingles", *(f"s{i}" for i in range(LANES))]
NODE = "set_id long, keys array<long>, likeness long, wide array<long>, " + ", ".join(f"{c} long" for c in SIGNATURE)


def shingle_sets(column: pa.Array, words: int = WORDS):
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for data, borders in text_groups(column):
        hashes, before = hash_words(data, borders, VISIBLE)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled = rolled * SPREAD + hashes[k:k + len(rolled)]
        rolled = mixed(rolled)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = mixed(np.array([whole]) * SPREAD + h)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """64-bit digests of whole sets."""
    return np.array([int(mixed(mixed(s).sum(keepdims=True) + np.uint64(len(s)))[0]) if len(s) else 0 for s in sets], np.uint64)


def signature(shingles: np.ndarray, lanes: int) -> np.ndarray:
    """How often each place is hit, odd or even: a bit differs between two sets only if their difference hits it."""
    hits = np.bincount((shingles // np.uint64((1 << 64) // (lanes * 64))).astype(np.int64), minlength=lanes * 64)
    return np.packbits(hits.astype(np.uint8) & 1).view(np.int64)


def likeness(shingles: np.ndarray) -> int:
    """Four 16-bit parts, each of which two sets share about as often as they share a shingle."""
    if not len(shingles):
        return 0
    return int(np.array([mixed(shingles * part).min() >> np.uint64(20) for part in ORDER_PARTS]).astype(np.uint16).view(np.int64)[0])


def describe(common, percent: int):
    """Signature, place in the order of similar sets, first shingles and digest of each text's shingle set."""
    late = common.value

    def each(batch: pa.RecordBatch) -> list:
        sets = list(shingle_sets(batch.column("text")))
        lanes = np.array([signature(s, LANES) for s in sets]).reshape(len(sets), LANES)
        wide = pa.array([signature(s, WIDE_LANES) if len(s) > LARGE else None for s in sets], pa.list_(pa.int64()))
        keys = []
        for s in sets:
            order = s * SPREAD
            if len(late) and len(s):
                place = np.minimum(np.searchsorted(late, s), len(late) - 1)
                last = late[place] == s
                order = (order >> np.uint64(1)) | (last.astype(np.uint64) << np.uint64(63))
            else:
                order >>= np.uint64(1)
            first = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            keys.append(np.sort(order if first >= len(s) else np.partition(order, first - 1)[:first]).view(np.int64))
        sizes = np.array([len(k) for k in keys], np.int64)
        flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        return [set_ids(sets).view(np.int64), pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), flat),
                np.array([likeness(s) for s in sets], np.int64), wide,
                np.array([len(s) for s in sets], np.int64), *lanes.T.copy()]

    return each


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of many texts, from a sample of bounded size; they only steer the order, so any answer is right."""
    share = SAMPLE_DOCS / max(docs.count(), SAMPLE_DOCS)
    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def each():
        return lambda batch: [pa.array([s.view(np.int64) for s in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))]

    counted = append_columns(sample, each, "shingles array<long>", [], PIECE_BYTES).select(F.explode("shingles").alias("s"))
    rows = counted.groupBy("s").count().where(F.col("count") >= COMMON_DOCS).select("s").toArrow()
    return np.sort(rows.column(0).to_numpy().astype(np.int64).view(np.uint64))


def enough(differing: Column, percent: int) -> Column:
    """Whether sets a and b can link if so many bits of their signatures differ."""
    x, y = F.col("a.n_shingles"), F.col("b.n_shingles")
    # The overlap is (x + y - differing) / 2 at most; a link has 100 * overlap >= percent * (x + y - overlap).
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((x + y - differing) * (100 + percent) >= (x + y) * (2 * percent))


def may_link(percent: int) -> Column:
    return enough(reduce(Column.__add__, (F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(LANES))), percent)


def alike(a: str, b: str) -> Column:
    """Whether two likenesses share a part: one pair in 600 that links doesn't, and few others do."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    return reduce(Column.__or__, (F.shiftrightunsigned(differing, 16 * i).bitwiseAND(F.lit(0xFFFF)) == 0 for i in range(len(ORDER_PARTS))))


def partners(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs ``x``, ``y`` of sets of different clusters that meet in a tile and are probably similar, a few for each member.

    ``placed`` has the members of the tiles: ``key, band, set_id, likeness, cluster, large``.
    """
    tile = Window.partitionBy("key")
    chosen = F.min(F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id", "cluster", "likeness"))
    chosen = chosen.over(Window.partitionBy("key", "band") if turn == 0 else tile)
    turned = F.shiftleft("likeness", 16 * turn).bitwiseOR(F.shiftrightunsigned("likeness", 64 - 16 * turn)) if turn else F.col("likeness")
    partner = F.struct("set_id", "cluster", "large", "likeness")
    before = [F.lag(partner, i).over(tile.orderBy(turned, "set_id")) for i in range(1, TRIES + 1 if turn else 2)]
    pairs = placed.withColumn("one", chosen).withColumn("before", F.array(*before)).select("set_id", "likeness", F.explode(F.expr(
        "filter(array_append(transform(before, (p, i) -> if(i = 0 or p.large, struct(p.set_id, p.cluster, p.likeness), null)),"
        " struct(one.set_id, one.cluster, one.likeness)), p -> p.cluster != cluster)")).alias("one"))
    pairs = pairs.where(alike("likeness", "one.likeness"))
    return pairs.select(F.least("set_id", "one.set_id").alias("x"), F.greatest("set_id", "one.set_id").alias("y")).distinct()


def intersect(percent: int):
    def each(batch: pa.RecordBatch) -> list:
        out = []
        for a, b in zip(shingle_sets(batch.column("text_x")), shingle_sets(batch.column("text_y"))):
            overlap = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * overlap >= percent * (len(a) + len(b) - overlap))
        return [pa.array(out, pa.bool_())]

    return each


def brought(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast to the texts that they are joined with, or if they are too many for that, shuffled with them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_SETS else rows


def grouped_rows(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``n_shingles`` of each row, and as ``first`` the smallest doc_id and text_hash of its component.

    ``first`` is null for texts without words, and means nothing for rows without a doc_id.
    """
    docs = docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    described = saved(append_columns(docs.withColumn("row", F.monotonically_increasing_id()), partial(describe, common, percent),
                                     NODE, ["doc_id", "text_hash", "row"], PIECE_BYTES), "shingle-sets")
    sets = (described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
            .agg(F.min(F.struct("doc_id", "text_hash", "row")).alias("first")).select("set_id", "first.*"))
    nodes = described.drop("set_id", "doc_id", "text_hash").join(sets, "row")

    # A member matters only if the tile's next smaller or larger set is similar in size.
    by_size = Window.partitionBy("key").orderBy("n_shingles")
    near = lambda x: x.isNotNull() & (100 * F.least("n_shingles", x) >= percent * F.greatest("n_shingles", x))
    members = (nodes.select("set_id", "n_shingles", F.explode("keys").alias("key"))
               .withColumns({"smaller": F.lag("n_shingles").over(by_size), "larger": F.lead("n_shingles").over(by_size)})
               .where(near(F.col("smaller")) | near(F.col("larger"))))
    band = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("int")
    members = members.select("key", band.alias("band"), "set_id").join(nodes.select("set_id", "likeness"), "set_id")
    members = saved(members, "tiles")
    met = members.select("set_id").distinct()
    head = F.slice("keys", 1, HEAD).alias("head")
    signatures = saved(nodes.select("set_id", "wide", head, *SIGNATURE).join(met, "set_id"), "signatures")
    wide = signatures.where("wide is not null").select("set_id", "n_shingles", "wide")
    signatures = signatures.drop("wide")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs of sets that link, by exact intersection; of large sets the wide signatures are compared first."""
        a, b = wide.alias("a"), wide.alias("b")
        pairs = pairs.join(a, F.col("x") == F.col("a.set_id"), "left").join(b, F.col("y") == F.col("b.set_id"), "left")
        differing = F.expr("aggregate(zip_with(a.wide, b.wide, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)")
        pairs = saved(pairs.where(F.coalesce(enough(differing, percent), F.lit(True))).select("x", "y"), "pairs")
        wanted = saved(pairs.select(F.explode(F.array("x", "y")).alias("set_id")).distinct().join(sets.drop("row"), "set_id"), "wanted")
        texts = docs.join(brought(wanted), ["doc_id", "text_hash"]).dropDuplicates(["set_id"]).select("set_id", "text")
        both = (pairs.join(texts.withColumnsRenamed({"set_id": "x", "text": "text_x"}), "x")
                .join(texts.withColumnsRenamed({"set_id": "y", "text": "text_y"}), "y"))
        return saved(append_columns(both, partial(intersect, percent), "linked boolean", ["x", "y"], PIECE_BYTES).where("linked").drop("linked"), "links")

    # Each round compares the members of a tile with two of other clusters, so near copies soon form one cluster.
    a, b, tile = signatures.alias("a"), signatures.alias("b"), Window.partitionBy("key")

    def others(step: int) -> Column:
        """Whether the size band so many steps further holds another cluster in this tile."""
        band = tile.orderBy("band").rangeBetween(step, step)
        cluster = F.col("cluster")
        return F.coalesce((F.min(cluster).over(band) != cluster) | (F.max(cluster).over(band) != cluster), F.lit(False))

    placed, reach = members.withColumns({"cluster": F.col("set_id"), "large": F.lit(False)}), None
    for turn in range(ROUNDS):
        star = partners(placed, turn).join(a, F.col("x") == F.col("a.set_id")).join(b, F.col("y") == F.col("b.set_id"))
        reach = smallest_reachable(verified(star.where(may_link(percent)).select("x", "y")), "x", "y", reach)
        clusters = reach.withColumnsRenamed({"node": "set_id", "smallest": "cluster"})
        grown = clusters.groupBy("cluster").count().select("cluster", (F.col("count") >= LARGE_CLUSTER).alias("large"))
        clusters = clusters.join(grown, "cluster")
        placed = (members.join(clusters, "set_id", "left")
                  .withColumns({"cluster": F.coalesce("cluster", "set_id"), "large": F.coalesce("large", F.lit(False))})
                  .withColumns({"below": others(-1), "within": others(0), "above": others(1)}).where("below or within or above"))
    members = saved(placed.drop("likeness", "large").join(signatures, "set_id"), "members")

    # Similar texts share many tiles; one of them is enough: the smallest that is among the first of both.
    met_before = F.array_min(F.array_intersect("a.head", "b.head")) < F.col("a.key")

    def across(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        return smaller.alias("a").join(larger.alias("b"), F.expr(
            "a.key = b.key and a.band = b.band and a.cluster != b.cluster"
            " and (a.n_shingles < b.n_shingles or a.n_shingles = b.n_shingles and a.set_id < b.set_id)")
            & may_link(percent) & ~F.coalesce(met_before, F.lit(False))).select(
                F.col("a.set_id").alias("x"), F.col("b.set_id").alias("y"))

    # Similar sizes lie in the same band, whose members are shuffled once for both sides, or in neighbouring ones.
    within, below = members.where("within"), members.where("below").withColumn("band", F.col("band") - 1)
    pairs = across(within, within).unionByName(across(members.where("above"), below))
    rest = verified(pairs.distinct())
    reach = smallest_reachable(rest, "x", "y", reach).withColumnsRenamed({"node": "set_id", "smallest": "root"})

    rooted = sets.drop("row").join(reach, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    firsts = rooted.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    firsts = rooted.join(firsts, "root").select("set_id", "first")
    return described.select("doc_id", "text_hash", "set_id", "n_shingles").join(firsts, "set_id", "left").drop("set_id")


def near_duplicate_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    Two documents link when their sets of 5-word shingles (A-Z in lower case) have a Jaccard
    similarity of ``percent`` / 100 at least.  A text of fewer words is a single shingle; null, empty and
    blank texts have none and link with nothing.  Repeated rows are equal documents.  Rows without a
    doc_id link with nothing and have a null component.
    """
    return grouped_rows(docs, percent).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without their near copies: of each component one row stays, of those with the smallest doc_id.

    Rows without words stay, as do those without a doc_id.  Texts that share a doc_id are judged each on its own.
    """
    row, key = F.struct("doc_id", "text_hash"), ["doc_id", "text hash"]
    rows = grouped_rows(docs, percent).where("n_shingles > 0 and doc_id is not null").withColumn("stays", F.col("first") == row)
    marked = rows.groupBy("doc_id", F.col("text_hash").alias("text hash"), "stays").count().where("not stays or count > 1")
    marked = saved(marked.drop("count"), "copies")
    repeated, copies = (brought(marked.where(which).select(key)) for which in ("stays", "not stays"))
    kept = docs.withColumn("text hash", F.xxhash64("text")).join(copies, key, "left_anti")
    once, again = kept.join(repeated, key, "left_anti"), kept.join(repeated, key, "left_semi").dropDuplicates(key)
    return once.unionByName(again).select(*docs.columns)
