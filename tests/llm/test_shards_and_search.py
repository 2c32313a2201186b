import itertools
import math
import random
import zlib

from pyspark.sql import functions as F

from framesift.llm.curve_shards import curve_order, hilbert_index, shard_documents, write_shards
from framesift.llm.vector_search import top_k


def test_curve_visits_each_cell_and_moves_by_one(spark):
    for n, bits in ((2, 4), (3, 3), (4, 2)):
        cells = list(itertools.product(range(1 << bits), repeat=n))
        df = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(n)))
        path = sorted(df.withColumn("h", hilbert_index([f"c{i}" for i in range(n)], bits)).collect(), key=lambda r: r.h)
        assert [r.h for r in path] == list(range(len(cells)))
        assert all(sum(abs(x - y) for x, y in zip(a[:n], b[:n])) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_gapless_and_narrow(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 900), rng.choice(["en"] * 4 + ["de", "fr", None]), f"src{rng.choice([0, 0, 0, *range(20)])}", 1) for i in range(2011)]
    docs = spark.createDataFrame(rows + [(5000, None, None, None, None)], "doc_id long, text string, lang string, source string, shard int")
    got = shard_documents(docs, 40).collect()
    assert len(got) == 2012 and {r.law for r in got} == {"rows"}
    by = {}
    for r in got:
        by.setdefault(r.shard, []).append(r)
    assert sorted(by) == list(range(40)) and {len(x) for x in by.values()} == {50, 51}
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by.values())
    text = {r[0]: (r[1] or "").encode() for r in rows + [(5000, None)]}
    assert all(r.size == len(text[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(text[r.doc_id]) for r in got)
    write_shards(docs, str(tmp_path / "shards"), 8)
    files = spark.read.parquet(str(tmp_path / "shards")).where("source is not null").groupBy("shard").agg(
        F.countDistinct("lang").alias("langs"), F.countDistinct("source").alias("sources")).collect()
    # Dealt out at random, each of the 8 shards would hold all 60 pairs of language and source.
    assert sum(r.langs * r.sources for r in files) < 0.75 * 8 * 60


def test_levels_follow_whole_strings(spark):
    """Sources that differ late only, one of them with a third of the rows."""
    rows = [(f"https://www.example.com/feeds/{i % 64 if i % 3 else 7:02}",) for i in range(3000)] + [(None,)] * 5
    got = curve_order(spark.createDataFrame(rows, "source string"), ["source"]).groupBy("source").agg(
        F.min("curve").alias("low"), F.max("curve").alias("high")).orderBy("source").collect()
    assert all(r.low == r.high for r in got) and [r.low for r in got] == sorted(r.low for r in got)
    assert len({r.low for r in got}) > 30


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(1, "a", "en", "s", 9), (1, "a", "en", "s", 9), (1, "b", None, None, 9), (None, None, None, None, None), (None, "c" * 70_000, "de", "t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot int")
    write_shards(docs, str(tmp_path / "shards"), 3)
    got = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(repr, got.drop("shard").collect())) == sorted(map(repr, docs.collect()))


def test_few_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s")] * 3, "doc_id long, text string, lang string, source string")
    assert sorted((r.shard, r.slot) for r in shard_documents(docs).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert shard_documents(docs.limit(0)).count() == 0


def expected(rows, k=5):
    good = [(n, i, [math.floor(256 * x) for x in v]) for n, (i, v) in enumerate(rows)
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for n, i, q in good:
        if i % 50 == 0:
            found = sorted((-sum(a * b for a, b in zip(q, v)), j) for m, j, v in good if m != n and len(v) == len(q))
            yield from ((i, rank, j, -s) for rank, (s, j) in enumerate(found[:k], 1))


def test_search_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.5, -0.1, 0.0, 0.25, 0.7]) for _ in range(4)]) for i in range(1300)]
    rows += [(2000 + i, [0.7, 0.7, 0.7, 0.7]) for i in range(200)] + [rows[50], rows[50], (None, [1.0] * 4), (3000, None), (3050, []),
             (3100, [1.0, None, 1.0, 1.0]), (3150, [float("nan")] * 4), (3200, [float("inf")] * 4), (3250, [1.0, 2.0]), (3251, [1.0, 3.0]), (3300, [3e7] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    got = top_k(df.withColumn("rank", F.lit(1)).repartition(5))
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))
    assert top_k(df.limit(0)).count() == 0
