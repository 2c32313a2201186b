"""Held-out accuracy of the language and quality models, and odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framesift.llm.language_id import COUNTED_BYTES, ORDER, count_grams, fit_languages, identify, in_known_languages, predicted_languages
from framesift.llm.quality import QualityNet, predicted_quality

DATA = os.environ["TEST_DATA_DIR"]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{DATA}/sf0.01/documents.parquet")
    found = predicted_languages(docs)
    assert found.count() == docs.count()
    known = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where(F.length("lang") > 0)
    right = known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97, right
    assert found.where("score < 0 or score > 1").count() == 0
    assert found.where("rejected").count() <= 0.01 * docs.count()


def test_texts_of_no_language(spark):
    rows = [(i, "the quick brown fox jumps over the lazy dog " * 3, "en", 1) for i in range(40)]
    rows += [(i, "der schnelle braune fuchs springt über den faulen hund " * 3, "de", 1) for i in range(40, 80)]
    odd = [(100, None, None, 1), (101, "", "en", 1), (102, "123 !?", "de", 1), (103, "жзлкъ щцч " * 40, None, 1),
           (None, "the lazy dog jumps", None, 1), (1, rows[1][1], "en", 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    model = fit_languages(docs.where("doc_id < 100"))
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert found[None].lang_pred == "en" and found[50].lang_pred == "de" and found[103].rejected
    kept = in_known_languages(docs)
    assert kept.columns == docs.columns and not {r.doc_id for r in kept.collect()} & {100, 101, 102, 103}
    assert identify(docs, fit_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("odd", ["mislabelled", "rare"])
def test_odd_labels_do_not_switch_rejection_off(spark, odd):
    rng = random.Random(3)
    words = {"en": "the quick brown fox jumps over lazy dog and then sleeps".split(), "de": "der schnelle braune fuchs springt über den faulen hund".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=80)), k) for i, k in enumerate(["en", "de"] * 150)]
    if odd == "rare":
        rows.append((300, "de snelle bruine vos springt over de luie hond " * 5, "nl"))
    else:  # random ideographs, made up for the test as texts with a wrong label
        rows += [(300 + i, "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(500)), "en") for i in range(10)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(0, "жзлкъ щцч " * 40), (1, " ".join(rng.choices(words["en"], k=80))), (2, " ".join(rng.choices(words["de"], k=80))), (3, rows[300][1])]
    found = {r.doc_id: r.rejected for r in identify(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert found[0] and not found[1] and not found[2]
    assert odd == "mislabelled" or not found[3]


def test_counts_of_many_texts_come_in_bounded_batches():
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    counted = list(count_grams({"en": 0})(iter([batch])))
    assert max(len(b) for b in counted) <= ORDER * COUNTED_BYTES
    table = pa.Table.from_batches(counted).to_pandas()
    assert table[table.n == 1]["count"].sum() == sum(len(t) + 2 for t in texts)


def test_quality_of_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{DATA}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = predicted_quality(docs, labels).where("held_out").join(labels, "doc_id")
    right = {r.quality: r.right for r in found.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert min(right.values()) > 0.9, right


def test_scores_follow_from_every_byte():
    """Against a loop over filter places and chunks; texts of any length, so that some end inside a stride."""
    rng = np.random.default_rng(5)
    net = QualityNet(rng.normal(0, 1, (8, 512, 16)).astype(np.float32), rng.normal(0, 1, 16), rng.normal(0, 0.1, 32), 0.2)

    def plain(text):
        data = text.encode() + b"\0" * (-len(text.encode()) % 4)
        data += b"\0" * (8 - len(data))
        again = {j for i in range(len(data) - 7) for p in range(3, 25) if i >= p and data[i:i + 8] == data[i - p:i - p + 8] for j in [i + 7]}
        places = [sum(net.filters[k][data[i + k] + 256 * (i + k in again)].astype(float) for k in range(8)) for i in range(0, len(data) - 7, 4)]
        starts = [0, *range(64, len(places) - 64, 64)]
        pooled = [np.maximum(np.max(places[s:s + 128], axis=0) + net.bias, 0) for s in starts]
        return 1 / (1 + np.exp(-(net.weights @ np.r_[np.mean(pooled, axis=0), np.max(pooled, axis=0)] + net.offset)))

    words = ["good", "text", "é", "again again again again again", "\n", "1234"]
    for n in [0, 1, 2, 3, 5, 50, 51, 120, 200, 301]:
        text = " ".join(rng.choice(words, n))
        assert abs(net.score(text) - plain(text)) < 1e-4, n
    assert net.score("12345678abc") != net.score("12345678xyz")


def test_quality_with_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([None, "", "a", "good text " * 9, "x" * 3_000_000])] + [(None, "b", 1)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(0, 1, 0), (3, 0, 0), (3, 0, 0), (4, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    for marks in (labels, labels.limit(0)):
        assert predicted_quality(docs, marks).where("score between 0 and 1").count() == 6
