import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from framesift.llm import ranked_search as module
from framesift.llm.ranked_search import BallTree, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def expected(docs, items, k=10):
    words = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    n_docs, total = sum(1 for _, w in words if w), sum(w.total() for _, w in words)
    df = Counter(t for _, w in words for t in w)
    out = []
    for item_id, text in items:
        scores = []
        for d, w in words:
            m = 25 + (75 * w.total() * n_docs) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * w[t] // (1000 * w[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if w[t])
            if score > 0:
                scores.append((-score, d))
        out += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("max_chars", [10**6, 300])
def test_equals_scoring_everything(spark, monkeypatch, max_chars):
    monkeypatch.setattr(module, "BLOCK_CELLS", 60_000)  # several trees in each task
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abÀÉéß1", k=rng.randint(1, 4))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 60, 300]))) for i in range(1500)]
    docs += [(2000 + i, docs[i % 7][1]) for i in range(60)] + [(3000, None), (3001, ""), (3002, "a B " * 100_000), (3003, "İ K k")]
    items = [(i, text(rng.choice([1, 3, 30]))) for i in range(25)] + [(90, None), (91, "unmet"), (92, docs[3][1]), (93, "k"), (94, "A a")]
    got = ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                        spark.createDataFrame(items, "item_id long, text string"), max_chars=max_chars)
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).count() == ranked_search(docs, items.limit(0)).count() == 0
    assert ranked_search(docs, items).count() == 1


def test_bounds_hold_and_prune():
    rng = np.random.default_rng(1)
    points = np.concatenate([(rng.random((200, 40)) / 9 + 1) * (rng.random(40) < .2) * 10**9 for _ in range(5)]).astype(np.float32)
    items = (rng.random((30, 40)) < .1).astype(np.float32)
    tree = BallTree(points)
    bounds, scores = tree.bounds(items), points.astype(np.float64)[tree.order] @ items.T.astype(np.float64)
    for (first, last, _), bound in zip(tree.nodes, bounds):
        assert (scores[first:last].max(0) <= bound).all()
    assert (bounds < np.sort(scores, 0)[-10]).mean() > .3
