import random
import re

import pyarrow as pa
import pytest

from framesift.llm import jaccard_join
from framesift.llm.components import smallest_reachable
from framesift.llm.jaccard_join import near_duplicate_components, one_of_each

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def expected(docs):
    sets = []
    for _, text in docs:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    names = {}
    for i, (doc_id, _) in enumerate(docs):
        names[find(i)] = min(names.get(find(i), doc_id), doc_id)
    return sorted((d, len(s), names[find(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets)))


def cases():
    """Families whose members change a few words each, some at the very edge, that share common lines."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    line = " ".join(word() for _ in range(30))
    docs = []
    for size in [2, 3, 60, 1, 5, 9, 1, 1, 4, 2]:
        base = [word() for _ in range(rng.choice([3, 5, 6, 9, 14, 40, 120, 300]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(base) // 40])):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy) + (f"\n{line}" if rng.random() < .6 else ""))
    docs += [None, "", " \n", "Aa bb", "aa  BB", "aa", docs[0], docs[0].upper() if docs[0].isascii() else docs[0]]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_equals_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(jaccard_join, "BROADCAST_SETS", broadcast)
    docs = cases()
    got = near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == expected(docs)


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_one_document_of_each_group_stays(spark, monkeypatch, broadcast):
    monkeypatch.setattr(jaccard_join, "BROADCAST_SETS", broadcast)
    docs = cases()
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, set_id int, key string")
    kept = one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in expected(docs)})
    assert one_of_each(frame.limit(0)).count() == 0


def test_rows_that_share_a_doc_id_are_judged_each_on_its_own(spark):
    a, b, c, d, e, f = (" ".join(f"{x}{i}" for i in range(20)) for x in "abcdef")
    docs = [(1, a), (1, a), (1, a), (2, b), (3, b), (3, c), (4, d), (4, d.upper()), (5, d), (6, ""), (6, ""), (None, a), (None, a),
            (7, e), (7, f), (8, e), (9, f)]
    kept = one_of_each(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, r.text.lower()) for r in kept)
    assert got == [(0, a), (0, a), (1, a), (2, b), (3, c), (4, d), (6, ""), (6, ""), (7, e), (7, f)]


def test_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    got = dict(map(tuple, smallest_reachable(links, "a", "b").collect()))
    assert got == {**{i: 0 for i in range(41)}, 90: 80, 80: 80}


def test_texts_that_only_share_a_line_are_not_compared(spark):
    rng = random.Random(4)
    text = lambda: " ".join(str(rng.random()) for _ in range(100)) + " a line that many texts share"
    first = text()
    texts = [first] + [f"{first} {i}" for i in range(4)] + [text() for _ in range(200)]
    rows = [(1, 1, i, jaccard_join.likeness(s), i, False) for i, s in enumerate(jaccard_join.shingle_sets(pa.array(texts)))]
    placed = spark.createDataFrame(rows, "key long, band int, set_id long, likeness long, cluster long, large boolean")
    pairs = {tuple(r) for turn in range(jaccard_join.ROUNDS) for r in jaccard_join.partners(placed, turn).collect()}
    assert {x for pair in pairs for x in pair} >= set(range(5)) and len(pairs) < 60
