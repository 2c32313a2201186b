import hashlib
import random
import re

from framesift.llm.decontamination import contamination, find_passages, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def expected(docs, items):
    for doc_id, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for item_id, item in items:
            item = WORD.findall((item or "").translate(LOWER))
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        ids = ",".join(sorted(map(str, found)))
        yield doc_id, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def cases():
    """Few distinct words, so that passages meet by chance, overlap and repeat."""
    rng = random.Random(3)
    vocabulary = ["The", "the", "é", "x1", "Ünd", "of", "A"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 5, 9, 10, 12, 30]))) for i in range(12)] + [(7, "of of"), (40, None), (41, ""), (42, text(11))]
    docs = [(i, text(rng.randint(0, 80))) for i in range(150)]
    passages = [text for _, text in items if text]
    docs += [(i, "zz " * rng.randint(0, 9) + rng.choice(passages) + " yy") for i in range(150, 190)]
    docs += [(200, None), (201, ""), (3, docs[3][1]), (202, items[-1][1] * 40), (203, "q" * 3_000_000 + " of of")]
    return docs, items


def test_equals_brute_force(spark):
    docs, items = cases()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination(d, b).collect())) == sorted(expected(docs, items))
    few = items[4:7] + [items[-1]]
    b = spark.createDataFrame(few, "item_id long, text string")
    assert sorted(map(tuple, contamination(d, b).collect())) == sorted(expected(docs, few))


def test_benchmark_in_several_blocks(spark):
    docs, items = cases()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    one, many = (find_passages(d, b, block_bytes=size).selectExpr("doc_id", "n_words", "array_sort(matches) m").collect() for size in (1 << 20, 200))
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_longest_match_and_removal(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"a b {passage} c", 5), (2, "clean text", 6), (3, None, 7)], "doc_id long, text string, matches int")
    bench = spark.createDataFrame([(9, f"z {passage} y")], "item_id long, text string")
    found = {r.doc_id: r.matches for r in find_passages(docs, bench).collect()}
    assert [tuple(m) for m in found[1]] == [(2, 25, 9)] and found[2] == found[3] == []
    kept = without_passages(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert without_passages(docs, bench.limit(0)).count() == 3 and contamination(docs.limit(0), bench).count() == 0
