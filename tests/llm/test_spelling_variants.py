import random
import re
import zlib
from collections import Counter

from framesift.llm.spelling_variants import corpus_variants, one_edit_apart, spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def edits(word, letters):
    """All words one edit away, by making each edit."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def grouped(counts, times=5):
    letters = set("".join(counts))
    near = {w: [x for x in edits(w, letters) if x in counts] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return sorted((w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items())


def result(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def test_corpus_equals_brute_force(spark):
    rng = random.Random(6)
    stems = ["".join(rng.choices("abßÀdé", k=rng.randint(4, 12))) for _ in range(40)]
    docs = []
    for i in range(400):
        words = []
        for stem in rng.choices(stems, weights=[1 / (k + 1) for k in range(40)], k=60):
            if rng.random() < .2:
                at = rng.randrange(len(stem))
                stem = stem[:at] + rng.choice(["", "a", "ab"]) + stem[at + 1:]
            words.append(stem.upper() if stem.isascii() and rng.random() < .3 else stem)
        docs.append((i, rng.choice([" ", "1", "\n"]).join(words)))
    docs += [(400, None), (401, ""), docs[0], docs[0], (402, "abcdefg " * 200_000)]
    counts = Counter()
    for doc_id, text in docs:
        for run in RUN.findall(text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert len(counts) > 100
    assert result(corpus_variants(frame)) == grouped(counts)
    assert corpus_variants(frame.limit(0)).count() == 0


def test_chains_of_forms_and_equal_counts(spark):
    counts = {"abcdef" + "x" * i: 5 ** (i + 1) for i in range(9)} | {"qqqqqq": 7, "qqqqqr": 40, "qqqqqp": 40, "zzzzzz": 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = result(spelling_variants(words))
    assert got == grouped(counts)
    assert got[0][2] == "abcdef" + "x" * 8


def test_one_edit():
    assert one_edit_apart("abc", "abxc") and one_edit_apart("abc", "ab") and one_edit_apart("abc", "xbc")
    assert not any(one_edit_apart("abc", x) for x in ("abc", "acb", "a", "abcde", "xbx"))
