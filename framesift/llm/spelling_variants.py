"""Spelling variants of the words of a corpus: words one letter apart, each led to its most frequent spelling.

Two words one edit apart share their first or their last half, so words are spread over tiles by their halves, and
only the words of one tile are held at a time.  There they stand in a trie of letter counts: the letters fall into a few
groups, and each level branches on how often the next group occurs.  One edit adds a letter to one group at most and
takes one from another at most, so the depth-first search for a word's neighbours may spend one surplus and one
deficit on its way.  The words in the leaves it reaches are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesift.llm.saved import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
GROUPS = 8  # of letters, by code point
MIN_LENGTH, MIN_COUNT = 6, 5
TIMES = 5  # how much more frequent the form of a word is


def counted_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, drop_one_in: int = 199) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all runs of letters in the whole texts, with A-Z in lower case.

    Of one in ``drop_one_in`` pairs of document and word, by a checksum of both, a letter is left out (0: of none): a known share of
    misspellings, by which the grouping can be judged.  Null texts have no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= min_length)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Lower case in one go where that changes A-Z alone.
    plain = F.octet_length("run") == F.length("run")
    word = F.when(plain, F.lower("run")).otherwise(F.translate("run", capitals, capitals.lower()))
    words = runs.select("doc_id", word.alias("word"))
    if drop_one_in:
        checksum = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "word").cast("binary"))
        at = F.pmod("sum", F.length("word")).cast("int")
        less = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.withColumn("sum", checksum).select(F.when(F.col("sum") % drop_one_in == 0, less).otherwise(F.col("word")).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def letter_counts(word: str) -> list[int]:
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return counts


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] if len(a) < len(b) else a[at + 1:] == b[at + 1:]


class CountTrie:
    """Words by how often each group of letters occurs in them, one group to a level."""

    def __init__(self, words: list[str]):
        self.root: dict = {}
        for word in words:
            node, (*path, last) = self.root, letter_counts(word)
            for count in path:
                node = node.setdefault(count, {})
            node.setdefault(last, []).append(word)

    def near(self, word: str) -> Iterator[str]:
        """The words one edit from ``word``."""
        counts = letter_counts(word)
        stack = [(self.root, 0, True, True)]
        while stack:
            node, level, surplus, deficit = stack.pop()
            if level == GROUPS:
                yield from (found for found in node if one_edit_apart(word, found))
                continue
            count = counts[level]
            if count in node:
                stack.append((node[count], level + 1, surplus, deficit))
            if surplus and count + 1 in node:
                stack.append((node[count + 1], level + 1, False, deficit))
            if deficit and count - 1 in node:
                stack.append((node[count - 1], level + 1, surplus, False))


def tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and its near words, from rows in order of their tiles."""
    tile, members, out = None, {}, []

    def search():
        if len(members) < 2:
            return
        trie = CountTrie(list(members))
        length, first_half = tile[0], tile[1]
        half = length // 2
        for word, n in members.items():
            for other in trie.near(word):
                # Two words of length + 1 meet in their own tiles, and words that share both halves in that of the first.
                if len(word) + len(other) <= 2 * length + 1 and (first_half or word[:half] != other[:half]):
                    out.append((word, n, other, members[other]))

    def emitted():
        rows = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PAIRS.types)] if out else
                                          [pa.array([], t) for t in PAIRS.types], schema=PAIRS)
        out.clear()
        return rows

    for batch in batches:
        for length, first, half, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if tile != (length, first, half):
                search()
                if len(out) >= 10_000:
                    yield emitted()
                tile, members = (length, first, half), {}
            members[word] = n
    search()
    yield emitted()


PAIRS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words one edit apart, in both directions.

    ``words`` holds distinct words and their ``n``.
    """
    size = F.length("word")

    def tile(length: Column, first: bool) -> Column:
        half = F.floor(length / 2).cast("int")
        part = F.substring("word", F.lit(1), half) if first else F.substring("word", size - half + 1, half)
        return F.struct(length.alias("length"), F.lit(first).alias("first"), part.alias("half"))

    tiles = F.array(*(tile(length, first) for length in (size, size - 1) for first in (True, False)))
    members = words.select(F.inline(tiles), "word", "n")
    members = members.repartition("length", "first", "half").sortWithinPartitions("length", "first", "half")
    return members.mapInArrow(tile_pairs, "word string, n long, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Every word of ``words`` (``word``, ``n``) with its most frequent near word and where that leads.

    ``form`` is the near word of largest n (of equal ones the first in code-point order) if its n is ``times`` that of
    the word at least, else null; ``form_n`` its n; ``n_near`` the number of near words; ``root`` where forms of forms
    end.  Without words the result is empty.
    """
    words = saved(words, "words")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.col1") >= times * F.col("n")
    forms = saved(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.col1")).alias("form_n")), "forms")
    # n grows at least so many times with each step, which bounds the steps; each join doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, math.log(most, times))))):
        further = roots.toDF("root", "further")
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the frequent words of all documents."""
    return spelling_variants(counted_words(docs))
