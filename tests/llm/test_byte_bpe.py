import hashlib
import os
import random
import struct

import pytest

from framesift.llm.byte_bpe import ByteBpe, token_digests
from framesift.llm.segments import split_words

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def pair(request):
    """This library's codec and the tiktoken library's, for one vocabulary."""
    import tiktoken
    with open(f"{FOLDER}/{request.param}.tiktoken", "rb") as file:
        ours = ByteBpe.parse(file.read())
    return ours, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ours.ranks, special_tokens={})


def same(pair, text):
    ours, theirs = pair
    ids = list(struct.unpack(f"<{len(ours.encode(text)) // 4}I", ours.encode(text)))
    assert ids == theirs.encode_ordinary(text), text[:200]
    assert ours.decode(ours.encode(text)) == text.encode()


def test_every_character_between_others(pair):
    points = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 4096):
        same(pair, "".join(f"a{chr(c)} {chr(c)}{chr(c)}b" for c in points[start:start + 4096]))


def test_random_strings(pair):
    rng = random.Random(5)
    for letters in ("ab", "aA ", "the rn\n'sdl ", " \n\t\x1c\x85\xa0a1!", "éßñ中文😀 á", "0123456789. "):
        for _ in range(1500):
            same(pair, "".join(rng.choices(letters, k=rng.randint(0, 60))))


def test_words_of_token_parts(pair):
    rng = random.Random(6)
    parts = [t.decode() for t in pair[0].ranks if t.isascii() and t.isalpha()]
    for _ in range(20000):
        same(pair, "".join(rng.choices(parts, k=rng.randint(1, 4))))


def test_long_runs(pair):
    for text in ("a" * 50_000, "ab" * 30_000, " " * 30_000 + "x", "1234567" * 5_000, "é" * 20_000, "<|endoftext|>" * 3):
        same(pair, text)


def test_words_and_spaces_keep_the_text():
    text = "a  b \n c  d   "
    assert " ".join(split_words(text)) == text


def test_digests_with_null_empty_and_repeated_rows(spark):
    rows = [(1, None, 3), (2, "", 3), (3, "hello  world\n", 3), (3, "hello  world\n", 3), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    got = sorted(map(tuple, token_digests(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect()), key=str)
    empty = hashlib.sha256(b"").hexdigest()
    assert (1, 0, empty, empty) in got and (2, 0, empty, empty) in got and len(got) == 5
    assert sum(r[3] == hashlib.sha256(b"hello  world\n").hexdigest() for r in got) == 2
    assert token_digests(docs.limit(0), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0
