"""Byte-level BPE encoding and decoding with an Aho-Corasick automaton.

Merging pairs step by step costs more than linear time.  This encoder uses
that a token sequence is the result of the merges exactly if every two
neighbours are: ``a, b`` is what the merges make of their joined bytes.  It
takes the longest token at each position, checks it against its left
neighbour (each answer is remembered), tries shorter tokens if they don't go
together, and steps back if none does.  A position is given up at most once,
so time is linear in the length of the text.

Bytes are written as the Latin-1 characters of the same number, because the
automaton takes strings.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesift.llm.batches import append_columns, texts_of
from framesift.llm.segments import WordMemo

# The split pattern of the vocabulary; white space is spelled out because
# Python's \s also takes the four separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NEVER = 1 << 62
KNOWN_PAIRS = 200_000  # remembered at once
PIECE_BYTES = 4 << 20  # of texts encoded at once
PACKED = [f"<{n}I" for n in range(65)]


class ByteBpe:
    """Encoder and decoder for a table of token bytes by rank; a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}  # the last merge of a token
        self.first_edge: dict[int, list[int]] = {}  # what stands at a token's start while it is merged, in order
        self.last_edge: dict[int, list[int]] = {}
        self.known: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda x: (len(x[0]) > 1, x[1])):
            if self._learn(token, rank) and len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.single = [ranks[bytes([i])] for i in range(256)]
        ids = range(max(self.tokens) + 1)
        self.size = [len(self.tokens.get(i, b"")) for i in ids]
        self.back = [n - 1 for n in self.size]
        self.shorter = [self._next_shorter(self.tokens.get(i, b"")) for i in ids]
        self.memo = WordMemo(self._encode_part)

    @classmethod
    def parse(cls, content: bytes) -> ByteBpe:
        """From the lines ``<base64 of the token> <rank>`` of a rank file."""
        pairs = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _learn(self, token: bytes, rank: int) -> bool:
        """Find the token's last merge; False if merges never make this token."""
        if len(token) == 1:
            self.first_edge[rank] = self.last_edge[rank] = [rank]
            return True
        for cut in range(1, len(token)):
            a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if a in self.first_edge and b in self.first_edge and self._together(a, b, rank):
                self.halves[rank] = a, b
                self.first_edge[rank] = [*self.first_edge[a], rank]
                self.last_edge[rank] = [*self.last_edge[b], rank]
                return True
        return False

    def _next_shorter(self, token: bytes) -> int | None:
        """The longest token that this one starts with."""
        return next((i for n in range(len(token) - 1, 0, -1) if (i := self.ranks.get(token[:n])) in self.first_edge), None)

    def _together(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether merges of a rank under ``before`` leave the border between tokens a and b alone.

        Follows in order of rank what stands left and right of the border.  A merge across it
        happens if its turn comes before that of the next merge on either side; of two equal
        merges the one further left comes first.
        """
        left, right, i, j = self.last_edge[a], self.first_edge[b], 0, 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else NEVER
            next_right = right[j + 1] if j + 1 < len(right) else NEVER
            across = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], NEVER)
            if across < before and across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _remember(self, a: int, b: int) -> bool:
        if len(self.known) >= KNOWN_PAIRS:
            self.known.clear()
        found = self.known[a, b] = self._together(a, b)
        return found

    def encode_bytes(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, shorter, known, back = self.size, self.shorter, self.known, self.back
        longest = list(map(self.single.__getitem__, piece))
        for end, rank in self.automaton.iter(piece.decode("latin-1")):
            longest[end - back[rank]] = rank  # matches come by their ends, so the longest is the last
        dead: set[int] = set()  # positions from which no valid sequence goes on
        out: list[int] = []
        at, last, token = 0, None, longest[0]
        while True:
            while token is not None:
                if not dead or at + size[token] not in dead:
                    fits = last is None or known.get((last, token))
                    if fits is None:
                        fits = self._remember(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token is not None:
                out.append(token)
                at += size[token]
                if at == len(piece):
                    return out
                last, token = token, longest[at]
            else:
                dead.add(at)
                at -= size[last]
                token = shorter[out.pop()]
                last = out[-1] if out else None

    def _encode_part(self, part: str) -> bytes:
        if part.isalpha() or part[:1] == " " and part[1:].isalpha():  # a single match
            ids = self.encode_bytes(part.encode())
        else:
            ids = [i for piece in SPLIT.findall(part) for i in self.encode_bytes(piece.encode())]
        return np.array(ids, "<u4").tobytes() if len(ids) > 64 else struct.pack(PACKED[len(ids)], *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self.memo.encode_text(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(content: bytes) -> ByteBpe:
    """One codec for each vocabulary that a Python worker meets."""
    return ByteBpe.parse(content)


def encode_documents(docs: DataFrame, ranks_file: str, keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """Append ``token_ids`` (little-endian unsigned 32-bit integers) of every whole ``text``.

    With ``decoded`` also append the bytes that these ids stand for, as proof of the round trip.
    A null or empty text has no ids.  Text that spells a special token is
    ordinary text.  Repeated rows are encoded each; other columns (``keep``, all by
    default) stay.  The rank file, bounded by the vocabulary, is read on the driver and broadcast.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def start():
        bpe = codec(ranks.value)

        def each(batch: pa.RecordBatch) -> list:
            ids = [bpe.encode(t) for t in texts_of(batch)]
            columns = [ids, [bpe.decode(i) for i in ids]] if decoded else [ids]
            return [pa.array(c, pa.binary()) for c in columns]
        return each

    return append_columns(docs, start, "token_ids binary, decoded binary" if decoded else "token_ids binary", keep, PIECE_BYTES)


def decode_documents(encoded: DataFrame, ranks_file: str, keep: list[str] | None = None) -> DataFrame:
    """Append ``decoded``, the bytes that the ``token_ids`` stand for; null ids decode to no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def start():
        decode = codec(ranks.value).decode
        return lambda batch: [pa.array((decode(x or b"") for x in batch.column("token_ids").to_pylist()), pa.binary())]

    return append_columns(encoded, start, "decoded binary", keep, PIECE_BYTES)


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the bytes they decode to."""
    return encode_documents(docs.select("doc_id", "text"), ranks_file, keep=["doc_id"], decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
