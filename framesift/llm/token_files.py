"""Token ids in files of independent zstandard frames with a seek table.

One frame holds the ids of one document, so a reader fetches and decompresses only what it asks for.
The last frame but one lists the doc_ids; the last is the seek table of the public zstandard seekable format,
with the sizes and a checksum of every frame, so any zstandard tool can read the files as well.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesift.llm.batches import texts_of
from framesift.llm.saved import saved
from framesift.llm.segments import split_words
from framesift.session import scratch_path

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
CHUNK_CHARS = 1_000_000
MEMO_CHARS = 9_000_000


class Encoder:
    """The tokenizers library, asked once for each distinct word.

    A space before a visible character always starts a new part for byte-level BPE, so words that
    were never met are joined into one text and encoded in a single call.
    """

    def __init__(self, content: bytes, end: int):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True  # their spelling in a text is ordinary text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max([end, *vocabulary.values()]) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)  # byte-level vocabularies write each byte as one character
        self.kind = "<u2" if len(self.sizes) <= 1 << 16 else "<u4"
        self.end = np.array([end], self.kind).tobytes()
        self.memo: dict[str, bytes] = {}
        self.held = 0

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def learn(self, words: list[str]) -> None:
        found = self.ids(" " + " ".join(words))
        ends = np.cumsum(self.sizes[found])
        borders = np.searchsorted(ends, np.cumsum([1 + len(w.encode()) for w in words]), "left") + 1
        found, borders = found.tobytes(), (borders * found.itemsize).tolist()
        self.memo.update(zip(words, (found[a:b] for a, b in zip([0, *borders], borders))))

    def encode(self, texts: list[str]):
        """Ids of each text and the end id, in the smallest unsigned type that holds the vocabulary."""
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop]) <= CHUNK_CHARS):
                size += len(texts[stop])
                stop += 1
            parts = [split_words(t) for t in texts[start:stop]]
            wanted = set().union(*(p[1:] for p in parts))
            new = {w for w in wanted if w not in self.memo}
            if self.held + sum(map(len, new)) > MEMO_CHARS:
                self.memo, self.held, new = {}, 0, wanted
            if new:
                self.held += sum(map(len, new))
                self.learn([*new])
            for head, *words in parts:
                yield b"".join([self.ids(head).tobytes(), *map(self.memo.__getitem__, words), self.end])
            start = stop


@lru_cache(maxsize=1)
def encoder(content: bytes, end: int) -> Encoder:
    return Encoder(content, end)


class FrameWriter:
    """Writes frames to an open file and closes with the seek table."""

    def __init__(self, file):
        self.file, self.table, self.compress = file, [], zstandard.ZstdCompressor(level=1).compress

    def add(self, content: bytes) -> None:
        frame = self.compress(content)
        self.file.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        entries = b"".join(self.table)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.table), CHECKSUMS, SEEKABLE))


class TokenFile:
    """Random access to one file: ``doc_ids`` (None for null) and ``read(n)``, the ids of its n-th document."""

    def __init__(self, file):
        self.file = file
        file.seek(file.size() - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        file.seek(file.size() - 9 - 12 * frames)
        self.table = np.frombuffer(file.read(12 * frames), "<u4").reshape(-1, 3)
        self.starts = np.r_[0, np.cumsum(self.table[:, 0].astype(np.int64))]
        self.decompress = zstandard.ZstdDecompressor().decompress
        head = self.frame(frames - 1)
        self.kind, n = ("<u2", "<u4")[head[0]], (len(head) - 1) // 9
        known = np.frombuffer(head, bool, n, 1)
        self.doc_ids = [i if k else None for i, k in zip(np.frombuffer(head, "<i8", n, 1 + n).tolist(), known)]

    def frame(self, n: int) -> bytes:
        packed, size, checksum = self.table[n].tolist()
        self.file.seek(int(self.starts[n]))
        content = self.decompress(self.file.read(packed), max_output_size=size) if size else b""
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {n} is damaged")
        return content

    def read(self, n: int) -> np.ndarray:
        return np.frombuffer(self.frame(n), self.kind)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write files in ascending order of doc_id.

    ``folder`` is a path or URI that all executors reach.  Returns ``path``, ``docs`` and ``first_id`` (the ids in all
    files before) of each file; the number of files follows the size of the data.  A null text has only the end id.
    Null doc_ids come first; rows of one doc_id stand in the order of a hash of their texts.
    A task writes under a name of its own and renames at the end, so a repeated task leaves one whole file.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def run(batches):
        import uuid

        from pyspark import TaskContext
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, part = encoder(content.value, end_id), TaskContext.get().partitionId()
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        final, own = f"{root}/part-{part:06d}.tokens.zst", f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        doc_ids, n_ids = [], 0
        with store.open_output_stream(own) as file:
            writer = FrameWriter(file)
            for batch in batches:
                doc_ids += batch.column("doc_id").to_pylist()
                for ids in encode.encode(texts_of(batch)):
                    writer.add(ids)
                    n_ids += len(ids) // len(encode.end)
            known = np.array([i is not None for i in doc_ids], bool)
            writer.add(bytes([encode.kind == "<u4"]) + known.tobytes() + np.array([i or 0 for i in doc_ids], "<i8").tobytes())
            writer.close()
        store.move(own, final)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": final, "docs": len(doc_ids), "ids": n_ids}])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    files = saved(ordered.mapInArrow(run, "part long, path string, docs long, ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "docs", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first_id"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before) and ``token_ids`` (unsigned 32-bit) of every document in the files."""
    def run(batches):
        store, _ = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    tokens, start, out, size = TokenFile(file), row["first_id"], [], 0
                    for n, doc_id in enumerate(tokens.doc_ids):
                        ids = tokens.read(n)
                        out.append({"doc_id": doc_id, "start": start, "token_ids": ids.astype("<u4").tobytes()})
                        start, size = start + len(ids), size + 4 * len(ids)
                        if size > 16 << 20 or n == len(tokens.doc_ids) - 1:
                            yield pa.RecordBatch.from_pylist(out, READ)
                            out, size = [], 0

    n = max(1, files.count())
    return files.repartition(n).mapInArrow(run, "doc_id long, start long, token_ids binary")


READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary())])


def stored_token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents' ids to files in the shared checkpoint folder, read them back, and digest them."""
    folder = scratch_path(docs.sparkSession, "tokens")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    back = read_token_files(write_token_files(docs, tokenizer_file, folder), folder)
    return back.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
