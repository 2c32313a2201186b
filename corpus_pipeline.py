"""From raw documents to token ids: known languages, no near copies, no benchmark text, no personal data.

Every stage is a function of (session, documents, tables folder); its result is written and read again as
the next stage's documents.  All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framesift.llm.byte_bpe import encode_documents
from framesift.llm.decontamination import without_passages
from framesift.llm.jaccard_join import one_of_each
from framesift.llm.jobs import tokenizer_file
from framesift.llm.language_id import in_known_languages
from framesift.llm.personal_data import mask_personal_data
from framesift.llm.saved import saved
from framesift.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or in no language that the models know."""
    return in_known_languages(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_passages(docs, read_table(spark, tables, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Byte-level BPE ids of each document, as little-endian unsigned 32-bit integers."""
    return encode_documents(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"), keep=["doc_id"])


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_each),
    ("benchmark text", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
