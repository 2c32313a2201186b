"""The operators over the stored tables, each a function of (session, tables folder).

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from framesift.llm.byte_bpe import token_digests
from framesift.llm.curve_shards import shard_documents
from framesift.llm.decontamination import contamination
from framesift.llm.jaccard_join import near_duplicate_components
from framesift.llm.language_id import predicted_languages
from framesift.llm.license_scan import license_report
from framesift.llm.personal_data import personal_data_report
from framesift.llm.quality import predicted_quality
from framesift.llm.ranked_search import ranked_search
from framesift.llm.spelling_variants import corpus_variants
from framesift.llm.token_files import stored_token_digests
from framesift.llm.url_filter import judge_urls
from framesift.llm.vector_search import top_k
from framesift.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE ids of every document, and proof that they decode to its text."""
    return token_digests(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document."""
    return predicted_languages(read_table(spark, tables, "documents"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document."""
    return predicted_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def curve_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document along a Hilbert curve through source, language and size."""
    return shard_documents(read_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(read_table(spark, tables, "embeddings"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_components(read_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether every page's URL is allowed."""
    return judge_urls(read_table(spark, tables, "pages"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    return stored_token_digests(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_table(spark, tables, "documents"))


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return license_report(read_table(spark, tables, "documents"))


def spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The frequent words of all documents, each with the spelling that it is a variant of."""
    return corpus_variants(read_table(spark, tables, "documents"))


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that answer each benchmark item's text best."""
    return ranked_search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
