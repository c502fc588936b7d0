"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from gridform.llm import language_id, line_dedup, ngram_join, packing, source_mix
from gridform.llm.jobs import tokenizer_file
from gridform.llm.tables import stored


USED = ("doc_id", "text", "lang", "source")


def keeping_columns(stage: Callable) -> Callable:
    """``stage`` with the columns that it does not use under names of their own, so
    that they pass through it whatever they are called."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [name if name in USED else f"extra_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(*names).toDF(*docs.columns)

    return run_stage


@keeping_columns
def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language like those learned, ``lang`` set to the prediction."""
    named = language_id.identify_languages(docs, language_id.fit_languages(docs)).filter("NOT rejected")
    return named.withColumn("lang", named.lang_pred)


@keeping_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those left without a
    visible character go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.filter(cleaned.removed_lines.isNull() | cleaned.text.rlike(r"\S"))


@keeping_columns
def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return ngram_join.keep_one_of_each(docs)


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return source_mix.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_identified_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
