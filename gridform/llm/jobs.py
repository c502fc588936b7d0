"""Corpus jobs over a folder of Parquet tables: ``documents`` (doc_id, text, lang,
source), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm import (language_id, lexical_search, license_scan, line_dedup, nearest_vectors, ngram_join, packing,
                          quality_rules, source_mix, token_alignment, token_counts, vector_search, warc)
from gridform.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, base rules and posterior quality of every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    pieces = token_counts.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), pieces)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long"), vector_search.quantized(F.col("embedding")).alias("vector"),
        (F.col("vec_id") % 100 == 0).alias("is_query"))
    return vector_search.top_inner_products(vectors)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return source_mix.mix_counts(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    named = language_id.identify_languages(docs.select("doc_id", "text"), language_id.fit_languages(docs))
    held_out = F.coalesce(~language_id.training_fold(F.col("doc_id")), F.lit(False))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    output = scratch_path(spark, "archives")
    manifest = warc.write_archives(_table(spark, folder, "pages"), output)
    return warc.read_archives(manifest, output)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                                  tokenizer_file("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that suit each benchmark item best."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query"))
    return nearest_vectors.nearest(vectors)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return token_alignment.judge_links(token_alignment.align_tokens(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model")))
