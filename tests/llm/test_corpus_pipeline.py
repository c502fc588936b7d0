"""The corpus pipeline from documents to sequences, on small made-up tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the of and to in is that it was for with as his on be at by".split(),
         "de": "der die und in den von zu das mit sich des auf ist im dem nicht".split()}
EXTRA = ["score", "rejected", "_lines", "_row", "row", "removed_lines", "copies", "extra_1"]


def documents(spark, n=240):
    """``n`` texts of their own in two languages, then copies, repeated lines and odd rows."""
    draw = random.Random(2)
    text = lambda lang, words: " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "e", "en", "s"]) * draw.randint(0, 2) for _ in range(words))
    rows = [(i, "\n".join(text("en" if i % 2 else "de", 30) for _ in range(3)), "en" if i % 2 else "de", "ab"[i % 3 > 0]) for i in range(n)]
    rows += [(n, rows[1][1], "en", "a"), (n + 1, rows[1][1].split("\n")[0] + "\n" + text("en", 40), None, None), rows[2], rows[2],
             (n + 2, None, "en", "a"), (n + 3, "", None, "b"), (n + 4, "12 - 34", None, "b")]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in EXTRA)
    return spark.createDataFrame([(*row, *[f"{name} {row[0]}" for name in EXTRA]) for row in rows], schema)


def stages(spark, docs, folder):
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept.append(docs)
    return kept


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    docs = documents(spark)
    *kept, packed = stages(spark, docs, str(tmp_path))
    for frame in kept:
        assert frame.columns == docs.columns
        assert frame.filter(" OR ".join(f"`{name}` != concat('{name} ', doc_id)" for name in EXTRA)).count() == 0
    languages, lines, distinct, mixed = ([row.doc_id for row in frame.collect()] for frame in kept)
    assert not {242, 243, 244} & set(languages) and len(languages) > 230
    assert 240 not in lines and set(lines) == set(languages) - {240}  # a copy loses all of its lines
    assert kept[1].filter("doc_id = 241").first().text.count("\n") == 0
    assert len(distinct) == len(set(distinct)) == len(set(lines))
    assert set(mixed) <= set(distinct)
    assert {row.doc_id for row in packed.collect()} == set(mixed)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).filter("tokens > 1024").count() == 0


def test_pipeline_of_no_documents(spark, tmp_path):
    documents(spark).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="TEST_DATA_DIR is not set")
def test_pipeline_of_the_documents_table(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).filter("tokens > 1024").count() == 0
