"""Lexical search, nearest vectors and token alignment against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridform.llm import lexical_search, nearest_vectors, token_alignment
from gridform.llm.jobs import tokenizer_file

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms_of(text):
    return TERM.findall((text or "").translate(SMALL))


def ranked(docs, items, k):
    """Scores of every document for every item, one by one."""
    counts = {doc_id: Counter(terms_of(text)) for doc_id, text in docs if terms_of(text)}
    total, length = len(counts), sum(sum(c.values()) for c in counts.values())
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, tally in counts.items():
            m, score = 10 + 90 * sum(tally.values()) * total // length, 0
            for term in set(terms_of(text)) & set(tally):
                holding = sum(term in other for other in counts.values())
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
                score += weight * (10**9 * tally[term] // (1000 * tally[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


# Made-up texts: odd letters and marks, nothing, no terms, and repeated ones.
TEXTS = ["The Éclair, the ÉCLAIR!", None, "", "-- !! ²", "red green blue red", "green_blue\x00red 42", "red green blue red",
         "İstanbul ſ K", "word " * 3000 + "red", "blue"]
QUERIES = ["red green", "the éclair ECLAIR", "blue red green 42 word", None, "--", "green red", "² unheard", "red green"]


@pytest.mark.parametrize("k", [1, 3, 20])
def test_lexical_search_equals_scoring_every_document(spark, k):
    docs, items = list(enumerate(TEXTS)), list(enumerate(QUERIES))
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string").repartition(3)
    found = lexical_search.best_documents(frame, spark.createDataFrame(items, "item_id int, text string"), k)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, k)


def test_lexical_search_in_pieces_and_blocks(spark, monkeypatch):
    docs, items = list(enumerate(TEXTS)), list(enumerate(QUERIES))
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 5)
    assert [word for part in lexical_search.terms(b"one two-THREE  four") for word in part] == [b"one", b"two", b"three", b"four"]
    found = lexical_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 10)


def test_lexical_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_equal_plain_sums():
    rng = np.random.default_rng(5)
    items = [set(rng.choice(40, size=rng.integers(1, 25), replace=False).tolist()) for _ in range(60)] + [{3}, {3}, set(range(40))]
    sums = lexical_search.share_sums(items, 40)
    scores = np.zeros((sums.nodes, 7), np.int64)
    scores[:40] = rng.integers(0, 1000, (40, 7))
    plain = np.array([scores[sorted(item)].sum(axis=0) for item in items])
    assert (sums.totals(scores) == plain).all()
    assert sums.nodes - 40 + len(sums.parts) < sum(map(len, items)) * 0.6  # even random sets share sums


def cosine_ranks(rows, k):
    """Every pair by its cosine; ``rows`` are (vec_id, vector, is_query)."""
    usable = [(i, np.array(v, float), q) for i, v, q in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    width = max(len(v) for _, v, _ in usable)
    usable = [(i, np.pad(v, (0, width - len(v))), q) for i, v, q in usable]
    found = []
    for query, x, is_query in usable:
        if is_query:
            near = [(-round(float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)), 9), i) for i, y, _ in usable if i != query]
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(near)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_nearest_vectors_equal_comparing_every_pair(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest_vectors, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(nearest_vectors, "QUERY_BYTES", 2000)
    monkeypatch.setattr(nearest_vectors, "TILE", (7, 50))
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[200:400] = vectors[7]  # a third of all vectors are equal
    vectors[400:450] = vectors[9] + rng.normal(size=(50, 8)) * 1e-3  # and some nearly so
    rows = [(i, v.tolist(), i % 10 == 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, True), (1001, [], True), (1002, [0.0] * 8, True), (1003, [1.0, None], False),
             (1004, [float("nan"), 1.0], True), (1005, [float("inf"), 1.0], False), (1010, [1.0, 2.0], True), (None, [1.0], True)]
    frame = spark.createDataFrame([(*row, 0.5) for row in rows], f"vec_id long, vector array<{kind}>, is_query boolean, score double")
    found = sorted((q, rank, i, round(score, 9)) for q, rank, i, score in nearest_vectors.nearest(frame).collect())
    expected = cosine_ranks(rows, 5)
    assert [row[:2] for row in found] == [row[:2] for row in expected]
    assert np.allclose([row[3] for row in found], [row[3] for row in expected], atol=2e-9)
    assert sum(a[2] != b[2] for a, b in zip(found, expected)) <= 2  # ties that only rounding decides


def test_nearest_vectors_whose_blocks_lie_in_different_partitions(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(nearest_vectors, "QUERY_BYTES", 500)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    vectors = np.random.default_rng(4).normal(size=(300, 8))
    rows = [(i, v.tolist(), i % 10 == 0) for i, v in enumerate(vectors)]
    spark.conf.set(merging, "false")  # small partitions would be merged, and blocks meet by chance
    try:
        found = nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>, is_query boolean")).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted((q, rank, i, round(score, 9)) for q, rank, i, score in found) == cosine_ranks(rows, 5)


def test_nearest_vectors_of_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], True)], "vec_id long, vector array<double>, is_query boolean")
    assert nearest_vectors.nearest(one).count() == 0
    assert nearest_vectors.nearest(one.limit(0)).count() == 0
    two = one.union(spark.createDataFrame([(5, [1e300, 2e300], None)], one.schema))
    assert [tuple(row) for row in nearest_vectors.nearest(two.union(two)).collect()] == [(0, 1, 5, pytest.approx(1.0))]


def byte_tokens(text):
    """Ids and byte strings of both sides, straight from the tokenizers' own files."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    if not text:
        return [], []
    a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
         for i in model.encode(text)]
    same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode()
    return (a, b) if same else ([], [])


def ends(tokens):
    return np.cumsum([len(t) for _, t in tokens]).tolist()


def test_alignment_equals_walking_through_both_sides(spark):
    # Made-up texts: blanks, marks that one side takes for a space, special strings, rare letters.
    texts = ["Hello there, general understanding", None, "", " ", "  two  spaces\n\nand lines\n x", "a▁b", "<|endoftext|> <s> </s>",
             "naïve 日本語 🙂 text", "Hello there, general understanding", "tab\tand \r\n end ", "long " * 4000 + "unbroken" * 500, "x"]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = {row.doc_id: row for row in token_alignment.judge_links(token_alignment.align_tokens(docs, *files)).collect()}

    sides, links, corpus = [byte_tokens(text) for text in texts], [], Counter()
    for a, b in sides:
        at = dict(zip(ends(b), range(len(b))))
        links.append([(i, at[end]) for i, end in enumerate(ends(a)) if end in at])
        corpus.update((a[i][0], b[j][0]) for i, j in links[-1])
    highest = Counter()
    for (_, b), n in corpus.items():
        highest[b] = max(highest[b], n)
    for doc_id, ((a, b), pairs) in enumerate(zip(sides, links)):
        groups, i, j = [], 0, 0
        for last_a, last_b in pairs:
            groups.append(",".join(str(t) for t, _ in a[i : last_a + 1]) + "|" + ",".join(str(t) for t, _ in b[j : last_b + 1]))
            i, j = last_a + 1, last_b + 1
        linked = [(a[i][0], b[j][0]) for i, j in pairs]
        ranges = [[(end - len(t), end) for end, (_, t) in zip(ends(side), side)] for side in (a, b)]
        if len(a) < 2000:
            assert found[doc_id].n_overlaps == sum(max(s, u) < min(e, v) for s, e in ranges[0] for u, v in ranges[1])
        row = found[doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(pairs))
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(corpus[pair] for pair in linked)
        assert row.n_best == sum(corpus[pair] == highest[pair[1]] for pair in linked)
    assert found[5].n_a == found[1].n_a == 0 and found[6].n_a > 0
    assert token_alignment.judge_links(token_alignment.align_tokens(docs.limit(0), *files)).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="TEST_DATA_DIR is not set")
def test_nearest_vectors_of_the_embeddings_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select(
        "vec_id", F.col("embedding").alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query"))
    found = sorted((q, rank, i, round(score, 9)) for q, rank, i, score in nearest_vectors.nearest(table).collect())
    assert found == cosine_ranks([tuple(row) for row in table.collect()], 5)
