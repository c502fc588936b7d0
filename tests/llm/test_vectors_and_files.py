"""Vector search, archives and packing: brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridform.llm import packing, vector_search, warc
from gridform.session import scratch_path


@pytest.mark.parametrize("block", [16_384, 40])
def test_top_inner_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    random = np.random.default_rng(3)
    vectors = random.integers(-9, 9, (300, 6))
    vectors[100:180] = vectors[7]  # many equal vectors
    rows = [(i, [int(x) for x in v], i % 20 == 0) for i, v in enumerate(vectors)] + [(900, None, True), (None, [1] * 6, False)]
    got = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>, is_query boolean"), 5)
    expected = set()
    for query in range(0, 300, 20):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert set(map(tuple, got.collect())) == expected


def test_quantized_vectors(spark):
    rows = [([0.5, -0.0001],), ([float("nan"), 1.0],), ([None, 1.0],), ([float("inf"), 1.0],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(vector_search.quantized(F.col("v")).alias("q")).collect()
    assert [row.q for row in got] == [[512, -1], None, None, None, None]


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 40, None, "short", "short", "", "x" * 5000, "<p>é</p>" * 40, "<p>é</p>" * 40]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.b/ {i}\r\nX: 1", page) for i, page in enumerate(html)],
                                  "page_id long, url string, html string")
    contents = []
    for _ in range(2):
        folder = scratch_path(spark, "archives")
        manifest = warc.write_archives(pages, folder, file_bytes=600)
        rows = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
        assert len(rows) == len(html) and manifest.count() > 1
        for i, page in enumerate(html):
            payload = (page or "").encode()
            assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert rows[i].intact and (rows[i].record_type, rows[i].refers_to) == (("revisit", 0) if i > 5 else ("response", None))
        root = folder.removeprefix("file://")
        contents.append({r.file: open(os.path.join(root, r.file), "rb").read() for r in manifest.collect()})
    assert contents[0] == contents[1]  # a rerun writes the same files
    assert warc.write_archives(pages.limit(0), scratch_path(spark, "archives")).count() == 0


def test_packed_pieces_hold_every_token_once(table):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "a  b\n\n c\t", "It's here. Don't, 's!", "é 日本 🙂\n x ", " lead", "<|endoftext|>", "one <|endoftext|>\ntwo  <|endoftext|>", *["some words, again. " * n for n in range(1, 500, 9)]]
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(table(texts).coalesce(1), *(os.path.join(folder, f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")), padding=0).collect():
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == crc32(np.array(piece, "<u4").tobytes()) and row.doc_tokens == len(ids[row.doc_id])
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    gapless = lambda spans: all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:])) and min(spans)[0] == 0
    assert all(gapless(spans) for spans in [*pieces.values(), *sequences.values()])
    assert [sum(n for _, n in pieces[i]) for i in range(len(texts))] == [len(x) for x in ids]
    assert len(sequences) == -(-sum(map(len, ids)) // 1024)


def test_sequences_cost_about_the_same():
    lengths = [700, 650, 500, 400, 300, 250, 200, 90, 6]
    costs = defaultdict(float)
    for _, _, length, sequence, _ in packing.balance(lengths, lengths):
        costs[sequence] += packing.attention_cost(length)
    full = sorted(costs.values())[1:]  # the last sequence is not full
    assert max(full) < 1.3 * min(full)


def test_documents_that_fit_stay_whole_and_copies_part():
    draw = np.random.default_rng(1)
    lengths = [*draw.lognormal(5.5, 1, 3000).astype(int) + 1, *[300] * 200]
    pieces, members, filled = defaultdict(int), defaultdict(list), defaultdict(int)
    for doc, _, length, sequence, offset in packing.balance(lengths, [*range(3000), *["copy"] * 200]):
        assert offset == filled[sequence]
        pieces[doc], filled[sequence] = pieces[doc] + 1, filled[sequence] + length
        members[sequence].append(doc)
    assert all(pieces[doc] == -(-length // 1024) for doc, length in enumerate(lengths))
    assert all(sum(doc >= 3000 for doc in docs) <= 1 for docs in members.values())
    assert len(filled) <= 1.02 * sum(lengths) / 1024 and max(filled.values()) <= 1024
