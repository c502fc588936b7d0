"""Repeated lines, near-duplicates and source mixing against brute force."""

from __future__ import annotations

import random

import pytest
from corpus_words import prose

from gridform.llm import line_dedup, ngram_join, source_mix
from gridform.llm.components import components


def shingles(words):
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def repeats(texts):
    """Removed line numbers by document, comparing every line with all earlier ones."""
    expected, seen = {}, []
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            if own := shingles(line.split()) or frozenset([tuple(line.split())] if line.split() else []):
                if any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in seen):
                    expected.setdefault(doc, []).append(number)
                seen.append(own)
    return expected


def test_repeated_lines_equal_brute_force(table):
    base = prose(1, 40)
    edited = [[*base[:k], "new", *base[k + 1 :]] for k in (0, 3, 20, 39)]
    lines = [base, *edited, base, [*base, "more"], base[:30], prose(2, 40), ["short", "line"], ["short", "line"], ["short"], ["line", "short"], [], []]
    texts = [None, "", "  tab\tand   blanks \r\ntab and blanks"]
    texts += ["\n".join([" ".join(line), " ".join(prose(9 + i, 12))]) for i, line in enumerate(lines)]
    expected = repeats(texts)
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(table(texts)).collect()} == expected
    docs = table(texts, _lines=texts, _of=texts, removed=texts, row=texts)
    cleaned = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in cleaned} == {doc: text if text is None else "\n".join(
        line for number, line in enumerate(text.split("\n")) if number not in expected.get(doc, ())) for doc, text in enumerate(texts)}
    assert all([r._lines, r._of, r.removed, r.row] == [texts[r.doc_id]] * 4 for r in cleaned)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_single_tokens_are_those_of_the_lines(table):
    words = line_dedup.line_words(table([None, "", "one\n\ntwo words", " ".join(prose(3, 12)), "a a a a a a a"]))
    single = [row.token for row in line_dedup.single_tokens(words).collect() if row.token is not None]
    assert sorted(single) == sorted(token for row in line_dedup.with_tokens(words).collect() for token in row.tokens)


@pytest.mark.parametrize("crowd", [4, 512])
def test_repeated_lines_of_few_words_and_templates(table, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    # Few different words make many lines that share tokens; templates differ in one to three words.
    draw = random.Random(4)
    lines = [" ".join(draw.choices("abcdefghijkl", k=draw.randint(1, 14))) for _ in range(250)]
    lines += [f"user{i} has joined the chat room just now today" for i in range(40)]
    lines += [f"user{i} left room{i} at {i}pm after a long and friendly chat with everybody" for i in range(40)]
    lines += [f"{i} {' '.join('abcdefghijklmnopqrstuvwxyz')}" for i in range(40)]
    draw.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(table(texts)).collect()} == repeats(texts)


def test_near_duplicates_equal_brute_force(table, monkeypatch):
    base = prose(3, 200)
    variants = [[*base[:k], "other", *base[k + 1 :]] for k in range(0, 200, 10)]
    texts = [None, "", "a b", *map(" ".join, [base, *variants, base, prose(4, 100), prose(5, 100)]), "A  b"]
    monkeypatch.setattr(ngram_join, "BLOCK", 6)  # several blocks in the large group
    rows = {r.doc_id: r for r in ngram_join.near_duplicates(table(texts)).collect()}
    sets = [shingles(t.split()) or frozenset([tuple(t.lower().split())] if t.split() else []) for t in (text or "" for text in texts)]
    links = {i: len({b for b in sets if b and b != a and len(a & b) >= 0.8 * len(a | b)}) if a else 0 for i, a in enumerate(sets)}
    assert {i: row.n_links for i, row in rows.items()} == links
    assert {rows[i].class_id for i in range(3, 25)} == {3} and rows[24].copy_of == 3
    assert [rows[i].class_id for i in (0, 1, 2, 25, 26, 27)] == [0, 1, 2, 25, 26, 2]
    assert sorted(r.doc_id for r in ngram_join.keep_one_of_each(table(texts)).collect()) == [0, 1, 2, 3, 25, 26]


def test_one_of_repeated_rows_stays(spark):
    one, two, three = (" ".join(prose(seed, 30)) for seed in (6, 7, 8))
    rows = [(1, one), (1, one), (1, one), (2, two), (3, two), (3, three), (4, None), (4, None), (4, " "), (5, None), (None, one), (None, one)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, one), (2, two), (3, three), (4, None), (4, " "), (5, None), (None, one), (None, one)], key=str)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    rows = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert rows == {**{i: 10 for i in range(11, 41)}, **{i: 50 for i in [*range(51, 60), 100]}}


def test_targets_spread_the_excess_of_small_sources(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 900)], "source string, source_size long")
    targets = {r.source: r.target for r in source_mix.source_targets(sources).collect()}
    # 4500 words at weights 5, 2, 1, 5: a stops at 200, then null at 1800; b and c share the other 2500.
    assert {k: round(v, 6) for k, v in targets.items()} == {"a": 200.0, "b": 1666.666667, "c": 833.333333, None: 1800.0}


def test_mix_meets_targets_and_repeats_rows(table):
    texts = [" ".join(prose(i, 5 + i % 40)) for i in range(600)] + [None, ""]
    docs = table(texts, source=["abc"[i % 3] for i in range(600)] + [None, "a"])
    rows = source_mix.mix_counts(docs).collect()
    assert len(rows) == 602 and all(row.taken <= 2 * row.size for row in rows)
    for source in "abc":
        taken = sum(r.taken for r in rows if r.source == source)
        assert abs(taken - next(r.target for r in rows if r.source == source)) <= 45
    assert sorted(rows) == sorted(source_mix.mix_counts(docs).collect())
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(row.copies for row in rows)
