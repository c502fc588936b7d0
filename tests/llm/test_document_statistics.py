"""Quality rules, token counts, licences and languages against plain statements."""

from __future__ import annotations

import os
import pkgutil
import random
import re
import string

from tokenizers import Tokenizer, models, pre_tokenizers

from gridform.llm import language_id, license_scan, quality_rules, token_counts

# Made-up texts: null, empty, blank, repeats, odd white space, symbols, other scripts.
TEXTS = [None, "", " \n\t ", "a b c d e a b c d e", "one two\none two\n\nthree", "x " * 40, "## | <b> $5 & more %",
         "日本語 テキスト 🙂 é", "a\x0bb\x0cc  d\r\ne", "the cat of the house and the dog in it " * 3, "word " * 3000]


def base_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_a_plain_count(table):
    for row in quality_rules.text_statistics(table(TEXTS)).collect():
        assert base_statistics(TEXTS[row.doc_id]) == (
            row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words), TEXTS[row.doc_id]


def test_quality_keeps_prose_and_drops_base_failures(table):
    good = [" ".join(["the", "and", "of", "it", *[f"word{i}{'abcdefg'[j % 7]}{j}" for j in range(60)]]) for i in range(30)]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(table(good + [None, "", "too short", "so so so so " * 20])).collect()}
    assert all(rows[i].kept for i in range(30)) and not any(rows[i].kept for i in range(30, 34))
    assert quality_rules.judge_quality(table([])).count() == 0


def test_token_counts_equal_the_tokenizer(table):
    # A tiny made-up vocabulary in which many paths tie.
    pieces = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0), ("aba", -3.0)]
    pieces += [(f"<0x{byte:02X}>", -9.0) for byte in range(256)]
    tokenizer = Tokenizer(models.Unigram([("unknown", -9.0), *pieces], unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [*TEXTS, "abababab ab ba", " ab  ba ", "ab▁ba", "zaz é ab"]
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(texts), tuple(pieces)).collect()}
    assert counts == {i: len(tokenizer.encode(text or "").ids) for i, text in enumerate(texts)}


def test_license_templates():
    automaton = license_scan.TemplateAutomaton("granted to [all] <2> persons [named here] now")
    accepts = lambda text: automaton.accepts_from(text.split(), 0)
    assert accepts("granted to persons now") and accepts("granted to all good old persons named here now")
    assert not accepts("granted to persons named now") and not accepts("granted to persons")


def test_license_scan_places_and_labels(table):
    texts = [None, "", "Released under the MIT License.", "the mit-license and the MIT\nLicense", "submit license",
             "GNU General Public License; Apache License", "Licensed under CC BY-NC 4.0.",
             "Released under CC BY 4.0"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(table(texts)).collect()}
    assert (rows[0].n_words, rows[0].first_word, rows[0].labels, rows[0].score) == (0, None, "", 0.0)
    assert (rows[2].n_words, rows[2].first_word, rows[2].labels, rows[2].score) == (5, 3, "mit", 1.0)
    assert (rows[3].n_base, rows[3].first_word, rows[3].last_word, rows[3].score) == (2, 1, 5, 0.5)
    assert rows[4].n_base == 0 and rows[5].base_labels == "apache,gpl"
    assert (rows[6].base_labels, rows[6].labels) == ("", "cc-by-nc") and rows[7].labels == "cc-by"


def test_only_whole_license_texts_are_labelled():
    labels = lambda text: license_scan.find_licenses(text)[1]
    mit, bsd = (re.sub(r"\[[^\[\]]*\]|<\d+>", "", re.sub(r"\[(\w+)\]", "", license_scan.TEMPLATES[kind][0])) for kind in ("mit", "bsd"))
    assert labels(mit) == {"mit"} and labels(bsd) == {"bsd"}
    assert not labels(mit.replace("the above copyright", "no use in weapons the above copyright"))
    assert not labels(bsd.replace("this software is provided", "4 products may not be called openthing this software is provided"))
    for label, files in license_scan.FILES.items():
        for file in files:
            text = pkgutil.get_data("gridform.llm", f"licenses/{file}.txt").decode()
            assert label in labels(f"Some Tool\n{text}") and label not in labels(text[: len(text) // 2])


def test_hint_finds_every_template():
    for label, template in license_scan.templates():
        # Any blanks or comment marks may stand between two words.
        assert license_scan.HINT.search(template.replace(" ", "\n# ")), (label, template)


def test_license_notices():
    notices = {"Licensed under the BSD 3-Clause License": "bsd", "Licensed under CC BY-SA 4.0.": "cc-by-sa", "Licensed under CC BY 4.0": "cc-by",
               "released under the terms of the GNU Lesser General Public License": "lgpl", "distributed under the Mozilla Public License": "mpl",
               "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
               "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under the Apache License, Version 2.0.": "apache"}
    assert {text: license_scan.find_licenses(text)[1] for text in notices} == {text: {label} for text, label in notices.items()}


def test_language_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.fit_languages(docs)
    rows = language_id.identify_languages(docs.filter("crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2"), model)
    right = rows.selectExpr("avg(cast(lang = lang_pred AS int))").first()[0]
    assert right > 0.95


def test_long_texts_in_no_learned_language_are_rejected(spark, table):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.fit_languages(docs)
    letters = random.Random(5)
    noise = [" ".join("".join(letters.choices(string.ascii_lowercase, k=letters.randint(2, 9))) for _ in range(n)) for n in (1000, 10_000)]
    finnish = ("kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja "
               "omatunto ja heidän on toimittava toisiaan kohtaan veljeyden hengessä ")
    assert all(row.rejected for row in language_id.identify_languages(table([*noise, finnish, finnish * 50]), model).collect())
    held_out = language_id.identify_languages(docs.filter("crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2"), model)
    assert held_out.selectExpr("avg(cast(rejected AS int))").first()[0] < 0.03


def test_languages_of_odd_texts(table):
    labelled = table(["the cat and the dog"] * 12 + [None, "", "12 34 !", "½ ²"], lang=["en"] * 12 + [None] * 4)
    rows = {r.doc_id: r for r in language_id.identify_languages(labelled, language_id.fit_languages(labelled)).collect()}
    assert rows[0].lang_pred == "en" and not rows[0].rejected and 0 < rows[0].score <= 1
    assert all((rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0.0, True) for i in (12, 13, 14, 15))
