"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join.  A line's tokens are its five-word windows, or all
its words as one token if it has fewer than five, put in order of rarity.  Two
lines with a Jaccard similarity of at least ``t`` share a token within the first
``n - ceil(t n) + 1`` of their ``n`` tokens, and the shorter one has it earlier still,
within its first ``n - ceil(2 t n / (1 + t)) + 1``.  Only lines that share such a
token are compared.  Their lengths and the token's positions rule out most pairs,
and the full token sets decide the rest.

Rarity comes from token counts in a fixed number of hash cells.  Any order
gives the same result; counting keeps frequent passages out of the prefixes.

Large groups of similar lines never form all their pairs.  Equal token sets are
one line first.  Where a crowd of lines shares a prefix token, each meets only the
earliest of them, and then the earliest of its own length; that settles copies of
an original and lines filled in from a template.  Lines still open meet the
other earlier lines under the same filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import attachable, stored
from gridform.llm.words import WINDOW, window_hash, with_window_hashes

CELLS = 65_536
CROWD = 512
"""Lines from which a shared token's lines meet the earliest ones first."""
THRESHOLD = 0.8
BLANKS = "\t\x0b\x0c\r"
"""White space besides the space and the line break."""


def line_words(docs: DataFrame) -> DataFrame:
    """``at`` (doc_id, line_no) and ``words`` of every line."""
    # Splitting at a plain space is several times cheaper than at a pattern.
    text = reduce(lambda text, blank: F.replace(text, F.lit(blank), F.lit(" ")), BLANKS, F.col("text"))
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.select(F.struct("doc_id", "line_no").alias("at"), F.array_remove(F.split("line", " "), "").alias("words"))


def with_tokens(lines: DataFrame) -> DataFrame:
    """``at`` and ``tokens``, as 64-bit hashes, of lines with ``words``; blank lines have
    none."""
    tokens = F.when(F.size("words") >= WINDOW, F.col("tokens")).when(F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.array())
    return with_window_hashes(lines, "words", "tokens").select("at", tokens.alias("tokens"))


def single_tokens(lines: DataFrame) -> DataFrame:
    """The ``token`` values of ``with_tokens``, a row each, and null for a blank line.
    Without arrays of hashes this runs as compiled code, in half the time."""
    n = F.size("words")
    starts = F.when(n > 0, F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))))
    return lines.select("words", F.explode_outer(starts).alias("start")).select(
        F.when(F.col("start").isNotNull(), F.when(n >= WINDOW, window_hash("words", "start")).otherwise(F.xxhash64("words"))).alias("token"))


def rarity_order(lines: DataFrame) -> Column:
    """The place of each hash cell, in the upper 16 bits, when cells are ordered by
    their token count."""
    cell = F.col("token").bitwiseAND(CELLS - 1).cast("int").alias("cell")
    counts = single_tokens(lines).groupBy(cell).count().na.drop().collect()
    places = [0] * CELLS
    for place, (cell, _) in enumerate(sorted(counts, key=lambda row: (row[1], row[0]))):
        places[cell] = place - CELLS // 2 << 48
    return F.split(F.lit(",".join(map(str, places))), ",").cast("array<bigint>")


def in_order(lines: DataFrame, places: Column) -> DataFrame:
    """``lines`` with distinct ``tokens`` sorted from rare to frequent.

    A token's low 16 bits are its cell; replacing them by the cell's place, in
    front, loses nothing and makes the numeric order the order of rarity.
    """
    place = lambda token: F.get(places, token.bitwiseAND(CELLS - 1).cast("int"))
    recoded = F.transform(F.array_distinct("tokens"), lambda t: place(t).bitwiseOR(F.shiftrightunsigned(t, 16)))
    return lines.withColumn("tokens", F.sort_array(recoded))


def least_overlap(n: Column, m: Column, threshold: float) -> Column:
    """Tokens that sets of these sizes must share to be similar."""
    return F.ceil((n + m) * (threshold / (1 + threshold)) - 1e-9)


def early(n: str, i: str, threshold: float) -> Column:
    """Whether position ``i`` is one where the shorter line of a similar pair, or
    either of two equally long ones, must hold its first shared token."""
    return F.col(i) < F.col(n) - least_overlap(F.col(n), F.col(n), threshold) + 1


def possible(threshold: float) -> Column:
    """Whether ``x``, a later line, may be similar to ``y``, by their sizes ``n``, and the
    position ``i`` of a token that both hold."""
    n, m = F.col("x.n"), F.col("y.n")
    beyond, needed = F.least(n - F.col("x.i"), m - F.col("y.i")), least_overlap(n, m, threshold)
    return ((F.least(n, m) >= F.greatest(n, m) * threshold - 1e-9) & (beyond >= needed)
            & (F.col("x.at") > F.col("y.at")))


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``removed``: the numbers (from 0) of its lines that repeat
    an earlier line, in order of ``doc_id`` and line."""
    texts = docs.select("doc_id", "text")
    words = line_words(texts)
    n = F.size("tokens")
    prefix = F.slice("tokens", 1, (n - F.ceil(n * threshold - 1e-9) + 1).cast("int"))
    lines = stored(in_order(with_tokens(words), rarity_order(words)).select(
        "at", F.xxhash64("tokens").alias("same"), n.alias("n"), prefix.alias("prefix")), "dedup-lines").filter("n > 0")
    copied = attachable(stored(lines.groupBy("same").agg(F.min("at").alias("first"), F.max("at").alias("last"))
                               .filter("first < last").drop("last"), "dedup-copied-lines"))
    with_first = lines.join(copied, "same", "left")
    distinct = with_first.filter("first IS NULL").union(with_first.filter("at = first").dropDuplicates(["at"]))

    index = distinct.select("at", "n", F.posexplode("prefix").alias("i", "token"))
    # Most tokens are in one line only; counting them first keeps those out of the shuffles.
    shared = stored(index.groupBy("token").agg(F.count("*").alias("lines"), F.max(early("n", "i", threshold)).alias("early"))
                    .filter("lines > 1 AND early").drop("early"), "dedup-shared-tokens")
    found = stored(index.join(attachable(shared), "token").select("token", "lines", F.struct("at", "n", "i").alias("x")), "dedup-found")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The lines ``x`` of ``pairs`` that are similar to their ``y``."""
        pairs = stored(pairs.filter(possible(threshold)).select(F.col("x.at").alias("x"), F.col("y.at").alias("y")).distinct(),
                       f"dedup-{name}-pairs")
        members = attachable(stored(pairs.select(F.explode(F.array("x", "y")).alias("at")).distinct(), f"dedup-{name}-members"))
        # Full token sets take more room than the texts, so only those of these lines are made again.
        needed = attachable(stored(members.select("at.doc_id").distinct(), f"dedup-{name}-documents"))
        words = line_words(texts.join(needed, "doc_id", "left_semi")).join(members, "at", "left_semi")
        sets = with_tokens(words).select("at", F.array_distinct("tokens").alias("tokens"))
        sets = stored(sets.dropDuplicates(["at"]), f"dedup-{name}-sets")
        side = lambda name: sets.select(F.col("at").alias(name), F.col("tokens").alias(f"{name}_tokens"))
        common = F.size(F.array_intersect("x_tokens", "y_tokens"))
        similar = common >= least_overlap(F.size("x_tokens"), F.size("y_tokens"), threshold)
        return stored(pairs.join(side("x"), "x").join(side("y"), "y").filter(similar).select("x").distinct(), f"dedup-{name}")

    def left_open(lines: DataFrame, settled: DataFrame) -> DataFrame:
        return lines.join(attachable(settled.select(F.col("x").alias("done"))), F.col("x.at") == F.col("done"), "left_anti")

    crowded = found.filter(F.col("lines") >= CROWD).withColumn("n", F.col("x.n"))
    earliest = crowded.groupBy("token").agg(F.min("x").alias("y"))
    settled = verified(crowded.join(earliest, "token"), "first")
    earliest = crowded.groupBy("token", "n").agg(F.min("x").alias("y"))
    settled = settled.union(verified(left_open(crowded, settled).join(earliest, ["token", "n"]), "same-length"))
    # A pair needs one line with the token early, so late holders meet the early ones only.
    is_early = early("x.n", "x.i", threshold)
    ways = F.explode(F.when(is_early, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("x_early")
    others = crowded.select("token", ways, F.col("x").alias("y"))
    pairs = left_open(crowded, settled).withColumn("x_early", is_early).join(others, ["token", "x_early"]).select("x", "y")
    # The lines of all other tokens are few enough to meet in a row.
    together = found.filter(F.col("lines") < CROWD).groupBy("token").agg(F.collect_list("x").alias("lines"))
    small = together.select("lines", F.explode("lines").alias("x")).select("x", F.explode("lines").alias("y"))
    similar = settled.union(verified(pairs.filter(possible(threshold)).union(small.filter(possible(threshold))), "others"))

    similar = attachable(stored(lines.join(similar.withColumnRenamed("x", "at"), "at").select(
        "same", F.lit(True).alias("similar")).distinct(), "dedup-similar"))
    repeats = lines.select("at", "same").join(copied, "same", "left").join(similar, "same", "left")
    repeats = repeats.filter("similar OR at != first")
    return repeats.groupBy("at.doc_id").agg(F.sort_array(F.collect_set("at.line_no")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with each text cut to its lines that repeat no earlier one, and
    ``removed_lines``, the numbers of the lines taken out (null: none).

    Lines are compared by their words, cut at white space and as written; earlier
    is what has the smaller ``doc_id`` or line number.  Blank lines always stay, as
    do null texts and rows without a ``doc_id``.  Rows that share a ``doc_id`` are one document: their copies of a line are treated alike.
    Texts and lines of any length are compared whole.  An empty table stays one.
    A column ``removed_lines`` is replaced; others pass through.
    """
    removed = stored(repeated_lines(docs, threshold), "dedup-removed")
    removed = attachable(removed, F.size("removed")).select(F.col("doc_id").alias("of"), F.col("removed").alias("removed_lines"))
    rows = docs.drop("removed_lines").select(F.struct("*").alias("row")).join(removed, F.col("row.doc_id") == F.col("of"), "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line, number: ~F.array_contains("removed_lines", number))
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(*[(text if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns if name != "removed_lines"],
                       "removed_lines")
