"""Document quality by weak supervision.

Several rules look at each document and vote good (1), bad (-1) or abstain (0).
No rule decides alone.  Expectation-maximisation over all documents estimates
how often each rule is right on good and on bad documents, from its agreement
with the others, and every document gets the posterior probability of being good.  Only the counts of the
distinct vote patterns (at most 3 to the number of rules) enter the iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored
from gridform.llm.words import NON_BLANK, WINDOW, with_window_hashes, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
ROUNDS = 12
PRIOR_RANGE = (0.5, 0.98)
START_PRIOR, START_ACCURACY = 0.9, (0.95, 0.4)
GOOD_RANGE, BAD_RANGE = (0.95, 0.995), (0.3, 0.995)

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "it",
    "der", "die", "und", "den", "das", "ein", "eine", "zu", "mit", "von",
    "le", "la", "les", "des", "et", "un", "une", "que", "pour", "est",
    "el", "los", "las", "de", "y", "en", "por", "con", "se", "una",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over each whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a five-word window found
    twice or more in the text, first occurrence included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_BLANK))
    base = docs.select(
        "doc_id",
        words(text).alias("words"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    counted = base.select(
        "doc_id", "n_symbols", "words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, FUNCTION_WORDS)))).cast("long").alias("n_function"),
    )
    windows = with_window_hashes(counted, "words", "windows").drop("words")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = windows.withColumn("windows", F.when(repeats, F.sort_array(placed)))
    at = lambda k: F.get(F.col("windows"), k)["h"]
    same = lambda k, other: F.coalesce(at(k) == at(other), F.lit(False))
    repeated = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("windows") - 1), lambda k: same(k, k - 1) | same(k, k + 1)),
        lambda k: F.get(F.col("windows"), k)["i"],
    )
    state = lambda covered, last: F.struct(covered.alias("covered"), last.alias("last"))
    covered = F.aggregate(
        F.sort_array(repeated), state(F.lit(0), F.lit(-WINDOW)),
        lambda s, i: state(s["covered"] + F.least(F.lit(WINDOW), i - s["last"]), i),
    )["covered"]
    return ordered.withColumn(
        "n_repeat_words", F.when(F.col("windows").isNotNull(), covered).otherwise(0).cast("long")
    ).drop("windows")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules over the text statistics."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    mean_length, symbols = F.col("word_chars") / n, F.col("n_symbols") / n
    dup_lines = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    repeats, variety = F.col("n_repeat_words") / n, F.col("n_distinct") / F.sqrt(n)
    return {
        "word_length": _vote(mean_length.between(3, 10), ~mean_length.between(2, 14)),
        "symbols": _vote(symbols < 0.02, symbols > 0.1),
        "line_repeats": _vote(dup_lines < 0.1, dup_lines > 0.3),
        "phrase_repeats": _vote(repeats < 0.02, repeats > 0.12),
        "variety": _vote(variety > 3, variety < 1.5),
        "function_words": _vote(F.col("n_function") >= 3, (F.col("n_function") == 0) & (n >= 20)),
    }


def _posterior(names: list[str], prior: float, accuracy: dict[str, tuple[float, float]]) -> Column:
    """Probability that a document is good, given its votes."""
    total = F.lit(math.log(prior / (1 - prior)))
    for name in names:
        on_good, on_bad = accuracy[name]
        total += F.when(F.col(name) == 1, math.log(on_good / (1 - on_bad))).when(
            F.col(name) == -1, math.log((1 - on_good) / on_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def fit_accuracies(voted: DataFrame, names: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good documents, and how often each rule, when it votes, is
    right on good and on bad documents.

    Both stay within ranges in which a vote counts for what it says: rules are
    written to spare good documents and to catch a good part of the bad ones.
    """
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).collect()
    prior, accuracy = START_PRIOR, dict.fromkeys(names, START_ACCURACY)
    if not patterns:
        return prior, accuracy
    patterns = voted.sparkSession.createDataFrame(patterns).coalesce(1)
    clamp = lambda x, low, high: min(max(x, low), high)
    for _ in range(ROUNDS):
        good = patterns.withColumn("good", F.col("n") * _posterior(names, prior, accuracy)).withColumn(
            "bad", F.col("n") - F.col("good"))
        votes_of = lambda weight, name, *kinds: F.sum(F.when(F.col(name).isin(*kinds), F.col(weight)).otherwise(0.0))
        sums = good.agg(
            (F.sum("good") / F.sum("n")).alias("prior"),
            *[((votes_of("good", x, 1) + 1) / (votes_of("good", x, 1, -1) + 2)).alias(f"{x}_good") for x in names],
            *[((votes_of("bad", x, -1) + 1) / (votes_of("bad", x, 1, -1) + 2)).alias(f"{x}_bad") for x in names],
        ).first()
        prior = clamp(sums["prior"], *PRIOR_RANGE)
        for x in names:
            accuracy[x] = clamp(sums[f"{x}_good"], *GOOD_RANGE), clamp(sums[f"{x}_bad"], *BAD_RANGE)
    return prior, accuracy


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, the posterior
    ``quality`` and ``kept``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null, empty and
    very short texts fail the base rule and are not kept.  Repeated rows are
    judged alike, each with its own row.  An empty table gives an empty result.
    """
    rules = votes()
    statistics = stored(text_statistics(docs), "text-statistics")
    voted = statistics.select("*", *[rule.alias(name) for name, rule in rules.items()])
    prior, accuracy = fit_accuracies(voted.filter(F.col("n_words") >= MIN_WORDS), list(rules))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        _posterior(list(rules), prior, accuracy).alias("quality"), *rules,
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
