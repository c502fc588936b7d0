"""White-space separated words as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK_RUN = r"[\x20\x09-\x0D]+"
NON_BLANK = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


WINDOW = 5


def with_window_hashes(df: DataFrame, words: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the 64-bit hashes of all five-word windows of
    the array ``words``, in order; empty below five words.

    Hashes of one word are joined to hashes of two, four and five neighbours,
    each step a projection of its own, so that none is computed twice.
    """
    join = lambda a, b: F.xxhash64(a, b)
    rest = lambda column, start: F.slice(column, start, F.size(column))
    return (
        df.withColumn("_one", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_two", F.zip_with("_one", rest("_one", 2), join))
        .withColumn("_four", F.zip_with("_two", rest("_two", 3), join))
        .withColumn(name, F.slice(F.zip_with("_four", rest("_one", WINDOW), join), 1,
                                  F.greatest(F.lit(0), F.size("_one") - WINDOW + 1)))
        .drop("_one", "_two", "_four")
    )


def window_hash(words: str, start: str) -> Column:
    """The hash that ``with_window_hashes`` gives the window from index ``start``."""
    one = [F.xxhash64(F.get(words, F.col(start) + k)) for k in range(WINDOW)]
    four = F.xxhash64(F.xxhash64(one[0], one[1]), F.xxhash64(one[2], one[3]))
    return F.xxhash64(four, one[4])
