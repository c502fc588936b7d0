"""Map tables with drifting column names onto canonical columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.sources.schema import ColumnSpec


def column_sources(present: Iterable[str], specs: Sequence[ColumnSpec]) -> dict[str, str | None]:
    """The source column of every canonical column, ``None`` for an absent optional one.

    Names match exactly and earlier aliases win.  One ``ValueError`` lists all
    required columns that the table lacks.
    """
    order = {name: None for name in present}
    sources = {spec.name: next((alias for alias in spec.candidates if alias in order), None) for spec in specs}
    lacking = [f"{spec.name} (read from {' or '.join(spec.candidates)})"
               for spec in specs if spec.required and sources[spec.name] is None]
    if lacking:
        raise ValueError(f"The table lacks {'; '.join(lacking)}. Its columns are: {', '.join(order) or 'none'}.")
    return sources


def conformed_columns(df: DataFrame, specs: Sequence[ColumnSpec]) -> list[Column]:
    """One ``Column`` per spec: its source cast to the declared type, or a typed null."""
    sources = column_sources(df.columns, specs)
    value = lambda source: F.lit(None) if source is None else F.col(f"`{source}`")
    return [value(sources[spec.name]).cast(spec.dtype).alias(spec.name) for spec in specs]


def conform_columns(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Select the canonical columns of ``specs`` from ``df`` in one projection."""
    return df.select(*conformed_columns(df, specs))
