"""Row filters.  All are plain predicates Catalyst can push into the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows equal to a literal, compared code point for code point."""
    return df.filter(F.col(column) == F.lit(value))


def filter_suffix(df: DataFrame, column: str, suffix: str) -> DataFrame:
    """Rows whose text ends with ``suffix`` exactly ('ABCD3B' does not end in '3')."""
    return df.filter(F.col(column).endswith(suffix))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull())


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is one of a short list of literals (a watchlist)."""
    values = list(values)
    if not values:
        return df.limit(0)
    return df.filter(F.col(column).isin(values))


def filter_above_average(df: DataFrame, column: str) -> DataFrame:
    """Rows strictly above the exact mean of ``column`` over the whole frame.

    The mean comes from one uncorrelated scalar subquery (sum and count, run
    once as a partial and final aggregate).  The comparison is
    ``value * count > sum``, which is exact for decimals: no rounded mean can
    make a value equal to the mean look larger or smaller.
    """
    stats = df.agg(F.sum(column).alias("s"), F.count(column).alias("n"))
    total = stats.select("s").scalar()
    count = stats.select("n").scalar()
    return df.filter((count > 0) & (F.col(column) * count > total))
