"""Sorts and limits.  A limit only goes last, where Spark plans sort + limit as
a top-k; a limit in the middle of a plan would pull everything into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_ascending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort on several keys, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_descending(df: DataFrame, column: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Largest first, NULLs last; ties broken by the given keys for a stable order."""
    return df.orderBy(F.col(column).desc_nulls_last(), *[F.col(k).asc() for k in tie_breakers])


def limit_rows(df: DataFrame, n: int = 1000) -> DataFrame:
    """At most ``n`` rows, any rows (the capped scan of an exploratory query)."""
    return df.limit(n)


def first_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in a total order, planned as a top-k."""
    return df.orderBy(*keys).limit(n)


def sort_collated(df: DataFrame, column: str, collation: str = "pt", then: Sequence = ()) -> DataFrame:
    """Sort text in dictionary order for a language ('Abacate', 'Água', 'Azul'),
    not byte order; further keys follow."""
    return df.orderBy(F.collate(F.col(column), collation).asc_nulls_last(), *then)
