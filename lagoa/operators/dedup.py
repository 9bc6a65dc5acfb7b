"""De-duplication: one row per key, chosen deterministically.

The variants by key are grouped aggregates (``max_by`` / ``min`` over a struct), which
Spark combines map-side, so a key with many copies never sits whole on a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (later deliveries replace
    earlier ones).  Rows equal in key and order must be copies."""
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, one row: exact copies collapse, and if rows under a key differ
    the smallest one (column by column) is kept, so reruns agree."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    pick = F.min(F.struct(*rest)).alias("_row")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def drop_few_copies(df: DataFrame) -> DataFrame:
    """``df`` without copies of whole rows, for tables that have few of them.

    Rows are dealt out by their values first.  Looking for copies before that would hold
    all rows of each part of a file in memory, and hardly make them fewer."""
    return df.repartition(*df.columns).distinct()
