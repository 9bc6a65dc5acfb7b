"""Joins.  Strategy is left to Catalyst and adaptive execution: a side whose
measured size is under the broadcast threshold is broadcast at run time,
otherwise both sides shuffle on the key and skewed partitions are split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str, columns: Sequence | None = None) -> DataFrame:
    """Inner equi-join; NULL keys match nothing; duplicates are kept."""
    lf, rt = left.alias("l"), right.alias("r")
    joined = lf.join(rt, F.col(f"l.{left_key}") == F.col(f"r.{right_key}"), "inner")
    return joined.select(*columns) if columns else joined


def join_inner_sql(spark: SparkSession, left: DataFrame, right: DataFrame, query: str) -> DataFrame:
    """The same join written as SQL text over ``{l}`` and ``{r}``."""
    return spark.sql(query, l=left, r=right)


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join keeping every column of both sides; names present on both sides get
    the suffixes.  ``null_safe`` makes NULL keys match each other."""
    clash = set(left.columns) & set(right.columns)
    lren = {c: c + suffixes[0] for c in clash}
    rren = {c: c + suffixes[1] for c in clash}
    lf = left.withColumnsRenamed(lren) if lren else left
    rt = right.withColumnsRenamed(rren) if rren else right
    lk, rk = lren.get(left_key, left_key), rren.get(right_key, right_key)
    cond = lf[lk].eqNullSafe(rt[rk]) if null_safe else lf[lk] == rt[rk]
    return lf.join(rt, cond, how).select(*[lf[c] for c in lf.columns], *[rt[c] for c in rt.columns])


def join_left_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on one shared key column, which comes first; NULL when unmatched."""
    return left.join(right, on=key, how="left")


def join_semi(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Keep left rows whose key occurs on the right.  Duplicate keys on the
    right never multiply left rows, and nothing is collected to the driver."""
    return left.join(right, left[left_key] == right[right_key], "left_semi")


def join_anti(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows with no match on the right (a NULL key never matches)."""
    return left.join(right, left[left_key] == right[right_key], "left_anti")


def row_positions(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Number rows 0, 1, ... in a total order, without a one-partition window.

    The rows are range-partitioned, sorted and saved once, each with its
    partition and its place there.  Partition sizes (one row per partition) and
    the rows are then read from that one copy, so both see the same partitions.
    """
    place = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"))
    )
    saved = save(ranged, work_folder(df.sparkSession, "positions"), "rows")
    sizes = saved.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = saved.join(offsets, "_part").withColumn(name, F.col("_local") + F.col("_offset"))
    return numbered.drop("_part", "_local", "_offset")


def align_by_position(
    left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str]
) -> DataFrame:
    """Pair the n-th row of each side (by a unique order on each side), padding
    the shorter side with NULLs, as positional column assembly does."""
    lp = row_positions(left, left_order)
    rp = row_positions(right, right_order)
    return lp.join(rp, "pos", "full").orderBy("pos")


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str, values: Sequence[str], days: int = 32) -> DataFrame:
    """``rows`` with ``since`` and ``values`` of the key's version that held at ``time``:
    the one with the greatest ``since`` up to and including it.  All are NULL where no
    version had begun.  A NULL value of that version stays NULL.

    Both sides are put in one order by time, and each row takes the last version before
    it; no range of versions is joined.  This runs in blocks of ``days`` per key, so a
    key with very many rows spreads over tasks.  What a key brings into a block comes
    from a table with one row per key and block.  A key has one version per ``since``.
    """
    version = F.struct(*(F.col(c) for c in (since, *values)))
    begun = versions.select(F.col(key), F.col(since).alias(time), version.alias("_versao"))
    both = rows.unionByName(begun, allowMissingColumns=True)
    both = both.withColumn("_bloco", F.floor(F.unix_micros(time) / F.lit(days * 86_400_000_000)))
    so_far = Window.partitionBy(key, "_bloco").orderBy(time, F.col("_versao").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_atual", F.last("_versao", ignorenulls=True).over(so_far))
    newest = both.groupBy(key, "_bloco").agg(F.max_by("_versao", F.when(F.col("_versao").isNotNull(), F.col(time))).alias("_ultima"))
    earlier = Window.partitionBy(key).orderBy("_bloco").rowsBetween(Window.unboundedPreceding, -1)
    brought = newest.select(F.col(key).alias("_k"), F.col("_bloco").alias("_b"), F.last("_ultima", ignorenulls=True).over(earlier).alias("_trazida"))
    found = both.filter("_versao is null").join(brought, both[key].eqNullSafe(brought["_k"]) & both["_bloco"].eqNullSafe(brought["_b"]), "left")
    held = F.coalesce("_atual", "_trazida")
    return found.select(*rows.columns, *(held[c].alias(c) for c in (since, *values)))
