"""Ordered calculations: previous value, percent change, top-k, runs of equal
values, highest value so far and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder


def percent_change(current: Column | str, previous: Column | str, scale: int | None = 2) -> Column:
    """(current - previous) / previous * 100, rounded half away from zero.

    NULL when either side is NULL or the previous value is 0, so a zero price
    never raises a division error under ANSI mode.
    """
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    change = F.when(prev != 0, (cur - prev) / prev * F.lit(100))
    return F.round(change, scale) if scale is not None else change


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_alias: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    Spark plans ``row_number() <= k`` as a partial group limit before the
    shuffle and a final one after it, so at most ``k`` rows per group and map
    task cross the network, however large a group is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_alias, F.row_number().over(w)).filter(F.col(rank_alias) <= k)


def change_runs(
    df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], start_col: str, end_col: str, current_col: str
) -> DataFrame:
    """Collapse each key's ordered rows into runs of equal ``values`` (NULL equal
    to NULL): one row per run with the order value where it starts, where the
    next run starts (NULL for the last run) and a flag for the last run."""
    w = Window.partitionBy(key).orderBy(*order)
    same = None
    for v in values:
        cond = F.col(v).eqNullSafe(F.lag(v, 1).over(w))
        same = cond if same is None else same & cond
    first_in_key = F.lag(F.lit(1), 1).over(w).isNull()
    starts = df.withColumn("_start", first_in_key | ~same).filter("_start")
    w2 = Window.partitionBy(key).orderBy(*order)
    nxt = F.lead(order[0], 1).over(w2)
    return (
        starts.withColumn(start_col, F.col(order[0]))
        .withColumn(end_col, nxt)
        .withColumn(current_col, nxt.isNull())
        .drop("_start")
    )


def previous_value_chunked(
    df: DataFrame, key: str, order: str, column: str, alias: str, chunk_col: str
) -> DataFrame:
    """:func:`previous_value` that stays balanced when one key holds a large
    share of the rows.

    ``chunk_col`` must be a coarse bucket that grows with ``order`` (such as a
    block of days of a timestamp).  The lag runs within (key, chunk), so no
    window partition is larger than one key's chunk.  The first row of each
    chunk takes the last value of the key's previous chunk from a small table
    with one row per (key, chunk), built by a grouped ``max_by`` (combined
    map-side) and a lag over those rows.  The rows keep their (key, chunk)
    partitioning throughout; only the small table moves.
    """
    w = Window.partitionBy(key, chunk_col).orderBy(order)
    rows = df.withColumn(alias, F.lag(column, 1).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = rows.groupBy(key, chunk_col).agg(F.max_by(column, order).alias("_last"))
    carry = last.select(key, chunk_col, F.lag("_last", 1).over(Window.partitionBy(key).orderBy(chunk_col)).alias("_carry"))
    carry = carry.withColumnsRenamed({key: "_ck", chunk_col: "_cc"})
    # Null-safe keys keep Catalyst from adding NOT NULL filters to this side
    # only, so both branches plan the same shuffle and Spark reuses it.
    cond = rows[key].eqNullSafe(carry["_ck"]) & rows[chunk_col].eqNullSafe(carry["_cc"])
    joined = rows.join(carry, cond, "left").drop("_ck", "_cc")
    return joined.withColumn(alias, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(alias))).drop(
        "_first", "_carry"
    )


def highest_so_far_chunked(df: DataFrame, key: str, order: str, column: str, alias: str, chunk_col: str) -> DataFrame:
    """The greatest ``column`` of the key's rows up to and including this one.

    It runs within (key, chunk) like :func:`previous_value_chunked`; what earlier
    chunks reached comes from a table with one row per (key, chunk)."""
    w = Window.partitionBy(key, chunk_col).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn(alias, F.max(column).over(w))
    earlier = Window.partitionBy(key).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(key, chunk_col).agg(F.max(column).alias("_top"))
    carry = tops.select(F.col(key).alias("_ck"), F.col(chunk_col).alias("_cc"), F.max("_top").over(earlier).alias("_carry"))
    cond = rows[key].eqNullSafe(carry["_ck"]) & rows[chunk_col].eqNullSafe(carry["_cc"])
    return rows.join(carry, cond, "left").withColumn(alias, F.greatest(alias, "_carry")).drop("_ck", "_cc", "_carry")


def count_below(df: DataFrame, column: str, alias: str) -> DataFrame:
    """How many rows have a smaller ``column`` than this one; NULL is the smallest.

    The rows are first counted per value.  The values are range-partitioned and
    saved once, added up within each range, and the ranges' totals (one row each)
    do the rest, so no task sees all values."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(column).withColumn("_part", F.spark_partition_id())
    saved = save(ranged, work_folder(df.sparkSession, "count-below"), "values")
    earlier = Window.partitionBy("_part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved.groupBy("_part").agg(F.sum("_n").alias("_n")).select("_part", F.sum("_n").over(before).alias("_offset"))
    below = saved.withColumn("_below", F.sum("_n").over(earlier)).join(offsets, "_part")
    below = below.select(
        F.col(column).alias("_value"), (F.coalesce("_below", F.lit(0)) + F.coalesce("_offset", F.lit(0))).alias(alias)
    )
    return df.join(below, df[column].eqNullSafe(below["_value"]), "left").drop("_value")


def overlapping_blocks(df: DataFrame, key: str, order: str, before: int, after: int, days: int = 32, rows: int = 2048) -> DataFrame:
    """``df`` in blocks of ``rows`` neighbouring rows of a key, for windows that look
    ``before`` rows back and ``after`` rows ahead.

    It adds ``posicao``, the row's number within its key from 0, ``bloco`` and ``copia``.
    A row near the edge of a block is there a second time, as a copy in the next block,
    so a window over (key, ``bloco``) in order of ``posicao`` sees every neighbour; drop
    the copies after it.  Rows are numbered in blocks of ``days`` of the timestamp
    ``order``, which is unique per key.  ``rows`` must exceed both distances."""
    spans = df.withColumn("_dias", F.floor(F.unix_micros(order) / F.lit(days * 86_400_000_000)))
    spans = spans.withColumn("_n", F.row_number().over(Window.partitionBy(key, "_dias").orderBy(order)))
    earlier = Window.partitionBy(key).orderBy("_dias").rowsBetween(Window.unboundedPreceding, -1)
    counts = spans.groupBy(key, "_dias").agg(F.count(F.lit(1)).alias("_linhas"))
    counts = counts.select(F.col(key).alias("_k"), F.col("_dias").alias("_d"), F.coalesce(F.sum("_linhas").over(earlier), F.lit(0)).alias("_antes"))
    numbered = spans.join(counts, spans[key].eqNullSafe(counts["_k"]) & spans["_dias"].eqNullSafe(counts["_d"]))
    numbered = numbered.select(*df.columns, (F.col("_antes") + F.col("_n") - 1).alias("posicao"))
    own = F.floor(F.col("posicao") / rows)
    others = (F.floor((F.col("posicao") - after) / rows), F.floor((F.col("posicao") + before) / rows))
    blocks = F.array_distinct(F.array(own, *(F.greatest(b, F.lit(0)) for b in others)))
    return numbered.select("*", F.explode(blocks).alias("bloco")).withColumn("copia", F.col("bloco") != own)
