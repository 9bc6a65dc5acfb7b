"""Aggregations.  Every one runs as a partial (map-side) aggregate followed by
a final aggregate, so a key holding a large share of the rows is combined
before the shuffle instead of landing whole on one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder

DEFAULT_ACCURACY = 10_000


def group_sum(df: DataFrame, key: str | Sequence[str], column: Column | str, alias: str) -> DataFrame:
    """Sum per key; NULLs are skipped and an all-NULL group sums to NULL."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(column).alias(alias))


def exact_mean(column: str) -> Column:
    """Mean of a decimal column: its exact sum as a double, divided by the count.
    Dividing decimals first would round the mean to a fixed number of places."""
    return F.sum(column).cast("double") / F.count(column)


def global_avg(df: DataFrame, column: str, alias: str = "media") -> DataFrame:
    """One-row mean over the whole frame; NULLs skipped."""
    return df.agg(exact_mean(column).alias(alias))


def distinct_values(df: DataFrame, column: str, alias: str = "valor") -> DataFrame:
    """Distinct non-NULL values of a column, as rows (no list on the driver)."""
    return df.select(F.col(column).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: dict[str, float],
    accuracy: int = DEFAULT_ACCURACY,
    count_alias: str = "n",
) -> DataFrame:
    """Exact count and approximate quantiles per group.

    Each quantile is a value that occurs in the group, whose rank is within
    ``n / accuracy`` of the exact rank.  The sketches merge across partitions,
    so memory per group is bounded whatever the group's size.
    """
    probs = list(quantiles.values())
    q = F.percentile_approx(column, probs, accuracy)
    agg = df.filter(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_alias), q.alias("_q")
    )
    return agg.select(
        *keys, count_alias, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def exact_medians(df: DataFrame, keys: Sequence[str], column: str, alias: str = "mediana", count_alias: str = "n", parts: int = 1024) -> DataFrame:
    """Number of values and exact median of a whole-number column per group; of an even
    number of values the mean of the middle two.  NULLs are skipped.

    Nothing is sorted.  Each round counts a group's values in ``parts`` equal ranges,
    which Spark combines map-side, and goes on with the range that holds the middle one.
    So a group of any size takes as many rounds as its range of values asks for: two
    for values up to a million."""
    folder = work_folder(df.sparkSession, "medians")
    names = [f"_g{i}" for i in range(len(keys))]
    values = df.select(*(F.col(k).alias(n) for k, n in zip(keys, names)), F.col(column).cast("long").alias("_v")).filter("_v is not null")
    groups = values.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    middle = F.explode(F.array(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))).alias("_left")
    # _left: how many values of the range come before the one looked for.
    sought = save(groups.select("*", middle).withColumn("_which", F.monotonically_increasing_id()), folder, "0")
    number = 0
    while (sought.agg(F.max(F.col("_high") - F.col("_low"))).first()[0] or 0) > 0:
        number += 1
        ranges = sought.withColumn("_width", F.expr(f"(_high - _low) div {parts} + 1")).withColumnsRenamed({n: f"{n}_" for n in names})
        same = reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names], F.col("_v").between(F.col("_low"), F.col("_high")))
        placed = values.join(ranges, same).groupBy("_which", F.expr("(_v - _low) div _width").alias("_part")).agg(F.count(F.lit(1)).alias("_here"))
        until = F.sum("_here").over(Window.partitionBy("_which").orderBy("_part"))
        counted = placed.withColumn("_until", until).join(sought.select("_which", "_left"), "_which")
        found = counted.filter("_left < _until and _left >= _until - _here").select("_which", "_part", (F.col("_until") - F.col("_here")).alias("_before"))
        width = F.expr(f"(_high - _low) div {parts} + 1")
        low = F.col("_low") + F.col("_part") * width
        narrowed = sought.join(found, "_which").select(*names, "_n", low.alias("_low"), F.least("_high", low + width - 1).alias("_high"), (F.col("_left") - F.col("_before")).alias("_left"), "_which")
        sought = save(narrowed, folder, str(number))
    out = sought.groupBy(*names).agg(F.first("_n").alias(count_alias), F.avg("_low").alias(alias))
    return out.withColumnsRenamed(dict(zip(names, keys)))


#: Registers of a distinct-count sketch, as a power of two: errors stay near 0.4 %, and small counts are exact.
SKETCH_SIZE = 16


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: its rows, nulls, blank texts (NULL for other
    types) and approximate number of different values.  One pass over the data;
    the sketches merge, so memory doesn't grow with it."""
    profiles = []
    for field in df.schema.fields:
        c, text = F.col(f"`{field.name}`"), field.dataType.typeName() == "string"
        # A sketch passes over empty text, hence the mark; 0.0 turns -0.0 into 0.0.
        value = c + F.lit(0.0) if field.dataType.typeName() in ("double", "float") else c
        different = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), SKETCH_SIZE))
        profiles.append(
            F.struct(
                F.lit(table).alias("tabela"),
                F.lit(field.name).alias("coluna"),
                F.count(F.lit(1)).alias("linhas"),
                F.count_if(c.isNull()).alias("nulos"),
                (F.count_if(F.trim(c) == "") if text else F.lit(None).cast("bigint")).alias("vazios"),
                F.coalesce(different, F.lit(0)).cast("bigint").alias("distintos"),
            )
        )
    return df.agg(F.array(*profiles).alias("_p")).select(F.inline("_p"))
