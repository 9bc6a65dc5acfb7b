"""Sequences of items that many owners have in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder


def frequent_sequences(events: DataFrame, owner: str, item: str, time: str, least: int) -> DataFrame:
    """Sequences of two or more items that at least ``least`` owners follow: ``itens`` and
    ``donos``, their number.

    An owner follows a sequence if they have its items in turn, each at a later ``time``
    than the one before; other events may lie between.  A sequence grows by one item a
    round.  For each owner only the earliest time at which it can be complete is kept,
    as whatever follows a later one follows this one too.  A sequence that too few
    follow is given up, since longer ones have no more followers.
    """
    folder = work_folder(events.sparkSession, "sequences")
    seen = events.select(F.col(owner).alias("dono"), F.col(item).alias("item"), F.col(time).alias("quando")).distinct()
    common = seen.groupBy("item").agg(F.count_distinct("dono").alias("_n")).filter(F.col("_n") >= least).select("item")
    seen = save(seen.join(common, "item"), folder, "events")
    ends = seen.groupBy(F.array("item").alias("itens"), "dono").agg(F.min("quando").alias("fim"))
    found, schema = [], "itens array<string>, donos long"
    while True:
        later = ends.join(seen, "dono").filter("quando > fim")
        longer = later.groupBy("itens", "item", "dono").agg(F.min("quando").alias("fim"))
        longer = save(longer.select(F.concat("itens", F.array("item")).alias("itens"), "dono", "fim"), folder, f"followers-{len(found)}")
        counts = longer.groupBy("itens").agg(F.count(F.lit(1)).alias("donos")).filter(F.col("donos") >= least)
        counts = save(counts, folder, f"sequences-{len(found)}")
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found, events.sparkSession.createDataFrame([], schema))
        found.append(counts)
        ends = longer.join(counts.select("itens"), "itens")
