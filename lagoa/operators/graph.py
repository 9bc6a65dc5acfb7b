"""Connected components at scale.

Edges are contracted by alternating star steps: the large-star step links every
neighbour above a node to the smallest node it knows, the small-star step does
the same for the neighbours below.  Each step is a grouped ``min`` (combined
map-side) and a join (whose skewed partitions adaptive execution splits), so a
hub with very many neighbours never has to fit in one task, and long chains
shrink by a constant factor per round instead of one hop.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoa.storage import discard, save, work_folder


def _linked_to_smallest(arcs: DataFrame) -> DataFrame:
    """``arcs`` (at, other) with ``m``, the smallest node among ``at`` and its others."""
    smallest = arcs.groupBy("at").agg(F.min("other").alias("m")).select(F.col("at").alias("hub"), F.least("at", "m").alias("m"))
    return arcs.join(smallest, F.col("at") == F.col("hub"))


def _star_round(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("at"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("at"), F.col("hi").alias("other"))
    )
    large = _linked_to_smallest(both).filter("other > at").select(F.col("other").alias("at"), F.col("m").alias("other")).distinct()
    small = _linked_to_smallest(large)
    return (
        small.select(F.explode(F.array("at", "other")).alias("hi"), F.col("m").alias("lo")).filter("hi > lo").distinct()
    )


def edge_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``node``, ``component`` for every node on an edge: the component's id is
    its smallest node.  Edges may repeat and point either way; an edge with a
    NULL end, or from a node to itself, links nothing.

    The loop ends when a round leaves the edges as they were, which is when each
    node points straight at its component's smallest node.
    """
    spark = edges.sparkSession
    folder = work_folder(spark, "components")
    state = save(
        edges.filter(F.col(source) != F.col(target))
        .select(F.greatest(source, target).alias("hi"), F.least(source, target).alias("lo"))
        .distinct(),
        folder,
        "0",
    )
    before, number = None, 0
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return state.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                state.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before, number = mark, number + 1
        state = save(_star_round(state), folder, str(number))
        discard(spark, folder, str(number - 1))


def connected_components(
    df: DataFrame,
    id_col: str,
    keys: Sequence[Sequence[str]],
    component_col: str = "cluster_id",
    size_col: str = "tamanho",
) -> DataFrame:
    """One row per input row: its id, the smallest id of its component and the
    component's row count.  Rows are linked when they agree on any one of
    ``keys`` (each a list of columns, NULL equal to NULL); a key whose columns
    are all NULL links nothing.

    Every key value is replaced by the smallest id that has it, so only pairs of
    ids, one per row and key, enter the rounds.
    """
    links = []
    for key in keys:
        rows = df.filter(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in key])).select(id_col, *key)
        first = rows.groupBy(*key).agg(F.min(id_col).alias("_first")).select(*[F.col(c).alias(f"_k_{c}") for c in key], "_first")
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(first[f"_k_{c}"]) for c in key])
        links.append(rows.join(first, same).select(F.col(id_col).alias("_id"), "_first"))
    found = edge_components(reduce(DataFrame.unionByName, links), "_id", "_first")
    labelled = df.select(id_col).join(found, F.col(id_col) == F.col("node"), "left")
    labelled = labelled.select(id_col, F.coalesce("component", id_col).alias(component_col))
    sizes = labelled.groupBy(component_col).agg(F.count(F.lit(1)).alias(size_col))
    return labelled.join(sizes, component_col).select(id_col, component_col, size_col)
