"""Exact nearest vectors by inner product, with a pivot table.

The pivots span a space.  What two vectors have in common within it is an inner product
of few numbers; outside of it they share no more than the product of what is left of
their lengths.  The sum bounds their inner product from above.  Candidates are evaluated
in the order of that bound, until the next one cannot reach the best scores found: the
rest is left out without being looked at, and the result is exact.

Queries and vectors meet in blocks.  The scores that a query reaches on a bounded
sample are known before, so most blocks leave out nearly everything at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
PIVOTS = 64
SAMPLE_ROWS = 2048
QUERY_BLOCK = 16384
VECTOR_BLOCK = 8192
_STEP = 256
#: Queries whose bounds for a block are in memory at once.
_QUERIES = 512

_PACKED = "block int, width int, ids binary, vectors binary"


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each is the farthest from those before it."""
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(far.argmax()))
    return sample[chosen]


def pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A row for each vector: its coordinates in the space of the pivots, and the length of
    what lies outside.  The inner product of two rows is no less than that of the vectors."""
    x = vectors.astype(float)
    inside = x @ np.linalg.qr(pivots.T)[0]
    square = (x**2).sum(axis=1)
    # The last summand covers what rounding can take from the rest.
    outside = np.sqrt(np.maximum(square - (inside**2).sum(axis=1), 0) + 1e-12 * square)
    return np.column_stack([inside, outside])


def known_scores(queries: np.ndarray, query_ids: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, top: int) -> np.ndarray:
    """Per query a score that ``top`` vectors of the sample reach."""
    if len(sample) <= top:
        return np.full(len(queries), -np.inf)
    scores = np.where(query_ids[:, None] == sample_ids, -np.inf, queries.astype(float) @ sample.T.astype(float))
    known = np.partition(scores, -top, axis=1)[:, -top]
    return known - 1e-9 * np.abs(known)


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, known: np.ndarray, top: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its number, and ids and scores of its ``top`` best vectors (equal
    scores: smaller ids).  ``known[i]`` is a score that query i is sure to reach
    ``top`` times somewhere; vectors below it may be missing."""
    of_query, of_vector = pivot_table(queries, pivots), pivot_table(vectors, pivots)
    lengths = np.linalg.norm(of_query, axis=1) * np.linalg.norm(of_vector, axis=1).max(initial=0)
    # The margin covers what rounding can take from a bound.
    bounds = of_query @ of_vector.T + (1e-9 * lengths + 1)[:, None]
    for i, (query, bound) in enumerate(zip(queries.astype(np.int64), bounds)):
        left = np.flatnonzero(bound >= known[i])
        left = left[ids[left] != query_ids[i]]
        left = left[np.argsort(-bound[left], kind="stable")]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(left), _STEP):
            if len(scores) == top and bound[left[at]] < scores[-1]:
                break
            step = left[at : at + _STEP]
            found, scores = np.append(found, ids[step]), np.append(scores, vectors[step].astype(np.int64) @ query)
            order = np.lexsort((found, -scores))[:top]
            found, scores = found[order], scores[order]
        yield i, found, scores


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """Vectors of equal length by the block, as one row each, in the shortest integers
    that hold them."""

    def run(table: pa.Table) -> pa.Table:
        values = table["v"].combine_chunks().flatten().to_numpy()
        values = values.astype(np.result_type(np.int16, *map(np.min_scalar_type, (values.min(), values.max()))))
        row = [table["block"][0].as_py(), table["width"][0].as_py(), table["id"].to_numpy().tobytes(), values.tobytes()]
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array([x], t) for x, t in zip(row, kinds)], names=["block", "width", "ids", "vectors"])

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    return rows.select("id", "v", block, F.size("v").alias("width")).groupBy("block", "width").applyInArrow(run, _PACKED)


def _unpacked(packed: bytes, count: int, width: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // (count * width)}").reshape(count, width)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, top: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product,
    for each query's ``top`` best vectors; fewer if there are fewer.

    Both inputs have ``id`` and ``v``, an array of longs without nulls.  A vector
    with the query's own id is no candidate, and vectors of another length aren't
    either.  Equal scores go by smaller id.  Rows without an id, and null or empty
    vectors, take no part.
    """
    queries, vectors = (table.filter("id is not null and size(v) > 0") for table in (queries, vectors))
    query_count, vector_count = queries.count(), vectors.count()
    query_blocks, vector_blocks = query_count // QUERY_BLOCK + 1, vector_count // VECTOR_BLOCK + 1
    # The sample has the smallest hashes.  Each task would offer as many rows as it takes, so
    # only hashes that are small enough to be in it, with a wide margin, are looked at.
    place = F.xxhash64("id")
    largest = min(-(1 << 63) + (1 << 64) * 2 * SAMPLE_ROWS // max(vector_count, 1), (1 << 63) - 1)
    sample = vectors.filter(place <= F.lit(largest).cast("long")).orderBy(place).limit(SAMPLE_ROWS).collect()
    by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for width in {len(r.v) for r in sample}:
        ids, values = zip(*((r.id, r.v) for r in sample if len(r.v) == width))
        by_width[width] = np.array(ids), np.array(values, np.int64).reshape(-1, width)
    chosen = {w: choose_pivots(v.astype(float), pivots) for w, (_, v) in by_width.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                asked, values = _unpacked(row["queries"], len(query_ids), width), _unpacked(row["vectors"], len(ids), width)
                sample_ids, sampled = by_width.get(width, (np.zeros(0, np.int64), np.zeros((0, width), np.int64)))
                for at in range(0, len(asked), _QUERIES):
                    some, own = asked[at : at + _QUERIES], query_ids[at : at + _QUERIES]
                    known = known_scores(some, own, sampled, sample_ids, top)
                    found = list(best_matches(some, own, values, ids, chosen.get(width, np.zeros((0, width))), known, top))
                    number = np.concatenate([np.full(len(f), own[i]) for i, f, _ in found])
                    columns = [number, *(np.concatenate([x[k] for x in found]) for k in (1, 2))]
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["query_id", "vec_id", "score"])

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = _packed(queries, query_blocks).select(
        F.col("block").alias("query_block"), "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), numbers(vector_blocks).alias("block")
    )
    offered = _packed(vectors, vector_blocks).select("*", numbers(query_blocks).alias("query_block"))
    # A block is much larger than Spark expects of a row, and each is there many times: a
    # broadcast would bring them all to the driver.
    found = asked.hint("merge").join(offered, ["query_block", "block", "width"]).mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= top)


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in
    whole numbers of 1/256.  Embeddings with a missing or non-finite component
    take no part."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.filter(usable).select(F.col("vec_id").alias("id"), whole.alias("v"))
    return nearest_vectors(vectors.filter("id % 50 = 0"), vectors)
