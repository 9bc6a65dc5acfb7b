"""Near-duplicate documents by SimHash.

Each text becomes a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in few bits are found by joining a binary trie of the fingerprints with
itself: pairs of nodes are walked down together, differing bits add up, and a
pair is dropped once they exceed the budget.  The trie's top levels deal the
work to tasks: a subtrie meets only those subtries whose prefixes are within the
budget.  Linked fingerprints are then joined into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.operators.graph import edge_components
from lagoa.storage import save, work_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: The trie is cut at the level where a subtrie holds about this many fingerprints, and at CUT_LEVEL at least.
SUBTRIE_SIZE = 1 << 16
CUT_LEVEL = 6
#: Node pairs walked down at once; more are put aside until these are done.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in more than half of
    the hashes of its shingles.  Letters A to Z count as lower case.  A text of
    fewer words is one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        parts = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the text's fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, bits long")


def trie_links(own: np.ndarray, others: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (into ``own``, into ``others``) of fingerprints that differ in
    at most ``max_bits`` bits.  Both arrays are sorted and free of repeats, so a
    trie node is a range of an array and its children are the range's two parts."""

    def ones_before(sorted_bits: np.ndarray, level: int) -> np.ndarray:
        bit = (sorted_bits >> np.uint64(63 - level)) & np.uint64(1)
        return np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])

    waiting = [(0, np.array([[0, len(own), 0, len(others), 0]], np.int64))]
    counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    while waiting:
        level, pairs = waiting.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            waiting += [(level, pairs[: len(pairs) // 2]), (level, pairs[len(pairs) // 2 :])]
            continue
        a0, a1, b0, b1, bits = pairs.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if level == 64:
            single[:] = True
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(own[a] ^ others[b]) <= max_bits
            yield a[near], b[near]
            a0, a1, b0, b1, bits = pairs[~single].T
        if not len(a0):
            continue
        if level not in counts:
            counts[level] = ones_before(own, level), ones_before(others, level)
        of_a, of_b = counts[level]
        am, bm = a1 - (of_a[a1] - of_a[a0]), b1 - (of_b[b1] - of_b[b0])
        below = [(a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1), (am, a1, b0, bm, bits + 1)]
        below = np.concatenate([np.stack(x, axis=1) for x in below])
        waiting.append((level + 1, below[(below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= max_bits)]))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each place's group, named by its smallest place) after linking a[i] with b[i]."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, low = a[apart], b[apart], np.minimum(x, y)[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], low)
        while (label[label] != label).any():
            label = label[label]


def _subtrie_links(max_bits: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(bits := rows["bits"].to_numpy().view(np.uint64))
        bits, first, own = bits[order], rows["first"].to_numpy()[order], rows["own"].to_numpy()[order]
        mine = np.flatnonzero(own)
        label = np.arange(len(bits))
        for a, b in trie_links(bits[mine], bits, max_bits):
            label = _merge(label, mine[a], b)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": first[linked], "b": first[label[linked]]})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing bits.

    A null text counts as an empty one; documents without words share fingerprint
    0 and are linked like any others.  A document without a ``doc_id`` links
    nothing and has no group of its own.  Repeated rows get repeated results.
    """
    spark = docs.sparkSession
    marked = save(add_fingerprints(docs, shingle_words), folder := work_folder(spark, "simhash"), "fingerprints")
    distinct = save(marked.groupBy("bits").agg(F.min("doc_id").alias("first")).dropna(), folder, "distinct")
    level = min(24, max(CUT_LEVEL, math.ceil(math.log2(max(distinct.count(), 1) / SUBTRIE_SIZE))))
    flips = [sum(1 << i for i in at) for n in range(max_bits + 1) for at in combinations(range(level), n)]
    prefix = F.shiftrightunsigned("bits", 64 - level)
    meets = F.filter(F.transform(F.lit(flips), lambda x: x.bitwiseXOR(prefix).cast("int")), lambda x: x <= prefix)
    dealt = distinct.select("bits", "first", F.explode(meets).alias("subtrie"), prefix.alias("prefix"))
    links = (
        dealt.withColumn("own", F.col("subtrie") == F.col("prefix"))
        .groupBy("subtrie")
        .applyInPandas(lambda rows: _subtrie_links(max_bits)(rows), "a long, b long")
    )
    groups = edge_components(links, "a", "b")
    of_bits = distinct.join(groups, F.col("first") == F.col("node"), "left")
    of_bits = of_bits.select(F.col("bits").alias("_bits"), F.coalesce("component", "first").alias("component_id"))
    return marked.join(of_bits, F.col("bits") == F.col("_bits"), "left").drop("_bits")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as hex digits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
