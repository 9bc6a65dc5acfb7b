"""Pairs of similar sets, without comparing every set with every other."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import combinations
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder


def shared_words(size: int, other: int, least: Fraction) -> int:
    """How many words sets of these sizes have in common at least, if their Jaccard
    similarity reaches ``least``."""
    return ceil(least / (1 + least) * (size + other))


def set_keys(words: list[str], least: Fraction) -> set[tuple[int, int]]:
    """Keys of a set whose ``words`` stand rarest first, each with the size of the partners
    that it is for: two sets that are similar enough have a key in common for each other's
    size.

    For each size that a partner can have, it is known how many words the two must
    share.  So many words that only the most common ones are left out must then hold
    several shared ones, and each combination of these is a key.  Long sets use smaller
    combinations, as they have many of them."""
    keys = set()
    for other in range(ceil(least * len(words)), floor(len(words) / least) + 1):
        shared = shared_words(len(words), other, least)
        together = min(shared, 3 if max(len(words), other) <= 12 else 2 if max(len(words), other) <= 24 else 1)
        for chosen in combinations(words[: len(words) - shared + together], together):
            text = "\0".join(sorted(chosen))
            keys.add((int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True), other))
    return keys


def similar_sets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Pairs of rows of ``sets`` (``id``, unique, and ``words``, an array without repeats)
    whose Jaccard similarity is at least ``least``, compared exactly: ``a``, ``b`` (``a``
    is the smaller id), ``shared`` and ``either``, the numbers of words that both and
    either have.  Each pair is there once; sets without words have none.

    Rare words lead to candidates first, so a word that most sets hold does not bring
    them all together.  Sets meet only those of the size that a key is for: what many sets
    share with a smaller one does not bring them together either.
    """
    folder = work_folder(sets.sparkSession, "similar-sets")
    placed = sets.select("id", F.explode("words").alias("word"))
    counts = placed.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = placed.join(counts, "word").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "word")))["word"].alias("words"))

    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [[{"key": key, "other": other} for key, other in set_keys(words, least)] for words in batch.to_pylist()]
            yield pa.array(found, pa.list_(pa.struct({"key": pa.int64(), "other": pa.int32()})))

    key = F.explode(F.arrow_udf(keys, "array<struct<key: long, other: int>>")("words")).alias("_k")
    keyed = save(ordered.select("id", "words", F.size("words").alias("own"), key).select("id", "words", "own", "_k.*"), folder, "keys")
    larger = keyed.filter("own >= other").select(*(F.col(c).alias(f"_{c}") for c in keyed.columns))
    partners = (F.col("key") == F.col("_key")) & (F.col("own") == F.col("_other")) & (F.col("other") == F.col("_own"))
    met = keyed.filter("own <= other").join(larger, partners & ((F.col("own") < F.col("other")) | (F.col("id") < F.col("_id"))))
    shared = F.size(F.array_intersect("words", "_words"))
    # With either = own + _own - shared, this is shared / either >= least; shared words are counted once for each pair that meets.
    similar = shared * (least.numerator + least.denominator) >= (F.col("own") + F.col("_own")) * least.numerator
    pairs = met.filter(similar).select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b"), shared.alias("shared"), (F.col("own") + F.col("_own") - shared).alias("either"))
    return pairs.dropDuplicates(["a", "b"])
