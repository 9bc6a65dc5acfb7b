"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its byte n-grams (hashed into a fixed
number of buckets), followed by a linear softmax layer.  Embeddings and layer are
trained together by stochastic gradient descent in numpy.  A temperature fitted
on rows kept out of training turns the scores into probabilities that can be
taken at their word, so a text is rejected when its best label is more likely
wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagoa.llm.flat import flat_bytes, slices

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
#: Labelled rows that training reads at most, chosen by a hash of their id.
FIT_ROWS = 4000
MIN_CONFIDENCE = 0.5
_SLICE = 1 << 17

#: Bytes as the n-grams see them: A to Z in lower case, other ASCII characters as spaces.
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Buckets of the 2-, 3- and 4-grams that start at each byte, as three rows.
    An n-gram that would leave its text has bucket ``BUCKETS``."""
    n = len(data)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    byte = np.concatenate([_FOLD[data], np.zeros(3, np.uint32)])
    gram = byte[:n] + (byte[1 : n + 1] << 8)
    out = np.empty((3, n), np.int64)
    for row in range(3):
        mixed = (gram + np.uint32(row * 0x51ED270B)) * np.uint32(0x9E3779B1)
        out[row] = np.where(left >= row + 2, mixed >> np.uint32(32 - 14), BUCKETS)
        if row < 2:
            gram = gram + (byte[row + 2 : n + row + 2] << (8 * row + 16))
    return out


@dataclass
class LanguageModel:
    """``scores``: each bucket's share in each label's score (embedding times
    layer), with a last row of zeros; ``bias``: the layer's; both divided by the
    temperature."""

    labels: list[str]
    scores: np.ndarray
    bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.zeros((len(offsets) - 1, len(self.labels)))
        count = np.zeros(len(offsets) - 1)
        full = np.flatnonzero(np.diff(offsets))
        for buckets in ngram_buckets(data, offsets) if len(full) else ():
            total[full] += np.add.reduceat(self.scores[buckets], offsets[full], axis=0, dtype=np.float64)
            count[full] += np.add.reduceat(buckets < BUCKETS, offsets[full], dtype=np.int64)
        return _softmax(total / np.maximum(count, 1)[:, None] + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets and their counts: at most BUCKETS numbers however long it is."""
    for batch in batches:
        lang, ids, counts = [], [], []
        for i in range(batch.num_rows):
            data, offsets = flat_bytes(batch.column("text").slice(i, 1))
            found = np.bincount(ngram_buckets(data, offsets).ravel(), minlength=BUCKETS + 1)[:BUCKETS]
            ids.append(np.flatnonzero(found).astype(np.int32))
            counts.append(found[ids[-1]].astype(np.float32))
        yield pa.record_batch([batch.column("lang"), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))], names=["lang", "ids", "counts"])


def fit_language_model(docs: DataFrame, fit_rows: int = FIT_ROWS, epochs: int = 12, seed: int = 7) -> LanguageModel | None:
    """Train on at most ``fit_rows`` rows of ``docs`` (``text``, ``lang``) that
    have both values.  Without any such row there is no model (None)."""
    known = docs.filter("lang is not null and text is not null").withColumn("_order", F.xxhash64(F.col("doc_id"), F.lit(seed)))
    bound = known.select("_order").orderBy("_order").limit(fit_rows).agg(F.max("_order")).first()[0]
    if bound is None:
        return None
    chosen = known.filter(F.col("_order") <= bound).limit(fit_rows).select("lang", F.col("text").cast("binary").alias("text"))
    rows = chosen.mapInArrow(_histograms, "lang string, ids array<int>, counts array<float>").toArrow()
    labels = sorted(set(rows["lang"].to_pylist()))
    y = np.array([labels.index(x) for x in rows["lang"].to_pylist()])
    ids, counts = ([x.values.to_numpy() for x in rows[c]] for c in ("ids", "counts"))
    random = np.random.default_rng(seed)
    order = random.permutation(len(y))
    kept_out, train = order[: len(y) // 5], order[len(y) // 5 :]

    def dense(at: np.ndarray) -> np.ndarray:
        x = np.zeros((len(at), BUCKETS), np.float32)
        for row, i in enumerate(at):
            x[row, ids[i]] = counts[i] / max(counts[i].sum(), 1)
        return x

    embed = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(labels)), np.float32)
    bias = np.zeros(len(labels), np.float32)
    for epoch in range(epochs):
        rate = np.float32(1 - epoch / epochs)
        for at in np.array_split(random.permutation(train), -(-len(train) // 64)):
            hidden = (x := dense(at)) @ embed
            slope = _softmax(hidden @ layer + bias)
            slope[np.arange(len(at)), y[at]] -= 1
            slope /= len(at)
            back = slope @ layer.T
            layer -= rate * 5 * (hidden.T @ slope)
            bias -= rate * 0.1 * slope.sum(axis=0)
            used = np.flatnonzero(x.any(axis=0))
            embed[used] -= rate * 100 * (x[:, used].T @ back)
    temperature = 1.0
    if len(kept_out):
        raw = np.concatenate([dense(at) @ embed @ layer + bias for at in np.array_split(kept_out, -(-len(kept_out) // 64))])
        loss = {t: -np.log(_softmax(raw / t)[np.arange(len(raw)), y[kept_out]] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        temperature = min(loss, key=loss.get)
    scores = np.concatenate([embed @ layer, np.zeros((1, len(labels)), np.float32)])
    return LanguageModel(labels, (scores / temperature).astype(np.float32), bias / temperature)


def identify_language(docs: DataFrame, model: LanguageModel | None, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``lang_rejected``.

    A null text, or one without a letter, has ``lang_pred`` 'und', score 0 and is
    rejected, as is every text when there is no model.  Columns of these names in
    ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_rejected")
    if model is None:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("lang_rejected"))
    asked = docs.withColumn("_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.labels, dtype=object)
        for whole in batches:
            for batch in slices(whole, "text", _SLICE):
                known = batch.column("_letter").to_numpy(zero_copy_only=False)
                chance = model.probabilities(*flat_bytes(batch.column("text")))
                best = chance.argmax(axis=1)
                score = np.where(known, chance[np.arange(len(best)), best], 0.0)
                found = [pa.array(np.where(known, names[best], UNKNOWN), pa.string()), pa.array(score), pa.array(score < min_confidence)]
                kept = [batch.column(i) for i in range(batch.num_columns - 1)]
                yield pa.record_batch(kept + found, names=[f"c{i}" for i in range(len(kept) + 3)])

    schema = StructType(docs.schema.fields[:]).add("lang_pred", "string").add("score", "double").add("lang_rejected", "boolean")
    return asked.mapInArrow(run, schema)


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents, chosen
    by a checksum of their id, is never trained on and measures accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.filter("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
