"""Removal of long passages that occur more than once in a corpus.

Every string of ``min_bytes`` bytes that also starts anywhere else is found by
prefix-free parsing.  A rolling hash picks triggers: each such string holds the
same trigger wherever it occurs, so texts fall into phrases, the strings that
share a trigger, and two equal strings always lie in phrases with the same
trigger.  Phrases overlap by ``min_bytes - 1`` bytes, so each string belongs to
one phrase only.

* The parse (every phrase, as hashes) shows which phrases occur again as a whole.
  This settles copies of any number without looking at their text.
* The dictionary (one copy of each phrase) is needed only where different phrases
  share a trigger.  Its strings are dealt out by their own hashes and settled in
  the same way, so however many phrases share a trigger, no task has them all.

Phrases and strings travel as arrays, one row per batch and target partition, and
copies within a batch are settled in the batch, so a passage that very many documents
share does not pile up in one task.  Equal hashes of 64 bits count as equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.flat import flat_bytes, slices
from lagoa.storage import save, work_folder

MIN_BYTES = 200
#: Text whose phrases one task settles.
TASK_BYTES = 64 << 20
#: What a string of the dictionary counts for in that, and the text whose strings are dealt out at once.
_STRING_BYTES = 20
_DEALT = 1 << 20
_SLICE = 1 << 17
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

_PHRASES = "part int, trigger array<long>, phrase array<long>, doc array<long>, start array<int>, strings array<int>, again array<boolean>"
_FOUND = "doc_id long, start array<int>, strings array<int>, asked boolean"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _A
    h ^= h >> np.uint64(29)
    h += b
    h *= _B
    h ^= h >> np.uint64(32)
    return h


def window_hashes(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the grams that triggers are picked from, and of the strings of
    ``min_bytes`` bytes, by the place where they start in ``data``."""
    count = len(data) - min_bytes + 1
    gram = gram_bytes(min_bytes)
    half = 1 << (min_bytes.bit_length() - 1)
    width, hashes = 1, data.astype(np.uint64) + np.uint64(1)
    while width < half:
        hashes = _mix(hashes[:-width], hashes[width:])
        width *= 2
        if width == gram:
            grams = hashes
    return grams, _mix(hashes[:count], hashes[min_bytes - half : min_bytes - half + count])


def gram_bytes(min_bytes: int) -> int:
    return 1 << ((min_bytes // 3).bit_length() - 1)


def parse(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> dict[str, np.ndarray]:
    """Phrases of the texts in ``data``: ``trigger`` and ``phrase`` (hashes of
    the trigger and of the whole phrase), ``row`` (the text's number), ``start``
    (in the text) and ``strings`` (how many strings of ``min_bytes`` start in it)."""
    if len(data) < min_bytes:
        return {k: np.zeros(0, np.int64) for k in ("trigger", "phrase", "row", "start", "strings")}
    grams, whole = window_hashes(data, min_bytes)
    # The trigger of a string is its gram with the smallest hash, the first of equal ones.
    smallest = (_mix(grams, grams) & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    width, window = 1, min_bytes - gram_bytes(min_bytes) + 1
    while 2 * width <= window:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < window:
        smallest = np.minimum(smallest[: width - window], smallest[window - width :])
    at = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    per_text = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    rows = np.repeat(np.arange(len(per_text)), per_text)
    if not len(rows):
        return {k: rows for k in ("trigger", "phrase", "row", "start", "strings")}
    starts = np.arange(len(rows)) - (np.cumsum(per_text) - per_text)[rows]
    place = offsets[rows] + starts
    at = at[place]
    first = np.ones(len(rows), bool)
    first[1:] = (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(first)
    last = np.append(first[1:], len(rows)) - 1
    strings = last - first + 1
    phrase = _mix(whole[place[first]], whole[place[last]]) + strings.astype(np.uint64) * _A
    return {
        "trigger": grams[at[first]].view(np.int64),
        "phrase": phrase.view(np.int64),
        "row": rows[first],
        "start": starts[first],
        "strings": strings,
    }


def _kinds(trigger: np.ndarray, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal phrases together, where each kind begins in it,
    and how many it has."""
    order = np.lexsort((phrase, trigger))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(trigger[order]) != 0) | (np.diff(phrase[order]) != 0)
    first = np.flatnonzero(new)
    return order, first, np.diff(np.append(first, len(order)))


def _lists(ends: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, kind))


def _per_document(doc: np.ndarray, start: np.ndarray, strings: np.ndarray, asked: bool) -> pa.Table:
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    ends = np.append(np.flatnonzero(np.diff(doc)) + 1, len(doc))[: len(doc) and None]
    return pa.table(
        [pa.array(doc[ends - 1], pa.int64()), _lists(ends, start[order], pa.int32()), _lists(ends, strings[order], pa.int32()), pa.array([asked] * len(ends), pa.bool_())],
        names=["doc_id", "start", "strings", "asked"],
    )


def _deal(parts: int, trigger: np.ndarray, doc: np.ndarray, start: np.ndarray, phrase: np.ndarray | None = None, strings: np.ndarray | None = None) -> pa.RecordBatch:
    """Phrases by the partition that settles their trigger.  Of phrases that are equal
    here one goes there, with the word that it occurs again.  That is all there is to know
    about the others, so any partition can take them.  Single strings are known by their
    ``trigger`` alone; ``phrase`` and ``strings`` stay empty."""
    order, first, size = _kinds(trigger, trigger if phrase is None else phrase)
    again = np.repeat(size > 1, size)
    part = trigger[order] % parts
    copy = np.ones(len(order), bool)
    copy[first] = False
    part[copy] = np.arange(copy.sum()) % parts
    by_part = np.argsort(part, kind="stable")
    rows, part = order[by_part], part[by_part]
    ends = np.append(np.flatnonzero(np.diff(part)) + 1, len(part))[: len(part) and None]
    kinds = (trigger, pa.int64()), (phrase, pa.int64()), (doc, pa.int64()), (start, pa.int32()), (strings, pa.int32())
    columns = [_lists(ends * 0, [], t) if x is None else _lists(ends, x[rows], t) for x, t in kinds]
    return pa.record_batch(
        [pa.array(part[ends - 1], pa.int32()), *columns, _lists(ends, again[by_part], pa.bool_())],
        names=["part", "trigger", "phrase", "doc", "start", "strings", "again"],
    )


def _phrases(parts: int, min_bytes: int):
    """The parse of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, base = [], 0
            ids = batch.column("doc_id").to_numpy()
            for piece in slices(batch, "text", _SLICE):
                found.append(parse(*flat_bytes(piece.column("text")), min_bytes))
                found[-1]["row"] = ids[base + found[-1]["row"]]
                base += piece.num_rows
            if found:
                yield _deal(parts, *(np.concatenate([x[k] for x in found]) for k in ("trigger", "row", "start", "phrase", "strings")))

    return run


def _strings(parts: int, min_bytes: int):
    """Every string of the phrases asked for, as a phrase of its own."""

    def hashed(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(text for _, _, text in pieces), np.uint8)
        size = np.array([len(text) for _, _, text in pieces])
        count = size - min_bytes + 1
        row = np.repeat(np.arange(len(pieces)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        string = window_hashes(data, min_bytes)[1][(np.cumsum(size) - size)[row] + inner].view(np.int64)
        doc, start = (np.array([piece[k] for piece in pieces], np.int64)[row] for k in (0, 1))
        return _deal(parts, string, doc, start + inner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for doc, text, starts, strings in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("start"), batch.column("strings")):
                text = memoryview(text.as_buffer())
                for start, count in zip(starts.values.to_pylist(), strings.values.to_pylist()):
                    pieces.append((doc, start, bytes(text[start : start + count - 1 + min_bytes])))
                    held += len(pieces[-1][2])
                    if held >= _DEALT:
                        yield hashed(pieces)
                        pieces, held = [], 0
        if pieces:
            yield hashed(pieces)

    return run


def _settle(table: pa.Table) -> pa.Table:
    """Phrases that occur again, and those to be ``asked`` for their strings: one of each
    phrase that shares its trigger with a different one where that can matter."""
    trigger, phrase, doc, start, strings, again = (
        table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("trigger", "phrase", "doc", "start", "strings", "again")
    )
    if not len(phrase):
        phrase, strings = trigger, np.ones(len(trigger), np.int64)
    order, first, size = _kinds(trigger, phrase)
    repeated = (size > 1) | np.logical_or.reduceat(again[order], first) if len(order) else np.zeros(0, bool)
    whole = order[np.repeat(repeated, size)]
    one = order[first]
    group = np.cumsum(np.append(True, np.diff(trigger[one]) != 0)[: len(one)]) - 1
    mixed = (np.bincount(group) > 1) & (np.bincount(group, ~repeated) > 0)
    asked = one[mixed[group]]
    return pa.concat_tables([_per_document(doc[x], start[x], strings[x], x is asked) for x in (whole, asked)])


def _merged(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of bytes that the strings cover, as sorted (start, end) without overlap."""
        for batch in batches:
            spans = []
            for start, strings in zip(batch.column("start"), batch.column("strings")):
                begin, n = start.values.to_numpy(), strings.values.to_numpy()
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate((begin + n - 1 + min_bytes)[order])
                new = np.append(True, begin[1:] > end[:-1])
                ends = end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(begin[new], ends)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return run


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``doc_id`` (each row's own, from 0) and ``spans`` (sorted ranges of UTF-8 bytes,
    end exclusive) of each document that holds a string of ``min_bytes`` bytes which also
    starts anywhere else, in another document or the same one.

    Null and shorter texts have none.  ``task_bytes`` is the text whose phrases one task
    settles; it changes how the work is dealt out, not the result.
    """
    if min_bytes < 24:
        raise ValueError("min_bytes must be 24 at least")
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def settle(dealt: DataFrame, parts: int, name: str) -> DataFrame:
        return save(dealt.repartitionById(parts, F.col("part")).groupBy("part").applyInArrow(_settle, _FOUND), folder, name)

    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // task_bytes) + 15
    phrases = settle(texts.mapInArrow(_phrases(parts, min_bytes), _PHRASES), parts, "phrases")
    gathered = [F.flatten(F.collect_list(c)).alias(c) for c in ("start", "strings")]
    asked = phrases.filter("asked")
    count = asked.agg(F.sum(F.aggregate("strings", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    parts = -(-count * _STRING_BYTES // task_bytes) + 15
    dictionary = texts.join(asked.groupBy("doc_id").agg(*gathered), "doc_id")
    strings = settle(dictionary.mapInArrow(_strings(parts, min_bytes), _PHRASES), parts, "strings")
    found = phrases.filter("not asked").unionByName(strings)
    ranges = found.groupBy("doc_id").agg(*gathered)
    return save(ranges.mapInArrow(_merged(min_bytes), "doc_id long, spans array<struct<start:int,end:int>>"), folder, "spans")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``docs`` with ``spans`` (see :func:`repeated_spans`; empty if there are
    none) and ``kept``, the text's UTF-8 bytes outside them.  The cut is made on
    bytes, so it can fall inside a character; a null text has empty ``kept``.
    Rows may lack a ``doc_id`` or share one: each counts as a document.  Columns
    ``spans`` and ``kept`` in ``docs`` are replaced."""
    # Saved once, so that each row keeps the number it is known by.
    numbered = docs.drop("spans", "kept").withColumn("_row", F.monotonically_increasing_id())
    docs = save(numbered, work_folder(docs.sparkSession, "repeats"), "documents")
    spans = repeated_spans(docs.select(F.col("_row").alias("doc_id"), "text"), min_bytes, task_bytes)
    spans = spans.withColumnRenamed("doc_id", "_of")
    joined = docs.join(spans, F.col("_row") == F.col("_of"), "left").drop("_row", "_of")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    cut = F.aggregate(
        "spans",
        F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at")),
        lambda a, x: F.struct(
            F.concat(a["kept"], F.substring(text, a["at"] + 1, x["start"] - a["at"])).alias("kept"), x["end"].alias("at")
        ),
        lambda a: F.concat(a["kept"], F.substring(text, a["at"] + 1, F.octet_length(text))),
    )
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return joined.withColumns({"kept": F.when(F.col("spans").isNull(), text).otherwise(cut), "spans": F.coalesce("spans", empty)})


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without its repeated passages."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
