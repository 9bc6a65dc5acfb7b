"""Documents that contain benchmark items, also with their passages reordered.

Greedy string tiling: runs of ``tile_words`` equal words (found by their rolling
hash) are seeds; the longest match that seeds form is marked as a tile, tiles
never overlap, and so on until no match of ``tile_words`` is left.  A document
contains an item if tiles cover enough of the item's words.

The benchmark is a query set of its own: it is read in blocks of bounded size,
and every document is compared with each block where it lies, so documents are
not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.flat import flat_bytes, slices

TILE_WORDS = 5
MIN_COVERAGE = 0.8
#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 16 << 20
#: Equal seeds of a text and an item that are looked at together.
PAIRS = 1 << 20
_SLICE = 1 << 18
_FILTER_BITS = 22
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: Word characters are ASCII letters (folded to lower case), digits and everything beyond ASCII.
_WORD = np.array([b | 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 0 for b in range(256)], np.uint8)

MATCHES = "array<struct<item_id:long,covered_words:int,item_words:int,tiles:int>>"


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, b))) for b in (_BASE, inverse))


def seeds(data: np.ndarray, offsets: np.ndarray, tile_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and word position of every run of ``tile_words`` words,
    and the number of words of each text."""
    word = np.concatenate([_WORD[data], np.zeros(1, np.uint8)])
    inside = word > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    breaks = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[breaks] = inside[breaks]
    start = np.flatnonzero(begins)
    row = np.searchsorted(offsets, start, "right") - 1
    count = np.bincount(row, minlength=len(offsets) - 1)
    # A word ends before the next byte that is no part of one, or where its text ends.
    stops = np.flatnonzero(~inside)
    end = np.minimum(stops[np.searchsorted(stops, start)], offsets[row + 1])
    power, inverse = _powers(1 << int(len(word)).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word.astype(np.uint64) * power[: len(word)])])
    words = (total[end] - total[start]) * inverse[start]
    words ^= words >> np.uint64(31)
    words *= _MIX
    n = max(len(words) - tile_words + 1, 0)
    run = np.zeros(n, np.uint64)
    for i in range(tile_words):
        run = (run ^ (run >> np.uint64(29))) * _BASE + words[i : i + n]
    whole = row[:n] == row[tile_words - 1 : tile_words - 1 + n]
    place = np.arange(len(words)) - (np.cumsum(count) - count)[row]
    return run[whole], row[:n][whole], place[:n][whole], count


def _longest_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int] | None:
    """The longest run of seeds that follow each other on both sides, as (minus its
    seeds, its place in the item, its place in the text); of equal ones the first."""
    if not len(item):
        return None
    order = np.lexsort((item, text - item))
    item, text = item[order], text[order]
    first = np.flatnonzero(np.append(True, (np.diff(item) != 1) | (np.diff(text) != 1)))
    length = np.diff(np.append(first, len(item)))
    best = np.lexsort((text[first], item[first], -length))[0]
    return -int(length[best]), int(item[first[best]]), int(text[first[best]])


def tile(item: tuple[np.ndarray, np.ndarray], text: tuple[np.ndarray, np.ndarray], tile_words: int, pairs: int = PAIRS) -> tuple[int, int]:
    """Words covered and number of tiles.  Item and text are given by the hashes of their
    seeds and the words where they start; an item's are in order of hash, a text's in
    order of place.

    A text that repeats itself can share each seed of the item many times.  So equal seeds
    are paired for one stretch of the text after another, about ``pairs`` at once.  A stretch
    reaches as far beyond its end as a match can."""
    (item_run, item_at), (text_run, text_at) = item, text
    low, high = (np.searchsorted(item_run, text_run, side) for side in ("left", "right"))
    longest, until = int(item_at.max()) + tile_words, np.cumsum(high - low)
    item_free, text_free = np.ones(len(item_at), bool), np.ones(len(text_at), bool)
    covered = tiles = 0
    while True:
        found, start = [], 0
        while start < len(text_at):
            end = max(start + 1, int(np.searchsorted(until, until[start] + pairs, "right")))
            reach = int(np.searchsorted(text_at, text_at[end - 1] + longest, "right"))
            seen = start + np.flatnonzero(text_free[start:reach])
            times = high[seen] - low[seen]
            of_text = np.repeat(seen, times)
            of_item = np.arange(len(of_text)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[seen], times)
            free = item_free[of_item]
            found.append(_longest_match(item_at[of_item[free]], text_at[of_text[free]]))
            start = end
        best = min((match for match in found if match), default=None)
        if best is None:
            return covered, tiles
        words = tile_words - 1 - best[0]
        covered, tiles = covered + words, tiles + 1
        item_free &= (item_at + tile_words <= best[1]) | (item_at >= best[1] + words)
        text_free &= (text_at + tile_words <= best[2]) | (text_at >= best[2] + words)


class BenchmarkBlock:
    """Seeds of some benchmark items, sorted by hash, with a bitmap that most
    words of a document never pass."""

    def __init__(self, ids: np.ndarray, texts: list[str], tile_words: int):
        data, offsets = flat_bytes(pc.utf8_lower(pa.array(texts, pa.string())))
        run, row, place, self.words = seeds(data, offsets, tile_words)
        order = np.argsort(run, kind="stable")
        self.ids, self.tile_words = ids, tile_words
        self.run, self.row, self.place = run[order], row[order], place[order]
        self.by_item = np.argsort(self.row, kind="stable")
        self.first = np.searchsorted(self.row[self.by_item], np.arange(len(ids) + 1))
        self.bitmap = np.zeros(1 << _FILTER_BITS, bool)
        self.bitmap[self.run >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, column: pa.Array, min_coverage: float) -> dict[int, list[dict]]:
        """Items that the texts contain, by the text's number."""
        run, row, place, _ = seeds(*flat_bytes(pc.utf8_lower(column)), self.tile_words)
        hit = np.flatnonzero(self.bitmap[run >> np.uint64(64 - _FILTER_BITS)])
        hit = hit[self.run[np.minimum(np.searchsorted(self.run, run[hit]), len(self.run) - 1)] == run[hit]] if len(self.run) else hit[:0]
        found: dict[int, list[dict]] = {}
        for text in np.unique(row[hit]).tolist():
            own = hit[np.searchsorted(row[hit], text) : np.searchsorted(row[hit], text, "right")]
            for item in self._candidates(np.unique(run[own]), min_coverage):
                covered, tiles = tile(self._seeds_of(item), (run[own], place[own]), self.tile_words)
                words = int(self.words[item])
                if covered >= min_coverage * words:
                    match = {"item_id": int(self.ids[item]), "covered_words": covered, "item_words": words, "tiles": tiles}
                    found.setdefault(text, []).append(match)
        return found

    def _candidates(self, run: np.ndarray, min_coverage: float) -> list[int]:
        """Items of which a text with these different seeds can cover enough words."""
        low, high = (np.searchsorted(self.run, run, side) for side in ("left", "right"))
        times = high - low
        seed = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        word = (self.row[seed].astype(np.int64) << 32 | self.place[seed])[:, None] + np.arange(self.tile_words)
        items, touched = np.unique(np.unique(word) >> 32, return_counts=True)
        return items[touched >= min_coverage * self.words[items]].tolist()

    def _seeds_of(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.by_item[self.first[item] : self.first[item + 1]]
        return self.run[own], self.place[own]


def _blocks(benchmark: DataFrame, tile_words: int, block_chars: int) -> Iterator[BenchmarkBlock]:
    ids, texts, size = [], [], 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").dropna().toLocalIterator():
        ids.append(item[0])
        texts.append(item[1])
        size += len(item[1])
        if size >= block_chars:
            yield BenchmarkBlock(np.array(ids), texts, tile_words)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkBlock(np.array(ids), texts, tile_words)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    tile_words: int = TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``matches``: the benchmark items (``item_id``, ``text``) that
    each text contains, with the words that tiles cover, the item's words and the
    number of tiles.

    Case and punctuation don't count.  A null or short text contains nothing, an
    item of fewer than ``tile_words`` words or without id is contained in nothing,
    and an item given twice is reported twice.  A column ``matches`` in ``docs`` is
    replaced.
    """
    docs = docs.drop("matches")
    out = docs.withColumn("matches", F.array().cast(MATCHES))
    for block in _blocks(benchmark, tile_words, block_chars):

        def run(batches: Iterator[pa.RecordBatch], block: BenchmarkBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, base = {}, 0
                for piece in slices(batch, "text", _SLICE):
                    found |= {base + k: v for k, v in block.matches(piece.column("text"), min_coverage).items()}
                    base += piece.num_rows
                kind = batch.schema.field("matches").type
                old = batch.column("matches")
                new = pa.array([old[i].as_py() + found[i] if i in found else old[i].as_py() for i in range(len(old))], kind)
                yield pa.record_batch([*batch.columns[:-1], new], names=batch.schema.names)

        out = out.mapInArrow(run, out.schema)
    return out


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, once per item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("matches")).withColumn("coverage", F.col("covered_words") / F.col("item_words"))
