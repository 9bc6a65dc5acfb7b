"""Packing of tokenised documents into training sequences of fixed length.

Documents become pieces of at most ``capacity`` tokens.  As lengths are whole
numbers up to ``capacity``, the corpus enters the packing as a histogram of at
most ``capacity`` counts, however large it is.  Bin completion fills one
sequence after another around the largest piece left, and a filling is used as
often as its pieces last.  Branch and bound looks for the plan with fewest
sequences, starting from best fit decreasing.  Every piece then finds its place
from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import logging
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagoa.llm.flat import slices
from lagoa.storage import save, work_folder

CAPACITY = 1024
END_OF_TEXT = 2
#: Nodes that the search for one filling visits before it takes the best so far.
SEARCH_NODES = 20_000
#: Partial plans that the search for a better plan visits, and steps it takes to list a piece's fillings.
PLAN_NODES = 1_000
BRANCH_NODES = 300
#: Words whose tokens a worker remembers.
CACHED_WORDS = 300_000
#: Text whose pieces are passed on at once.
_SLICE = 1 << 21

#: The words into which this family of byte-level tokenizers splits a text before it merges bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that stand for themselves in such a tokenizer's vocabulary; the others follow from code point 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _merge_ranks(tokenizer: str) -> tiktoken.Encoding:
    """The tokenizer's vocabulary, in which a pair of tokens merges the earlier the
    smaller the id of what it makes."""
    definition = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    order = _PRINTED + [b for b in range(256) if b not in _PRINTED]
    byte = {chr(b if i < len(_PRINTED) else 256 + i - len(_PRINTED)): b for i, b in enumerate(order)}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in definition["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(1)
def text_encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """Token ids (little-endian unsigned 32-bit numbers) of a text by a
    byte-level tokenizer's JSON definition.

    No token crosses a single space between two words, so what follows each space
    is encoded once and remembered.  Texts with other white space beside a space,
    or with a special token's string, are encoded whole."""
    encoding = _merge_ranks(tokenizer)
    ordinary, special = encoding.encode_ordinary, encoding.special_tokens_set
    known: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        return np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(text: str) -> np.ndarray:
        first, *words = text.split(" ")
        if len(known) > CACHED_WORDS:
            known.clear()
        if first[-1:].isspace() or any(s in text for s in special):
            return np.frombuffer(ids(text), "<u4")
        for word in set(words).difference(known):
            if not word or word[0].isspace() or word[-1].isspace():
                return np.frombuffer(ids(text), "<u4")
            known[word] = array("I", ordinary(" " + word)).tobytes()
        return np.frombuffer(b"".join([ids(first), *map(known.__getitem__, words)]), "<u4")

    return encode


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON definition; by default the byte-level one in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start`` (its
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers), and ``task`` and ``rank``, its number among the pieces of this
    length that the task made.  Token ``end`` closes each document, so a null or empty text
    is one piece of one token.  Only longer documents are cut, and only their
    first piece can be shorter than ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, close = text_encoder(tokenizer), np.array([end], "<u4")
        task, made = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in (piece for whole in batches for piece in slices(whole, "text", _SLICE)):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encode(text.as_py() or ""), close])
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    length = stop - start
                    rows.append((doc, piece, start, length, ids[start:stop].tobytes(), task, made[length]))
                    made[length] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids", "task", "rank"]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, task int, rank long"
    )


def best_filling(gap: int, sizes: list[int], left: list[int], nodes: int = SEARCH_NODES) -> list[int]:
    """The multiset of ``sizes`` (descending; ``left[i]`` pieces of ``sizes[i]``)
    that fills ``gap`` with least waste; of equal ones the first in order, so a
    filling is never taken when one with larger pieces in place of several small
    ones does as well."""
    room_after = np.append(np.cumsum((np.array(sizes) * np.array(left))[::-1])[::-1], 0).tolist()
    best: list[int] = []
    waste, seen = gap, 0
    stack: list[tuple[int, int, list[int]]] = [(0, gap, [])]
    by_size = np.array(sizes[::-1])
    while stack and waste and seen < nodes:
        at, room, chosen = stack.pop()
        seen += 1
        if room < waste:
            waste, best = room, chosen
        # The first size that fits; nothing below it can beat the incumbent if all of it leaves more waste.
        at = max(at, len(sizes) - int(np.searchsorted(by_size, room, "right")))
        if at >= len(sizes) or room - room_after[at] >= waste:
            continue
        size = sizes[at]
        stack.append((at + 1, room, chosen))
        stack += [(at + 1, room - n * size, chosen + [size] * n) for n in range(1, min(left[at], room // size) + 1)]
    return best


Plan = list[tuple[int, list[int]]]


def _take(left: dict[int, int], filling: list[int]) -> tuple[int, dict[int, int]]:
    """How often ``filling`` can be used, and what is left then."""
    times = min(left[s] // filling.count(s) for s in set(filling))
    rest = left | {s: left[s] - times * filling.count(s) for s in set(filling)}
    return times, {s: n for s, n in rest.items() if n}


def _fill_largest(left: dict[int, int], capacity: int) -> list[int]:
    """The filling around the largest piece that wastes least."""
    largest = max(left)
    others = left | {largest: left[largest] - 1}
    sizes = sorted((s for s, n in others.items() if n and s <= capacity - largest), reverse=True)
    return [largest, *best_filling(capacity - largest, sizes, [others[s] for s in sizes])]


def _dominated(filling: list[int], room: int, left: dict[int, int]) -> bool:
    """Whether a piece that the filling leaves out could take the place of some of its
    pieces, or of none, and still fit: then the filling with it is at least as good."""
    sums, several = 1, 0
    for size in filling:
        several |= (sums & ~1) << size
        sums |= sums << size
    for size, n in left.items():
        if n > filling.count(size):
            lowest = max(size - room, 0)
            if sums >> lowest & ((1 << (size - lowest)) - 1) or several >> size & 1:
                return True
    return False


def undominated_fillings(left: dict[int, int], capacity: int, waste: int, nodes: int = BRANCH_NODES) -> tuple[list[list[int]], bool]:
    """Fillings around the largest piece that leave at most ``waste`` free and that no
    other one dominates, those with most waste first, and whether these are all: the
    search ends after ``nodes`` steps."""
    largest = max(left)
    others = left | {largest: left[largest] - 1}
    sizes = sorted((s for s, n in others.items() if n and s <= capacity - largest), reverse=True)
    room_after = [0]
    for size in reversed(sizes):
        room_after.append(room_after[-1] + size * others[size])
    room_after.reverse()
    found, stack = [], [(0, capacity - largest, [largest])]
    while stack and nodes:
        at, room, filling = stack.pop()
        nodes -= 1
        if room - room_after[at] > waste:
            continue
        if at == len(sizes):
            if not _dominated(filling, room, left):
                found.append((room, filling))
            continue
        size = sizes[at]
        stack += [(at + 1, room - n * size, filling + [size] * n) for n in range(min(others[size], room // size) + 1)]
    return [filling for _, filling in sorted(found, reverse=True)], not stack


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> Plan:
    """Every piece, from the longest on, goes where it leaves least room.  Sequences
    with equal contents are handled together."""
    groups: list[tuple[int, int, list[int]]] = []
    for size in sorted(histogram, reverse=True):
        n, kept = histogram[size], []
        for room, times, filling in sorted(groups):
            each = room // size
            if n and each:
                full = min(times, n // each)
                more = n - full * each if full < times else 0
                kept += [(room - k * size, t, filling + [size] * k) for k, t in ((each, full), (more, 1)) if k and t]
                n -= full * each + more
                times -= full + (more > 0)
            if times:
                kept.append((room, times, filling))
        each = capacity // size
        kept += [(capacity - k * size, t, [size] * k) for k, t in ((each, n // each), (n % each, 1)) if k and t]
        groups = kept
    return [(times, filling) for _, times, filling in groups]


def plan_fillings(histogram: dict[int, int], capacity: int) -> Plan:
    """Fillings as (times, lengths) that use up the histogram (length to count).

    The better of best fit decreasing and of always taking the filling that wastes
    least is the first incumbent.  Unless it meets the lower bound, branch and bound
    goes through the undominated fillings around each largest piece.  A branch ends when
    it wastes more than a better plan could.  With few pieces the result is the best
    there is; where the search had to stop early, a warning says how far off it may be.
    """
    greedy, left = [], {s: n for s, n in histogram.items() if n}
    tokens = sum(s * n for s, n in left.items())
    # No two pieces longer than half a sequence share one.
    bound = max(-(-tokens // capacity), sum(n for s, n in left.items() if 2 * s > capacity))
    start = left
    while left:
        filling = _fill_largest(left, capacity)
        times, left = _take(left, filling)
        greedy.append((times, filling))
    best = min(greedy, best_fit_decreasing(start, capacity), key=lambda plan: sum(n for n, _ in plan))
    fewest, complete = sum(n for n, _ in best), True
    stack, least_waste = [(0, 0, start, None)], {}
    while stack and fewest > bound:
        if len(least_waste) >= PLAN_NODES:
            complete = False
            break
        used, wasted, left, chosen = stack.pop()
        state, spare = frozenset(left.items()), (fewest - 1) * capacity - tokens - wasted
        if spare < 0 or wasted >= least_waste.get(state, capacity * fewest):
            continue
        least_waste[state] = wasted
        if not left:
            fewest, best = used, []
            while chosen:
                chosen, last = chosen
                best.append(last)
            continue
        fillings, all_of_them = undominated_fillings(left, capacity, spare)
        complete &= all_of_them
        for filling in fillings:
            most, _ = _take(left, filling)
            for times in sorted({1, most}):
                rest = {s: n - times * filling.count(s) for s, n in left.items()}
                room = times * (capacity - sum(filling))
                stack.append((used + times, wasted + room, {s: n for s, n in rest.items() if n}, (chosen, (times, filling))))
    if fewest > bound and not complete:
        logging.getLogger(__name__).warning("packing search stopped early: %d sequences, %d at least", fewest, bound)
    return best


class Places:
    """Where the pieces of each length go: slots in order of length and rank."""

    def __init__(self, plan: list[tuple[int, list[int]]]):
        slots, first, given = [], 0, {}
        for times, filling in plan:
            for size in dict.fromkeys(filling):
                each = filling.count(size)
                before = sum(s for s in filling[: filling.index(size)])
                slots.append((size, given.get(size, 0), each, first, before))
                given[size] = given.get(size, 0) + each * times
            first += times
        self.slots = np.array(sorted(slots), np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        key = self.slots[:, 0] << 48 | self.slots[:, 1]
        _, given, each, first, before = self.slots[np.searchsorted(key, length << 48 | rank, "right") - 1].T
        return first + (rank - given) // each, before + (rank - given) % each * length


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` of :func:`cut_documents` (any columns besides ``length``,
    ``task`` and ``rank``) with ``sequence_id`` and ``offset`` in place of ``task``
    and ``rank``.  Sequences have no gaps before their end."""
    pieces = save(pieces.drop("sequence_id", "offset"), work_folder(pieces.sparkSession, "packing"), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    places = Places(plan_fillings({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch.column("length").to_numpy(), batch.column("_rank").to_numpy())
            yield pa.record_batch([*batch.columns[:-1], *map(pa.array, found)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "rank")]
    joined = pieces.join(bases, ["task", "length"]).select(*kept, (F.col("rank") + F.col("_base")).alias("_rank"))
    schema = StructType([pieces.schema[c] for c in kept]).add("sequence_id", "long").add("offset", "long")
    return joined.mapInArrow(place, schema)


def packing_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences, each piece with a checksum of its tokens."""
    pieces = cut_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(tokenizer_path))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
