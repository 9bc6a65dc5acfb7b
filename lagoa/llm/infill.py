"""Fill-in-the-middle training text: a document is cut in three, and its middle
moves to the end, so that a model learns to write what lies between two texts.

Texts are cut between units: a run of the letters A-Z and a-z, or any other single
character.  Units are found in whole words of eight UTF-8 bytes.  Arithmetic marks
the last byte of each unit, a bit count tells how many a word holds, and a binary
search in the running count finds the word that holds the unit after which to cut.
Only within that word is its byte looked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.llm.flat import flat_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
REORDERED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

_BYTES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)
_CASE = np.uint64(0x2020202020202020)
_FROM_A = np.uint64(0x1F1F1F1F1F1F1F1F)
_PAST_Z = np.uint64(0x0505050505050505)
_1, _7, _8, _56 = (np.uint64(n) for n in (1, 7, 8, 56))


def _of_next_byte(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark as its successor has it."""
    moved = marks >> _8
    moved[:-1] |= marks[1:] << _56
    return moved


class Marks:
    """Marked bytes of a long array, as high bits of eight-byte words, with ranks
    (how many marks come before a byte) and their inverse."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.until = np.cumsum(np.bitwise_count(words), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """Number of marked bytes before each byte ``at``."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        earlier = self.words[word] & ((_1 << (byte * _8)) - _1)
        return self.until[word] - np.bitwise_count(self.words[word]) + np.bitwise_count(earlier)

    def place(self, number: np.ndarray) -> np.ndarray:
        """The byte that holds the mark of each ``number``, counted from 1."""
        word = np.searchsorted(self.until, number)
        marks = self.words[word]
        left = (number - self.until[word] + np.bitwise_count(marks)).astype(np.uint64)
        # Each byte of the product counts the marks up to it, 8 at most.
        counts = (marks >> _7) * _BYTES
        reached = ((counts | _HIGH) - left * _BYTES) & _HIGH
        return word * 8 + 8 - np.bitwise_count(reached)


def mark_units(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks of the last byte of each unit and of the first byte of each character,
    in texts that lie end to end (``offsets``: n + 1 places)."""
    # A further word stands behind the last byte, so that a place there can be looked up.
    padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    inside = words & ~(words << _1) & _HIGH
    low = (words | _CASE) & _LOW7
    letter = (low + _FROM_A) & ~(low + _PAST_Z) & ~words & _HIGH
    ends = _HIGH & ~_of_next_byte(inside) & ~(letter & _of_next_byte(letter))
    starts = _HIGH & ~inside
    ends.view(np.uint8)[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80
    for marks in (ends, starts):
        marks.view(np.uint8)[len(data) :] = 0
    return Marks(ends), Marks(starts)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """For each text its number of units ``n``, and where it is cut: after
    ``first % (n + 1)`` and ``second % (n + 1)`` units, in order.  Cuts are given in
    bytes and in characters."""
    data, offsets = flat_bytes(texts)
    units, characters = mark_units(data, offsets)
    begin, end = offsets[:-1], offsets[1:]
    earlier = units.before(begin)
    n = units.before(end) - earlier
    out = {"n": n}
    chosen = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    for name, unit in zip(("prefix", "middle"), chosen):
        cut = begin.copy()
        some = unit > 0
        cut[some] = units.place((earlier + unit)[some]) + 1
        out[f"{name}_end"] = cut - begin
        out[f"{name}_chars"] = characters.before(cut) - characters.before(begin)
    return out


_CUTS = "n long, prefix_end long, middle_end long, prefix_chars long, middle_chars long"


def _cut_batches(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, first, second in batches:
        cut = cut_texts(texts, first.to_numpy(), second.to_numpy())
        names = [field.split()[0] for field in _CUTS.split(", ")]
        yield pa.StructArray.from_arrays([pa.array(cut[name]) for name in names], names=names)


def _draw(number: int, seed: int) -> Column:
    """The document's random number of that number (from 0), of 32 bits."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, reordered_percent: int = REORDERED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """``doc_id``, ``text``, the number of units ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output`` of every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, where the draw says so, and always for an empty
    text and one that contains one of the three marks.  Draws depend on ``seed`` and
    ``doc_id`` only, so a repeated row gets the same result; a null ``doc_id`` draws
    like an empty one.  A null text counts as an empty one.  Other columns are left
    out.  Texts pass through whole, however long.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark))
    plain = (text == "") | marked | (_draw(2, seed) % 100 >= reordered_percent)
    form = F.when(plain, "plain").when(_draw(3, seed) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), _draw(0, seed).alias("a"), _draw(1, seed).alias("b"))
    cut = cut.withColumn("cut", F.arrow_udf(_cut_batches, _CUTS)(F.col("text").cast("binary"), "a", "b"))
    data, prefix_end, middle_end = F.col("text").cast("binary"), F.col("cut.prefix_end").cast("int"), F.col("cut.middle_end").cast("int")
    places = (F.lit(0), prefix_end), (prefix_end, middle_end), (middle_end, F.octet_length("text"))
    prefix, middle, suffix = (F.substring(data, start + 1, end - start).cast("string") for start, end in places)
    before, after = F.concat(F.lit(PREFIX), prefix), F.concat(F.lit(SUFFIX), suffix)
    last = F.concat(F.lit(MIDDLE), middle)
    output = F.when(F.col("form") == "psm", F.concat(before, after, last)).when(F.col("form") == "spm", F.concat(after, before, last))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "text",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars") - F.col("cut.prefix_chars")).alias("middle_chars"),
        F.coalesce(output, F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given."""
    prefix_first = F.regexp_replace(output, rf"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    suffix_first = F.regexp_replace(output, rf"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, places and checksums of every document's text, and the checksum of the
    text rebuilt from it."""
    out = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
