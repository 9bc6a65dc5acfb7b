"""Conversations as training text, with a loss mask on the assistant's words.

A conversation is rendered whole and encoded once.  The places of its turns are
known from rendering and those of its tokens from the tokenizer, both in order,
so a binary search tells which tokens lie in a turn that is to be learnt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

#: A turn reads ``<|turn|>role<|text|>text<|end|>``.  The marks are single tokens, so no token crosses them.
TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNT_ROLE = "assistant"

FORMATTED = "conv_id long, text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """Every ``<|`` gets a second bar, which no mark has."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def render(turns: list[tuple[str, str]], learnt_role: str = LEARNT_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the places in it of the texts to be learnt."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        parts += [head, body, END]
        if role == learnt_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    return [tuple(map(unescape, turn.removeprefix(TURN).split(TEXT))) for turn in text.split(END)[:-1]]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token (``starts``, ``ends``) lies in one of the sorted spans."""
    if not spans:
        return np.zeros(len(starts), bool)
    begin, end = np.array(spans).T
    span = np.searchsorted(begin, starts, "right") - 1
    return (span >= 0) & (ends <= end[span])


@lru_cache(1)
def _encoder(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = False
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in MARKS])
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer: str, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """One row per ``conv_id``: its ``text``, and for each token its id, its place
    in the text (``starts``, ``ends``; a character made of several tokens is the
    place of each) and whether it counts towards the ``loss``.

    ``conversations`` has a row per turn (``conv_id``, ``turn``, ``role``,
    ``text``).  Turns are put in order of ``turn``, equal ones by role and text; a
    row without ``turn`` comes first.  A null role or text counts as an empty one,
    and rows without ``conv_id`` are one conversation.  A conversation is one
    training example, so its turns have to fit in a task.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    whole = conversations.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for turns in batch.column(1):
                text, spans = render([(t["role"].as_py(), t["text"].as_py()) for t in turns], learnt_role)
                tokens = encode(text, add_special_tokens=False)
                starts, ends = np.array(tokens.offsets, np.int32).reshape(-1, 2).T
                rows.append((text, np.array(tokens.ids, np.int32), starts, ends, loss_mask(starts, ends, spans)))
            if rows:
                number = pa.list_(pa.int32())
                kinds = (pa.string(), number, number, number, pa.list_(pa.bool_()))
                columns = [pa.array(list(x), t) for x, t in zip(zip(*rows), kinds)]
                yield pa.record_batch([batch.column(0), *columns], names=["conv_id", "text", "ids", "starts", "ends", "loss"])

    return whole.mapInArrow(run, FORMATTED)


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Checksums of the turns and of the text under the loss mask, as read back
    from formatted conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                starts, ends = (batch.column(c)[i].values.to_numpy() for c in ("starts", "ends"))
                loss = np.array(batch.column("loss")[i].as_py(), bool)
                turns, learnt, at = read_turns(text), [], 0
                for start, end in zip(starts[loss].tolist(), ends[loss].tolist()):
                    if start > at:
                        # Marks lie between two turns' texts, so this is another turn.
                        learnt.append("")
                    learnt[-1] += text[max(start, at) : end]
                    at = max(at, end)
                # Each turn by itself: put together, the end of one and the start of the next could read as an escape.
                learnt = "".join(map(unescape, learnt))
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                rows.append((len(turns), digest, len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pa.record_batch([batch.column("conv_id"), *(pa.array(x, t) for x, t in zip(zip(*rows), kinds))], names=names)

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
