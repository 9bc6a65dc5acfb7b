"""Provider documents: JSON objects keyed by symbol, turned into rows."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ("sectorDisp", "industryDisp")


def profile_rows(
    df: DataFrame,
    payload_col: str = "payload",
    fields: Sequence[str] = PROFILE_FIELDS,
    keep: Sequence[str] = (),
    key_alias: str = "Ticker",
) -> DataFrame:
    """One row per (document, symbol) with the chosen fields of the symbol's value.

    The payload is parsed as a map from symbol to JSON text, exploded, and each
    field is read with a JSON path.  A value that is an error text, ``{}``,
    JSON ``null`` or lacks the field gives NULL for it; a payload that is NULL
    or not a JSON object gives no rows.
    """
    entries = df.select(*keep, F.explode(F.from_json(F.col(payload_col), "map<string,string>")).alias(key_alias, "_value"))
    return entries.select(
        *keep, key_alias, *[F.get_json_object(F.col("_value"), f"$.{f}").alias(f) for f in fields]
    )


def _not_json(constant: str) -> None:
    raise ValueError(constant)


def _kinds(value, name: str, found: set[tuple[str, str]]) -> None:
    """Add the name and JSON type of a value and of all values inside it."""
    kinds = ((bool, "boolean"), ((int, float), "number"), (str, "string"), (dict, "object"), (list, "array"), (type(None), "null"))
    found.add((name, next(kind for types, kind in kinds if isinstance(value, types))))
    inner = value.items() if isinstance(value, dict) else (("[]", x) for x in value) if isinstance(value, list) else ()
    for key, part in inner:
        _kinds(part, f"{name}[]" if isinstance(value, list) else f"{name}.{key}", found)


def field_catalogue(df: DataFrame, payload_col: str, time_col: str) -> DataFrame:
    """Every field of the objects that JSON documents hold by key, whatever its name:
    ``campo``, ``tipo`` (its JSON type), the number of objects with both (``perfis``)
    and the first and last ``time_col`` of these.

    A field of a field is named ``a.b``, the elements of a list ``a[]``.  Values that are
    no objects, and documents that are NULL or can't be read, add nothing.  Each task
    counts its own documents and passes on one row per field and type of a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for text, time in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.int64()).to_pylist()):
                try:
                    document = json.loads(text or "null", parse_constant=_not_json)
                except (ValueError, RecursionError):
                    continue
                for profile in document.values() if isinstance(document, dict) else ():
                    fields: set[tuple[str, str]] = set()
                    for name, value in profile.items() if isinstance(profile, dict) else ():
                        _kinds(value, name, fields)
                    for field in fields:
                        n, first, last = seen.get(field, (0, time, time))
                        seen[field] = [n + 1, min(first, time), max(last, time)]
            columns = [*zip(*seen)] + [*zip(*seen.values())] if seen else [[]] * 5
            instant = pa.timestamp("us", "UTC")
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.record_batch([*arrays[:3], *(a.cast(instant) for a in arrays[3:])], names=["campo", "tipo", "perfis", "primeira_vez", "ultima_vez"])

    counted = df.select(payload_col, time_col).mapInArrow(count, "campo string, tipo string, perfis long, primeira_vez timestamp, ultima_vez timestamp")
    return counted.groupBy("campo", "tipo").agg(
        F.sum("perfis").alias("perfis"), F.min("primeira_vez").alias("primeira_vez"), F.max("ultima_vez").alias("ultima_vez")
    )
