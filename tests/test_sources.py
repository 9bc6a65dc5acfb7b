"""Sources and sinks on small hand-written files and frames."""

import datetime as dt
import glob
import json
import os

import pytest
from lagoa.sources.documents import field_catalogue, profile_rows
from lagoa.sources.tables import overwrite_merge_schema, overwrite_replace_schema, register_external_table


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_every_field_of_a_document_is_listed(spark):
    """The documents are made up."""
    profile = {"a": 1, "b": None, "c": [{"d": True}, {"d": "x"}, 2], "e.f": {"g": 1.5}}
    texts = [json.dumps({"A": profile, "B": {"a": "1"}, "C": "not found"}), json.dumps({"A": {"a": 2}}), "{broken", None, "[1]", '{"A": {"a": NaN}}']
    table = spark.createDataFrame([(t, dt.datetime(2024, 1, i + 1)) for i, t in enumerate(texts)], "payload string, at timestamp").repartition(3)
    found = {(r.campo, r.tipo): (r.perfis, r.primeira_vez.day, r.ultima_vez.day) for r in field_catalogue(table, "payload", "at").collect()}
    once = (1, 1, 1)
    assert found == {
        ("a", "number"): (2, 1, 2), ("a", "string"): once, ("b", "null"): once, ("c", "array"): once, ("c[]", "object"): once, ("c[]", "number"): once,
        ("c[].d", "boolean"): once, ("c[].d", "string"): once, ("e.f", "object"): once, ("e.f.g", "number"): once,
    }


def test_profile_rows_reads_objects_and_ignores_error_texts(spark):
    # Made-up provider document for the test.
    doc = json.dumps({"A": {"sectorDisp": "E"}, "B": "not found", "C": {}, "D": None})
    got = {r.Ticker: r.sectorDisp for r in profile_rows(spark.createDataFrame([(doc,)], "payload string")).collect()}
    assert got == {"A": "E", "B": None, "C": None, "D": None}


def test_merge_and_replace_schema(spark):
    first = spark.createDataFrame([(1, "b")], "a int, b string")
    second = spark.createDataFrame([(2, "c")], "a int, c string")
    spark.sql("DROP TABLE IF EXISTS t_merge")
    overwrite_merge_schema(first, "t_merge")
    overwrite_merge_schema(second, "t_merge")
    merged = spark.table("t_merge")
    assert merged.columns == ["a", "b", "c"]
    assert [tuple(r) for r in merged.collect()] == [(2, None, "c")]
    overwrite_replace_schema(first, "t_replace")
    overwrite_replace_schema(second, "t_replace")
    assert spark.table("t_replace").columns == ["a", "c"]
    with pytest.raises(ValueError):
        overwrite_merge_schema(spark.createDataFrame([("x",)], "a string"), "t_merge")


def test_external_table_registration_is_repeatable_and_drop_keeps_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ext")
    spark.createDataFrame([(1,)], "a int").write.parquet(folder)
    register_external_table(spark, "t_ext", folder)
    assert register_external_table(spark, "t_ext", folder).count() == 1
    spark.sql("DROP TABLE t_ext")
    assert glob.glob(os.path.join(folder, "*.parquet"))
