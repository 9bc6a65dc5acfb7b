"""Checks over all tables of the lakehouse at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lagoa.operators.aggregates import column_profile
from lagoa.plans.census import TRACTS
from lagoa.plans.market import BARS, LISTING, PROFILES
from lagoa.plans.store import PURCHASES
from lagoa.sources.documents import field_catalogue
from lagoa.sources.tables import read_table

TABLES = ("categoria", "produto", LISTING, BARS, PROFILES, TRACTS, PURCHASES)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, blank texts and different values of every column of ``tables``."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile({name: read_table(spark, data_dir, name) for name in TABLES})


def profile_field_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the company profiles with their types and when they were seen, so that
    new, changed and vanished ones show up."""
    return field_catalogue(read_table(spark, data_dir, PROFILES), "payload", "fetched_at")
