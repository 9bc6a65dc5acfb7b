"""Catalog tables: scans and the overwrite sinks.

Parquet is the default format.  The options that keep a table's schema in
step with the data (``overwriteSchema`` / ``mergeSchema``) are passed through
for transactional formats that understand them; on Parquet the same results
come from the steps below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table (columns and filters are pruned by Catalyst)."""
    return spark.table(name)


def overwrite_replace_schema(
    df: DataFrame, table: str, fmt: str = "parquet", partition_by=None, dynamic_partitions: bool = False
) -> None:
    """Replace a table's rows and schema.

    With ``dynamic_partitions`` the table is created so that a later
    ``insertInto(..., overwrite=True)`` replaces only the partitions present
    in the new rows (the mode is stored as a table option).
    """
    writer = df.write.format(fmt).mode("overwrite")
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt != "parquet":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_partitions(df: DataFrame, table: str, partition: str) -> None:
    """Write rows in place of the partitions of ``table`` that they belong to, and leave
    the others; writing the same rows again changes nothing.  The last column of ``df``
    is the partition."""
    if df.sparkSession.catalog.tableExists(table):
        df.write.insertInto(table, overwrite=True)
    else:
        overwrite_replace_schema(df, table, partition_by=[partition], dynamic_partitions=True)


def _merged_schema(old: StructType, new: StructType) -> None:
    old_types = {f.name: f.dataType for f in old.fields}
    for f in new.fields:
        if f.name in old_types and old_types[f.name] != f.dataType:
            raise ValueError(f"column {f.name!r} is {old_types[f.name].simpleString()} in the table and {f.dataType.simpleString()} in the new rows")


def overwrite_merge_schema(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Replace a table's rows; its schema becomes the old columns plus new ones.

    Old columns missing from the new rows are kept as NULL, in their old
    place.  A column whose type would change is refused before anything is
    written.
    """
    spark = df.sparkSession
    out = df
    if spark.catalog.tableExists(table):
        old = spark.table(table).schema
        _merged_schema(old, df.schema)
        empty = spark.createDataFrame([], old)
        out = empty.unionByName(df, allowMissingColumns=True)
    writer = out.write.format(fmt).mode("overwrite")
    if fmt != "parquet":
        writer = writer.option("mergeSchema", "true")
    writer.saveAsTable(table)


def register_external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Name existing files as a table; does nothing if the name exists.
    Dropping the table later leaves the files in place."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{path}'")
    return spark.table(table)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
