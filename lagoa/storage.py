"""Intermediate results on the cluster's shared storage.

A job that reads one result several times, or loops, writes it as Parquet and
reads it back: lineage and size estimates start fresh, every reader sees the
same rows, and a lost executor costs one step instead of the whole job.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from lagoa.session import checkpoint_dir


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, used by no other run."""
    return posixpath.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def save(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name`` and return it as read from there."""
    path = posixpath.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str, name: str) -> None:
    """Remove one result that this run saved and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, name))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
