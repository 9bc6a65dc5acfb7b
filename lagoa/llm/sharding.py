"""Random order for a corpus that no machine can hold, in shards of equal size.

Two passes: a seeded hash scatters the records over buckets that fit in a task's
memory, then each bucket is shuffled (Fisher-Yates) and written.  Buckets follow
each other in one numbering, which is cut into shards whose numbers of rows
differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder

SHARDS = 40
SEED = 20240229
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order, with ``shard`` and ``slot`` (the place there,
    from 0), as written to shared storage.  The same rows, seed and sizes give the
    same order.

    Buckets are chosen by ``doc_id`` and ``text``, so only rows that are equal in both
    are sure to share one.  Columns ``shard`` and ``slot`` in ``docs`` are
    replaced.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    rows, buckets = size[0], (size[1] or 0) // bucket_bytes + 12
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket")
    counts = docs.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    record = F.struct("doc_id", *(c for c in docs.columns if c != "doc_id"))
    # Where a bucket begins travels with its records, so neither has to be joined to the other.
    shuffled = (
        docs.select(bucket, record.alias("record"))
        .unionByName(first, allowMissingColumns=True)
        # A task for each bucket, so its random numbers don't depend on other buckets.
        .repartitionById(buckets, F.col("bucket"))
        .groupBy("bucket")
        .agg(F.max("first").alias("first"), F.shuffle(F.sort_array(F.collect_list("record")), seed).alias("records"))
    )
    placed = shuffled.select("first", F.posexplode("records").alias("at", "record"))
    # Whole-number division: shard s begins at place ceil(s * rows / shards).
    place, shard = "(first + at)", f"(first + at) * {shards} div {max(rows, 1)}"
    sharded = placed.select(
        *[F.col(f"record.{c}").alias(c) for c in docs.columns],
        F.expr(f"int({shard})").alias("shard"),
        F.expr(f"{place} - (({shard}) * {rows} + {shards - 1}) div {shards}").alias("slot"),
    )
    return save(sharded, work_folder(docs.sparkSession, "shards"), "shards")


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the record's size and checksum."""
    out = shuffle_into_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return out.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
