"""Streaming quote enrichment: landed bars are read as a stream in landing
order and merged into the enriched quotes table.

Each micro-batch is a delivery merged with :func:`lagoa.plans.market.merge_quotes`
(newer deliveries win per symbol and instant; previous close and change of
the following bars are recomputed).  The merge is idempotent, so a batch
replayed after a stop or failure leaves the table as it was; the file source
checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from lagoa.functions.dates import SAO_PAULO
from lagoa.plans import market

BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("adjclose", DoubleType()),
        StructField("dividends", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)


def start_quotes_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    profiles: DataFrame,
    checkpoint: str,
    zone: str = SAO_PAULO,
    max_files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging landed bar files (oldest first) into ``table``.

    A merge rewrites whole months, so a batch takes many files: a delivery that was
    written by several tasks is merged at once."""
    bars = (
        spark.readStream.schema(BAR_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        market.merge_quotes(batch.sparkSession, table, batch, profiles, zone)

    writer = bars.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quotes_table(spark: SparkSession, table: str) -> DataFrame:
    """The enriched quotes as published: key (Ticker, instante) and the quote columns."""
    return spark.table(table).select(*market.HISTORY_COLUMNS)
