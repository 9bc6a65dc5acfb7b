"""Merging deliveries of bars gives the same table as one load of them all.
The bars are made up for the tests."""

import datetime as dt

from lagoa.plans import market
from lagoa.streaming.quotes import BAR_SCHEMA, quotes_table, start_quotes_stream
from tests.helpers import plan_text


def bar(symbol: str, day: dt.date, close: float, landed: int):
    at = dt.datetime(day.year, day.month, day.day, 15, tzinfo=dt.timezone.utc)
    return (symbol, at, close, close, close, close, 10, close, None, dt.datetime(2024, 6, landed, tzinfo=dt.timezone.utc))


DELIVERIES = [
    [bar(s, dt.date(2024, m, d), 10.0 + m + d, 1) for s in ("A.SA", "B.SA") for m in (1, 2, 4) for d in (5, 20)],
    # A correction of February's last bar, which April's first one follows.
    [bar("A.SA", dt.date(2024, 2, 20), 99.0, 2)],
    # A late bar in a month without bars, a symbol's first bar of all and a new symbol.
    [bar("A.SA", dt.date(2024, 3, 8), 50.0, 3), bar("B.SA", dt.date(2023, 11, 1), 7.0, 3), bar("C.SA", dt.date(2024, 5, 2), 1.0, 3)],
    # An older delivery of a corrected bar changes nothing.
    [bar("A.SA", dt.date(2024, 2, 20), 11.0, 1)],
]


def test_merged_deliveries_equal_one_load(spark):
    table = "cotacoes_em_partes"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    profiles = spark.createDataFrame([], "fetch_id long, fetched_at timestamp, payload string")
    landed, written = [], []
    for delivery in DELIVERIES:
        landed += delivery
        written.append(market.merge_quotes(spark, table, spark.createDataFrame(delivery, BAR_SCHEMA), profiles))
        whole = market.quotes_full_history(spark.createDataFrame(landed, BAR_SCHEMA), profiles)
        assert sorted(quotes_table(spark, table).collect(), key=str) == sorted(whole.collect(), key=str)
        assert market.merge_quotes(spark, table, spark.createDataFrame(delivery, BAR_SCHEMA), profiles) == 0
    # February's and April's rows of both symbols are rewritten for the correction, January's are not.
    assert written[:2] == [12, 8] and written[3] == 0


def test_changed_months_show_without_reading_the_table_again(spark, monkeypatch):
    table = "cotacoes_lidas"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    profiles = spark.createDataFrame([], "fetch_id long, fetched_at timestamp, payload string")
    compared, month_sums = [], market._month_sums
    monkeypatch.setattr(market, "_month_sums", lambda rows: compared.append(plan_text(rows)) or month_sums(rows))
    # A bar that comes twice, and one without a symbol.
    later = [*DELIVERIES[1] * 2, bar(None, dt.date(2024, 2, 20), 5.0, 2)]
    for delivery in (DELIVERIES[0], later):
        market.merge_quotes(spark, table, spark.createDataFrame(delivery, BAR_SCHEMA), profiles)
    whole = market.quotes_full_history(spark.createDataFrame(DELIVERIES[0] + later, BAR_SCHEMA), profiles)
    assert sorted(quotes_table(spark, table).collect(), key=str) == sorted(whole.collect(), key=str)
    assert compared and not any(table in plan for plan in compared)


def test_a_delivery_in_several_files_is_merged_at_once(spark, tmp_path):
    spark.sql("DROP TABLE IF EXISTS cotacoes_em_arquivos")
    profiles = spark.createDataFrame([], "fetch_id long, fetched_at timestamp, payload string")
    bars = spark.createDataFrame(DELIVERIES[0], BAR_SCHEMA)
    bars.repartition(4).write.parquet(f"{tmp_path}/landing")
    stream = start_quotes_stream(spark, f"{tmp_path}/landing", "cotacoes_em_arquivos", profiles, f"{tmp_path}/checkpoint")
    stream.awaitTermination()
    assert sum(p.numInputRows > 0 for p in stream.recentProgress) == 1
    assert quotes_table(spark, "cotacoes_em_arquivos").count() == len(DELIVERIES[0])
