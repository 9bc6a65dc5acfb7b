"""Market quotes: listed tickers, landed price bars and company profiles
turned into the enriched quotes tables.

Inputs:

* ``listagem_acoes`` - the exchange listing export, all text, tickers may
  repeat;
* ``cotacoes`` - daily price bars as landed from the provider: instants in
  UTC, exact repeats, and bars delivered again later (greater
  ``ingested_at``) with corrections;
* ``perfis_ativos`` - provider calls, each a JSON document from symbol to a
  profile object or an error text.

Enrichment of a bar: the local calendar date in America/Sao_Paulo, prices
rounded to 2 decimals half away from zero, NULL dividends read as 0.0, the
symbol's previous close (previous bar by instant) and the percent change,
and the sector and industry of the symbol's latest profile fetch.

Scale notes.  Bars are de-duplicated with a grouped ``max_by`` on
(symbol, instant); the bars are hash-partitioned by symbol once, and both
that aggregate and the per-symbol window reuse the partitioning, so the
enrichment shuffles the bars once.  Profiles are aggregated to one row per
symbol before they meet the bars.  Date windows are also stated on the raw
instant, so the Parquet scan skips row groups outside them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.functions.dates import SAO_PAULO, local_date
from lagoa.functions.numbers import parse_locale_number, round_half_up
from lagoa.functions.text import append_suffix
from lagoa.operators import aggregates
from lagoa.operators.dedup import latest_per_key
from lagoa.operators.filters import filter_in, filter_suffix
from lagoa.operators.joins import join_left_using, join_semi
from lagoa.operators.windows import change_runs, highest_so_far_chunked, percent_change, previous_value_chunked, top_k_per_group
from lagoa.sources.documents import profile_rows
from lagoa.storage import save, work_folder
from lagoa.sources.tables import overwrite_merge_schema, overwrite_replace_schema, read_table, write_partitions

LISTING = "listagem_acoes"
BARS = "cotacoes"
PROFILES = "perfis_ativos"
SUFFIX = ".SA"
ORDINARY = "3"
DAYS = 30

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "adjclose", "dividends", "ingested_at"]
QUOTE_COLUMNS = [
    "Ticker",
    "Data",
    "Abertura",
    "Alta",
    "Baixa",
    "Fechamento",
    "Volume",
    "FechamentoAjustado",
    "Dividendos",
    "Fechamento_Anterior",
    "Fechamento_Variacao",
    "sectorDisp",
    "industryDisp",
]
HISTORY_COLUMNS = QUOTE_COLUMNS[:1] + ["instante"] + QUOTE_COLUMNS[1:]

# ---------------------------------------------------------------- listing


def ticker_universe(listing: DataFrame, ending: str = ORDINARY, suffix: str = SUFFIX) -> DataFrame:
    """Listing rows whose ticker ends with ``ending`` exactly (no trimming),
    with the exchange suffix appended; repeated tickers stay repeated."""
    return filter_suffix(listing, "ticker", ending).withColumn("ticker", append_suffix("ticker", suffix))


def universe_symbols(listing: DataFrame, ending: str = ORDINARY, suffix: str = SUFFIX) -> DataFrame:
    return ticker_universe(listing, ending, suffix).select(F.col("ticker").alias("symbol")).distinct()


def listing_typed(listing: DataFrame) -> DataFrame:
    """The listing's Brazilian-format figures as numbers."""
    return listing.select(
        "ticker",
        "empresa",
        parse_locale_number("negocios", "decimal(38,0)").try_cast("bigint").alias("negocios"),
        parse_locale_number("ultima_rs").alias("ultima"),
        parse_locale_number("variacao").alias("variacao"),
    )


def listing_duplicate_tickers(listing: DataFrame) -> DataFrame:
    """Tickers on two or more listing rows, with the number of distinct
    figure combinations (1 means exact repeats).  Two grouped aggregates, so
    a ticker repeated many times is combined map-side."""
    figures = ["empresa", "negocios", "ultima_rs", "variacao"]
    per_variant = (
        listing.filter(F.col("ticker").isNotNull()).groupBy("ticker", *figures).agg(F.count(F.lit(1)).alias("_n"))
    )
    per_ticker = per_variant.groupBy("ticker").agg(
        F.sum("_n").alias("linhas"), F.count(F.lit(1)).alias("variantes")
    )
    return per_ticker.filter(F.col("linhas") >= 2)


# ---------------------------------------------------------------- profiles


def profile_entries(profiles: DataFrame) -> DataFrame:
    """One row per (fetch, symbol): fetch_id, fetched_at, Ticker, sectorDisp,
    industryDisp."""
    return profile_rows(profiles.filter(F.col("payload").isNotNull()), keep=["fetch_id", "fetched_at"])


def ticker_sectors(profiles: DataFrame) -> DataFrame:
    """Sector and industry of each symbol's latest fetch (greatest fetched_at,
    then fetch_id).  An older fetch never fills a gap of the latest one."""
    latest = profile_entries(profiles).groupBy("Ticker").agg(
        F.max_by(F.struct("sectorDisp", "industryDisp"), F.struct("fetched_at", "fetch_id")).alias("_p")
    )
    return latest.select("Ticker", "_p.sectorDisp", "_p.industryDisp")


def sector_versions(entries: DataFrame) -> DataFrame:
    """Validity intervals from profile entries: a new version starts only when a
    fetch changes the (sector, industry) pair (NULL equal to NULL)."""
    runs = change_runs(
        entries, "Ticker", ["fetched_at", "fetch_id"], ["sectorDisp", "industryDisp"], "valido_de", "valido_ate", "atual"
    )
    return runs.select("Ticker", "sectorDisp", "industryDisp", "valido_de", "valido_ate", "atual")


def ticker_sector_history(profiles: DataFrame) -> DataFrame:
    """Validity intervals of each symbol's sector and industry, built at once."""
    return sector_versions(profile_entries(profiles))


# ---------------------------------------------------------------- bars


# Bars are grouped into blocks of 32 days of their instant: the per-symbol
# steps run per (symbol, block), so no task holds more than one symbol-block.
BLOCK = "_bloco"
_BLOCK_MICROS = 32 * 86_400_000_000


def time_block(c: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(c)) / F.lit(_BLOCK_MICROS))


def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, instant): the latest delivery wins and exact
    repeats collapse.  Bars are hash-partitioned once by (symbol, block); the
    de-duplication and the later per-symbol steps reuse that partitioning."""
    blocked = bars.withColumn(BLOCK, time_block("date")).repartition("symbol", BLOCK)
    return latest_per_key(blocked, ["symbol", BLOCK, "date"], ["ingested_at"])


def bar_problem() -> F.Column:
    """Why a bar is invalid, or NULL when it is valid."""
    return F.when(F.col("close").isNull(), F.lit("fechamento_nulo")).when(
        F.col("close") <= 0, F.lit("fechamento_nao_positivo")
    ).when(F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low")), F.lit("maxima_menor_que_minima"))


def bars_clean(bars: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` over the latest delivery of every bar.

    With ``materialize`` the kept bars are saved once to shared storage, so
    writing both outputs does not repeat the scan and shuffle.
    """
    kept = latest_per_key(bars, ["symbol", "date"], ["ingested_at"]).withColumn("motivo", bar_problem())
    if materialize:
        kept = save(kept, work_folder(bars.sparkSession, "bars"), "kept")
    valid = kept.filter(F.col("motivo").isNull()).select(*BAR_COLUMNS)
    quarantine = kept.filter(F.col("motivo").isNotNull())
    return valid, quarantine


def instant_window(as_of: dt.date, days: int) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants that surely enclose local dates in (as_of - days, as_of]
    for any zone (offsets stay within a day), for scan pruning."""
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(as_of + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
    return start, end


def quote_values(bars: DataFrame, zone: str | None = SAO_PAULO) -> DataFrame:
    """Bars as quote rows before the per-symbol steps: local date, rounded
    prices, NULL dividends as 0.0."""
    return bars.select(
        F.col("symbol").alias("Ticker"),
        F.col("date").alias("instante"),
        local_date("date", zone).alias("Data"),
        round_half_up("open").alias("Abertura"),
        round_half_up("high").alias("Alta"),
        round_half_up("low").alias("Baixa"),
        round_half_up("close").alias("Fechamento"),
        F.col("volume").alias("Volume"),
        round_half_up("adjclose").alias("FechamentoAjustado"),
        round_half_up(F.coalesce(F.col("dividends"), F.lit(0.0))).alias("Dividendos"),
        F.col("ingested_at").alias("entregue_em"),
        *([F.col(BLOCK)] if BLOCK in bars.columns else []),
    )


def with_previous_close(quotes: DataFrame) -> DataFrame:
    """Previous close of the symbol (previous row by instant) and the change."""
    blocked = quotes if BLOCK in quotes.columns else quotes.withColumn(BLOCK, time_block("instante"))
    prev = previous_value_chunked(blocked, "Ticker", "instante", "Fechamento", "Fechamento_Anterior", BLOCK)
    return prev.withColumn("Fechamento_Variacao", percent_change("Fechamento", "Fechamento_Anterior")).drop(BLOCK)


def enrich(bars: DataFrame, sectors: DataFrame, zone: str | None = SAO_PAULO, as_of: dt.date | None = None, days: int = DAYS) -> DataFrame:
    """The enrichment of bars (already restricted to the wanted symbols):
    latest delivery per instant, optional local-date window, previous close,
    change and sector.  Keeps ``instante`` and ``entregue_em``."""
    if as_of is not None:
        start, end = instant_window(as_of, days)
        bars = bars.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    quotes = quote_values(latest_bars(bars), zone)
    if as_of is not None:
        low = F.date_sub(F.lit(as_of), days)
        quotes = quotes.filter((F.col("Data") > low) & (F.col("Data") <= F.lit(as_of)))
    return join_left_using(with_previous_close(quotes), sectors, "Ticker")


def latest_local_date(bars: DataFrame, zone: str = SAO_PAULO) -> dt.date:
    """The local date of the newest landed bar (one small aggregate)."""
    return bars.agg(F.max(local_date("date", zone))).first()[0]


def enriched_quotes(
    listing: DataFrame,
    bars: DataFrame,
    profiles: DataFrame,
    as_of: dt.date | None = None,
    days: int = DAYS,
    zone: str = SAO_PAULO,
    keep_instant: bool = False,
) -> DataFrame:
    """Recent bars of listed ordinary shares, enriched.  ``as_of`` defaults to
    the local date of the newest landed bar."""
    if as_of is None:
        as_of = latest_local_date(bars, zone)
    chosen = join_semi(bars, universe_symbols(listing), "symbol", "symbol")
    out = enrich(chosen, ticker_sectors(profiles), zone, as_of, days)
    return out.select(*(HISTORY_COLUMNS if keep_instant else QUOTE_COLUMNS))


def write_enriched_quotes(df: DataFrame, table: str = "cotacoes_tickers") -> DataFrame:
    """Replace the table's rows; its schema becomes old columns plus new ones."""
    overwrite_merge_schema(df, table)
    return df.sparkSession.table(table)


def quotes_full_history(bars: DataFrame, profiles: DataFrame, zone: str = SAO_PAULO, keep_delivery: bool = False) -> DataFrame:
    """The enrichment over every symbol and date, keyed by (Ticker, instante)."""
    out = enrich(bars, ticker_sectors(profiles), zone)
    return out.select(*HISTORY_COLUMNS, *(["entregue_em"] if keep_delivery else []))


def daily_top_movers(history: DataFrame, k: int = 5) -> DataFrame:
    """Per local date the ``k`` largest rises ('alta') and falls ('baixa') in
    closing price, ties to the smaller ticker.  Each row is tagged once per
    direction and one group limit ranks both, pre-limited before the shuffle."""
    last_of_day = latest_per_key(history.select("Ticker", "Data", "instante", "Fechamento_Variacao"), ["Ticker", "Data"], ["instante"])
    rows = last_of_day.filter(F.col("Fechamento_Variacao").isNotNull())
    sides = F.explode(
        F.array(
            F.struct(F.lit("alta").alias("sentido"), F.col("Fechamento_Variacao").alias("_k")),
            F.struct(F.lit("baixa").alias("sentido"), (-F.col("Fechamento_Variacao")).alias("_k")),
        )
    )
    tagged = rows.select("Data", "Ticker", "Fechamento_Variacao", sides.alias("_s")).select(
        "Data", "Ticker", "Fechamento_Variacao", "_s.sentido", "_s._k"
    )
    ranked = top_k_per_group(tagged, ["Data", "sentido"], [F.col("_k").desc(), F.col("Ticker").asc()], k, "posicao")
    return ranked.select("Data", "sentido", F.col("posicao").cast("int"), "Ticker", "Fechamento_Variacao")


def sector_daily_change(history: DataFrame) -> DataFrame:
    return history.groupBy("sectorDisp", "Data").agg(
        F.count(F.lit(1)).alias("barras"),
        F.avg("Fechamento_Variacao").alias("variacao_media"),
        F.sum("Volume").alias("volume_total"),
    )


def approx_change_percentiles(history: DataFrame, accuracy: int = aggregates.DEFAULT_ACCURACY) -> DataFrame:
    return aggregates.approx_quantiles(history, ["sectorDisp"], "Fechamento_Variacao", {"p50": 0.5, "p90": 0.9}, accuracy)


def quotes_monthly_bars(bars: DataFrame, zone: str = SAO_PAULO) -> DataFrame:
    """Monthly bars per symbol (months of the local date), from the latest
    delivery of every daily bar; values are not rounded."""
    latest = latest_bars(bars).withColumn("mes", F.trunc(local_date("date", zone), "month"))
    return latest.groupBy("symbol", "mes").agg(
        F.min_by("open", "date").alias("abertura"),
        F.max("high").alias("maxima"),
        F.min("low").alias("minima"),
        F.max_by("close", "date").alias("fechamento"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("barras"),
    )


def ticker_period_return(quotes_with_instant: DataFrame) -> DataFrame:
    """Per ticker over the enriched window: first and last close by instant,
    percent return, lowest low, highest high and trading days."""
    agg = quotes_with_instant.groupBy("Ticker").agg(
        F.min_by("Fechamento", "instante").alias("fechamento_inicial"),
        F.max_by("Fechamento", "instante").alias("fechamento_final"),
        F.min("Baixa").alias("minima"),
        F.max("Alta").alias("maxima"),
        F.count_distinct("Data").alias("pregoes"),
    )
    return agg.select(
        "Ticker",
        "fechamento_inicial",
        "fechamento_final",
        percent_change("fechamento_final", "fechamento_inicial").alias("retorno_pct"),
        "minima",
        "maxima",
        "pregoes",
    )


def universe_coverage(listing: DataFrame, bars: DataFrame) -> DataFrame:
    """Selected symbols against quoted symbols: bar count and first and last
    instant per symbol in either set.  Bars are aggregated per symbol before
    the (full outer) join, so only one row per symbol meets the selection."""
    selected = universe_symbols(listing).withColumn("listado", F.lit(True))
    quoted = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("barras"), F.min("date").alias("primeira"), F.max("date").alias("ultima")
    )
    joined = selected.join(quoted, "symbol", "full")
    return joined.select(
        "symbol",
        F.coalesce("listado", F.lit(False)).alias("listado"),
        F.coalesce("barras", F.lit(0)).cast("bigint").alias("barras"),
        "primeira",
        "ultima",
    )


TRADING_DAYS = 252


def daily_returns(bars: DataFrame, zone: str = SAO_PAULO) -> DataFrame:
    """The last valid close of each symbol and local date, and ``r``, its change from
    the symbol's close before (NULL on the first day)."""
    valid, _ = bars_clean(bars)
    daily = valid.groupBy("symbol", local_date("date", zone).alias("Data")).agg(F.max_by("close", "date").alias("close"))
    daily = daily.withColumn(BLOCK, F.floor(F.unix_date("Data") / 32))
    daily = previous_value_chunked(daily, "symbol", "Data", "close", "_anterior", BLOCK)
    return daily.select("symbol", "Data", "close", (F.col("close") / F.col("_anterior") - 1).alias("r"), BLOCK)


def ticker_risk_profile(bars: DataFrame, zone: str = SAO_PAULO) -> DataFrame:
    """Volatility a year, beta against the mean return of all symbols, and deepest
    fall from a peak, per symbol over its whole history of valid bars.

    The last bar of each local date counts.  Steps that follow a symbol through
    time run in blocks of dates; the market has one row per date."""
    daily = highest_so_far_chunked(daily_returns(bars, zone), "symbol", "Data", "close", "_pico", BLOCK)
    daily = daily.select("symbol", "Data", "r", (1 - F.col("close") / F.col("_pico")).alias("_queda"))
    # Both the market and the symbols read these rows.
    daily = save(daily, work_folder(bars.sparkSession, "risk"), "returns")
    market = daily.groupBy("Data").agg(F.avg("r").alias("_m"))
    m = F.when(F.col("r").isNotNull(), F.col("_m"))
    enough = F.count("r") >= 2
    return daily.join(market, "Data").groupBy(F.col("symbol").alias("Ticker")).agg(
        F.count("r").alias("retornos"),
        F.when(enough, F.stddev_samp("r") * math.sqrt(TRADING_DAYS)).alias("volatilidade"),
        F.when(enough & (F.min(m) < F.max(m)), F.covar_pop("r", m) / F.var_pop(m)).alias("beta"),
        F.max("_queda").alias("queda_maxima"),
    )


def filter_watchlist(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Bars of a short list of symbols (an IN filter pushed into the scan)."""
    return filter_in(bars, "symbol", symbols)


# ---------------------------------------------------------------- merge


#: Parts that the sector history table consists of; a symbol always lies in the same one.
_HISTORY_PARTS = 8


def _in_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("parte", F.pmod(F.xxhash64("Ticker"), F.lit(_HISTORY_PARTS)).cast("int"))


def _same_parts(rows: DataFrame) -> Column:
    """Whether a row's part is one of those that ``rows`` lie in; files of others are skipped."""
    return F.col("parte").isin([r.parte for r in rows.select("parte").distinct().collect()])


def merge_sector_history(spark: SparkSession, table: str, new_profiles: DataFrame) -> DataFrame:
    """Merge new profile fetches into the sector history table and return the history.

    Versions alone can't tell where a fetch that arrives late splits them, so the
    fetches are kept beside the history, in ``<table>_consultas``.  The symbols that
    the new fetches mention get their versions from all their fetches; other
    symbols' rows stay as they are.  A fetch merged before changes nothing.

    Both tables are partitioned by a hash of the symbol, and only partitions with new
    fetches are read and rewritten.
    """
    folder, fetched = work_folder(spark, "sector-history"), f"{table}_consultas"
    seen, history = (spark.table(name) if spark.catalog.tableExists(name) else None for name in (fetched, table))
    columns = ["Ticker", "sectorDisp", "industryDisp", "fetched_at", "fetch_id", "parte"]
    new = save(_in_parts(profile_entries(new_profiles)).select(*columns), folder, "delivered")
    if seen is not None:
        new = save(new.join(seen.filter(_same_parts(new)), ["Ticker", "fetch_id"], "left_anti").select(*columns), folder, "new")
    if history is not None and new.isEmpty():
        return history.drop("parte")
    here, touched = _same_parts(new), new.select("Ticker").distinct()
    entries = new
    if seen is not None:
        entries = new.unionByName(seen if history is None else join_semi(seen.filter(here), touched, "Ticker", "Ticker"))
    versions = _in_parts(sector_versions(entries))
    if history is not None:
        versions = versions.unionByName(history.filter(here).join(touched, "Ticker", "left_anti"))
    # The table is an input too, so its new partitions are complete before they replace the old ones.
    versions = save(versions, folder, "versions")
    write_partitions(versions.repartition("parte"), table, "parte")
    # Fetches count as merged only now: a merge that stops before this is done again in full.
    if seen is not None:
        new.repartition("parte").write.insertInto(fetched)
    else:
        overwrite_replace_schema(new.repartition("parte"), fetched, partition_by=["parte"])
    return spark.table(table).drop("parte")


def write_quotes_table(history_with_delivery: DataFrame, table: str) -> DataFrame:
    """Create (replace) the quotes table, partitioned by month of the local date.

    The table keeps ``entregue_em`` (when the bar was delivered) so a later
    merge can tell whether a delivered bar is newer than the stored one.
    """
    out = history_with_delivery.withColumn("mes", F.trunc("Data", "month"))
    overwrite_replace_schema(out, table, partition_by=["mes"], dynamic_partitions=True)
    return out.sparkSession.table(table)


def _affected_months(ends: DataFrame, fresh: DataFrame) -> list[dt.date]:
    """Months that hold delivered bars, and those where a symbol's next bar follows
    them: its previous close may change."""
    delivered = fresh.select("Ticker", "mes", F.lit(True).alias("_novo")).distinct()
    known = ends.select("Ticker", "mes").join(delivered, ["Ticker", "mes"], "full")
    after = F.lag("_novo").over(Window.partitionBy("Ticker").orderBy("mes"))
    return [r.mes for r in known.withColumn("_depois", after).filter("_novo or _depois").select("mes").distinct().collect()]


def _digest(columns: Sequence[str]) -> Column:
    """A number that is equal for rows with equal ``columns``."""
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns))


def _month_sums(rows: DataFrame) -> DataFrame:
    """Each month's sum of the rows' digests, as they are and as they were stored
    before; the two are equal if no row is new or changed."""
    sums = (F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("_agora", "_antes"))
    return rows.groupBy("mes").agg(*sums)


def merge_quotes(spark: SparkSession, table: str, delivery: DataFrame, profiles: DataFrame, zone: str = SAO_PAULO) -> int:
    """Merge a delivery of raw bars into the quotes table by (Ticker, instante).

    A delivered bar replaces the stored row when it is newer (greater
    delivery instant) and is inserted when new.  Previous close and change are
    recomputed for the symbols that the delivery touches, in the months that it
    can affect; of other months only each symbol's last close is read.  Only
    month partitions holding changed rows are rewritten (dynamic partition
    overwrite).  Merging the same delivery again changes nothing.  Rows of other
    months keep the sector that they were written with.  Returns the number of
    rows written.
    """
    written, rows_written = Observation(), F.count(F.lit(1)).alias("n")
    if not spark.catalog.tableExists(table):
        write_quotes_table(quotes_full_history(delivery, profiles, zone, keep_delivery=True).observe(written, rows_written), table)
        return written.get["n"]
    stored, folder = spark.table(table), work_folder(spark, "quotes-merge")
    fresh = quote_values(latest_per_key(delivery, ["symbol", "date"], ["ingested_at"]), zone)
    fresh = save(fresh.withColumn("mes", F.trunc("Data", "month")), folder, "delivered")
    touched = save(fresh.select("Ticker").distinct(), folder, "symbols")
    ends = join_semi(stored, touched, "Ticker", "Ticker").groupBy("Ticker", "mes")
    ends = save(ends.agg(F.max("instante").alias("instante"), F.max_by("Fechamento", "instante").alias("Fechamento")), folder, "month-ends")
    months = _affected_months(ends, fresh)

    # Stored rows bring a digest of all their columns, so what changed shows without reading them again.
    old = join_semi(stored.filter(F.col("mes").isin(months)), touched, "Ticker", "Ticker")
    old = old.select(*fresh.columns, _digest(stored.columns).alias("_antes"))
    rows = old.unionByName(fresh, allowMissingColumns=True).unionByName(ends.filter(~F.col("mes").isin(months)), allowMissingColumns=True)
    blocked = rows.withColumn(BLOCK, time_block("instante")).repartition("Ticker", BLOCK)
    # Of a bar that is delivered again as it is, the stored row is kept: it has a digest.
    winners = with_previous_close(latest_per_key(blocked, ["Ticker", BLOCK, "instante"], ["entregue_em", "_antes"]))
    recomputed = join_left_using(winners.filter(F.col("mes").isin(months)), ticker_sectors(profiles), "Ticker")
    recomputed = save(recomputed.select(*stored.columns, "_antes", _digest(stored.columns).alias("_agora")), folder, "recomputed")
    changed = [r.mes for r in _month_sums(recomputed).filter(~F.col("_agora").eqNullSafe(F.col("_antes"))).select("mes").collect()]
    if not changed:
        return 0
    others = stored.filter(F.col("mes").isin(changed)).join(touched, "Ticker", "left_anti").select(*stored.columns)
    rewrite = others.unionByName(recomputed.filter(F.col("mes").isin(changed)).select(*stored.columns))
    # The table is an input too.  Spark completes all new partitions beside it before they replace the old ones.
    rewrite.observe(written, rows_written).write.insertInto(table, overwrite=True)
    return written.get["n"]


# ---------------------------------------------------------------- jobs


def _market(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, LISTING),
        read_table(spark, data_dir, BARS),
        read_table(spark, data_dir, PROFILES),
    )


def listing_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_typed(read_table(spark, data_dir, LISTING))


def parse_locale_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_typed_job(spark, data_dir)


def ticker_risk_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_risk_profile(read_table(spark, data_dir, BARS))


def listing_duplicate_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_duplicate_tickers(read_table(spark, data_dir, LISTING))


def ticker_sectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_sectors(read_table(spark, data_dir, PROFILES))


def profile_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_entries(read_table(spark, data_dir, PROFILES))


def bars_clean_job(spark: SparkSession, data_dir: str, quarantine_table: str = "cotacoes_quarentena") -> DataFrame:
    valid, quarantine = bars_clean(read_table(spark, data_dir, BARS), materialize=True)
    overwrite_replace_schema(quarantine, quarantine_table)
    return valid


def quotes_full_history_job(spark: SparkSession, data_dir: str, table: str = "cotacoes_historico") -> DataFrame:
    _, bars, profiles = _market(spark, data_dir)
    overwrite_replace_schema(quotes_full_history(bars, profiles), table)
    return spark.table(table)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bars, profiles = _market(spark, data_dir)
    return quotes_full_history(bars, profiles)


def daily_top_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_top_movers(_history(spark, data_dir))


def sector_daily_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_daily_change(_history(spark, data_dir))


def approx_change_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_change_percentiles(_history(spark, data_dir))


def quotes_monthly_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes_monthly_bars(read_table(spark, data_dir, BARS))


def ticker_period_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listing, bars, profiles = _market(spark, data_dir)
    return ticker_period_return(enriched_quotes(listing, bars, profiles, keep_instant=True))


def universe_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listing, bars, _ = _market(spark, data_dir)
    return universe_coverage(listing, bars)


def filter_watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the three symbols with the largest traded volume."""
    bars = read_table(spark, data_dir, BARS)
    volume = bars.groupBy("symbol").agg(F.sum("volume").alias("total"))
    top = volume.orderBy(F.col("total").desc_nulls_last(), "symbol").limit(3).collect()
    return filter_watchlist(bars, [r.symbol for r in top])


def join_semi_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars of the selected ordinary shares (no date window)."""
    listing, bars, _ = _market(spark, data_dir)
    return join_semi(bars, universe_symbols(listing), "symbol", "symbol")


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 local days of bars (latest delivery) of the selected
    symbols: one row per symbol and instant."""
    listing, bars, _ = _market(spark, data_dir)
    as_of = latest_local_date(bars)
    start, end = instant_window(as_of, DAYS)
    chosen = join_semi(bars, universe_symbols(listing), "symbol", "symbol").filter(
        (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    )
    latest = latest_bars(chosen)
    d = local_date("date")
    return latest.filter((d > F.date_sub(F.lit(as_of), DAYS)) & (d <= F.lit(as_of))).select(*BAR_COLUMNS)


def append_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = read_table(spark, data_dir, LISTING)
    return listing.select("ticker", append_suffix("ticker", SUFFIX).alias("symbol"))


def filter_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_suffix(read_table(spark, data_dir, LISTING), "ticker", ORDINARY)


def to_local_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = read_table(spark, data_dir, BARS)
    return bars.select("symbol", "date", local_date("date").alias("Data"))


def to_local_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lagoa.functions.dates import local_time

    bars = read_table(spark, data_dir, BARS)
    return bars.select("symbol", "date", local_time("date").alias("hora_local"))


def to_utc_instant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's São Paulo wall-clock time read back as an instant
    (zoneless values are taken as UTC)."""
    from lagoa.functions.dates import local_time, to_utc_instant

    bars = read_table(spark, data_dir, BARS)
    return bars.select("symbol", "date", to_utc_instant(local_time("date")).alias("instante_utc"))


def round_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = read_table(spark, data_dir, BARS)
    cols = ["open", "high", "low", "close", "adjclose", "dividends"]
    return bars.select("symbol", "date", *[round_half_up(c).alias(c) for c in cols])


def previous_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _history(spark, data_dir)
    return h.select("Ticker", "instante", "Fechamento", "Fechamento_Anterior")


def percent_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _history(spark, data_dir)
    return h.select("Ticker", "instante", "Fechamento_Variacao")


def sort_ascending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quotes in (Ticker, Data, instante) order."""
    from lagoa.operators.ordering import sort_ascending

    h = _history(spark, data_dir).select("Ticker", "Data", "instante", "Fechamento")
    return sort_ascending(h, ["Ticker", "Data", "instante"])


def join_left_using_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed bar's symbol with its sector (NULL when never profiled)."""
    _, bars, profiles = _market(spark, data_dir)
    return join_left_using(bars.select(F.col("symbol").alias("Ticker"), "date"), ticker_sectors(profiles), "Ticker")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the tables registered as views under their own names.
# Rounding goes through the shortest decimal text of the double, as Spark does.


def _r2(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


_LOCAL_DATE = "CAST(timezone('America/Sao_Paulo', {c}) AS DATE)"

_SECTORS_CTE = """
sectors AS (
  SELECT Ticker, sectorDisp, industryDisp FROM (
    SELECT e.key AS Ticker, json_extract_string(e.value, '$.sectorDisp') AS sectorDisp,
           json_extract_string(e.value, '$.industryDisp') AS industryDisp,
           row_number() OVER (PARTITION BY e.key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM (SELECT fetch_id, fetched_at, unnest(map_entries(json_transform(payload, '"MAP(VARCHAR, JSON)"'))) AS e
          FROM perfis_ativos WHERE payload IS NOT NULL))
  WHERE rn = 1)"""

_LATEST_BARS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC) AS rn FROM cotacoes)
  WHERE rn = 1)"""

_QUOTES_CTE = f"""
q AS (
  SELECT symbol AS Ticker, date AS instante, {_LOCAL_DATE.format(c='date')} AS Data,
         {_r2('open')} AS Abertura, {_r2('high')} AS Alta, {_r2('low')} AS Baixa, {_r2('close')} AS Fechamento,
         volume AS Volume, {_r2('adjclose')} AS FechamentoAjustado, {_r2('coalesce(dividends, 0.0)')} AS Dividendos
  FROM latest),
h AS (
  SELECT *, lag(Fechamento) OVER (PARTITION BY Ticker ORDER BY instante) AS Fechamento_Anterior FROM q),
hist AS (
  SELECT h.Ticker, instante, Data, Abertura, Alta, Baixa, Fechamento, Volume, FechamentoAjustado, Dividendos,
         Fechamento_Anterior,
         CASE WHEN Fechamento_Anterior <> 0 THEN {_r2('(Fechamento - Fechamento_Anterior) / Fechamento_Anterior * 100')} END
           AS Fechamento_Variacao,
         s.sectorDisp, s.industryDisp
  FROM h LEFT JOIN sectors s ON h.Ticker = s.Ticker)"""

QUOTES_FULL_HISTORY_SQL = f"WITH {_SECTORS_CTE}, {_LATEST_BARS_CTE}, {_QUOTES_CTE} SELECT * FROM hist"

TICKER_SECTORS_SQL = f"WITH {_SECTORS_CTE} SELECT * FROM sectors"

PROFILE_ROWS_SQL = """
SELECT fetch_id, fetched_at, e.key AS Ticker, json_extract_string(e.value, '$.sectorDisp') AS sectorDisp,
       json_extract_string(e.value, '$.industryDisp') AS industryDisp
FROM (SELECT fetch_id, fetched_at, unnest(map_entries(json_transform(payload, '"MAP(VARCHAR, JSON)"'))) AS e
      FROM perfis_ativos WHERE payload IS NOT NULL)
"""

TICKER_SECTOR_HISTORY_SQL = f"""
WITH e AS ({PROFILE_ROWS_SQL}),
m AS (SELECT *, lag(sectorDisp) OVER w AS ps, lag(industryDisp) OVER w AS pi, row_number() OVER w AS rn
      FROM e WINDOW w AS (PARTITION BY Ticker ORDER BY fetched_at, fetch_id)),
s AS (SELECT * FROM m WHERE rn = 1 OR ps IS DISTINCT FROM sectorDisp OR pi IS DISTINCT FROM industryDisp)
SELECT Ticker, sectorDisp, industryDisp, fetched_at AS valido_de,
       lead(fetched_at) OVER (PARTITION BY Ticker ORDER BY fetched_at, fetch_id) AS valido_ate,
       lead(fetched_at) OVER (PARTITION BY Ticker ORDER BY fetched_at, fetch_id) IS NULL AS atual
FROM s
"""

BARS_CLEAN_SQL = f"""
WITH {_LATEST_BARS_CTE}
SELECT * FROM latest WHERE close IS NOT NULL AND close > 0 AND NOT (high IS NOT NULL AND low IS NOT NULL AND high < low)
"""



TICKER_RISK_PROFILE_SQL = f"""
WITH d AS (SELECT symbol, {_LOCAL_DATE.format(c='date')} AS Data, arg_max(close, date) AS close FROM ({BARS_CLEAN_SQL}) GROUP BY ALL),
r AS (SELECT symbol, Data, close / lag(close) OVER w - 1 AS r, 1 - close / max(close) OVER w AS queda
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY Data)),
m AS (SELECT *, CASE WHEN r IS NOT NULL THEN avg(r) OVER (PARTITION BY Data) END AS m FROM r)
SELECT symbol AS Ticker, count(r) AS retornos, stddev_samp(r) * sqrt(252) AS volatilidade,
       CASE WHEN count(r) >= 2 AND min(m) < max(m) THEN covar_pop(r, m) / var_pop(m) END AS beta, max(queda) AS queda_maxima
FROM m GROUP BY symbol
"""


def _locale_sql(col: str, typ: str) -> str:
    t = f"trim(regexp_replace(trim(regexp_replace(trim({col}), '^R\\$', '')), '%$', ''))"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)*(,[0-9]+)?') "
        f"THEN CAST(replace(replace({t}, '.', ''), ',', '.') AS {typ}) END"
    )


LISTING_TYPED_SQL = f"""
SELECT ticker, empresa, CAST({_locale_sql('negocios', 'DECIMAL(38,0)')} AS BIGINT) AS negocios,
       {_locale_sql('ultima_rs', 'DECIMAL(18,2)')} AS ultima, {_locale_sql('variacao', 'DECIMAL(18,2)')} AS variacao
FROM listagem_acoes
"""

LISTING_DUPLICATE_TICKERS_SQL = """
SELECT ticker, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS variantes FROM (
  SELECT ticker, empresa, negocios, ultima_rs, variacao, count(*) AS n FROM listagem_acoes
  WHERE ticker IS NOT NULL GROUP BY ALL)
GROUP BY ticker HAVING sum(n) >= 2
"""

TICKER_UNIVERSE_SQL = """
SELECT ticker || '.SA' AS ticker, empresa, negocios, ultima_rs, variacao FROM listagem_acoes WHERE suffix(ticker, '3')
"""

_ENRICHED_CTE = f"""
{_SECTORS_CTE},
cutoff AS (SELECT max({_LOCAL_DATE.format(c='date')}) AS d FROM cotacoes),
chosen AS (SELECT * FROM cotacoes WHERE symbol IN (SELECT ticker || '.SA' FROM listagem_acoes WHERE suffix(ticker, '3'))),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC) AS rn FROM chosen)
  WHERE rn = 1 AND {_LOCAL_DATE.format(c='date')} > (SELECT d FROM cutoff) - 30
    AND {_LOCAL_DATE.format(c='date')} <= (SELECT d FROM cutoff)),
{_QUOTES_CTE.strip()}"""

ENRICHED_QUOTES_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT Ticker, Data, Abertura, Alta, Baixa, Fechamento, Volume, FechamentoAjustado, Dividendos,
       Fechamento_Anterior, Fechamento_Variacao, sectorDisp, industryDisp FROM hist
"""

TICKER_PERIOD_RETURN_SQL = f"""
WITH {_ENRICHED_CTE},
g AS (SELECT Ticker, arg_min_null(Fechamento, instante) AS fi, arg_max_null(Fechamento, instante) AS ff,
             min(Baixa) AS minima, max(Alta) AS maxima, count(DISTINCT Data) AS pregoes FROM hist GROUP BY Ticker)
SELECT Ticker, fi AS fechamento_inicial, ff AS fechamento_final,
       CASE WHEN fi <> 0 THEN {_r2('(ff - fi) / fi * 100')} END AS retorno_pct, minima, maxima, pregoes FROM g
"""

DAILY_TOP_MOVERS_SQL = f"""
WITH {_SECTORS_CTE}, {_LATEST_BARS_CTE}, {_QUOTES_CTE},
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Ticker, Data ORDER BY instante DESC) AS k FROM hist)
      WHERE k = 1 AND Fechamento_Variacao IS NOT NULL),
r AS (SELECT Data, 'alta' AS sentido, row_number() OVER (PARTITION BY Data ORDER BY Fechamento_Variacao DESC, Ticker) AS posicao,
             Ticker, Fechamento_Variacao FROM d
      UNION ALL
      SELECT Data, 'baixa', row_number() OVER (PARTITION BY Data ORDER BY Fechamento_Variacao ASC, Ticker),
             Ticker, Fechamento_Variacao FROM d)
SELECT Data, sentido, CAST(posicao AS INTEGER) AS posicao, Ticker, Fechamento_Variacao FROM r WHERE posicao <= 5
"""

SECTOR_DAILY_CHANGE_SQL = f"""
WITH {_SECTORS_CTE}, {_LATEST_BARS_CTE}, {_QUOTES_CTE}
SELECT sectorDisp, Data, count(*) AS barras, avg(Fechamento_Variacao) AS variacao_media,
       CAST(sum(Volume) AS BIGINT) AS volume_total
FROM hist GROUP BY sectorDisp, Data
"""

QUOTES_MONTHLY_BARS_SQL = f"""
WITH {_LATEST_BARS_CTE}
SELECT symbol, CAST(date_trunc('month', {_LOCAL_DATE.format(c='date')}) AS DATE) AS mes,
       arg_min_null(open, date) AS abertura, max(high) AS maxima, min(low) AS minima, arg_max_null(close, date) AS fechamento,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS barras
FROM latest GROUP BY ALL
"""

UNIVERSE_COVERAGE_SQL = """
WITH sel AS (SELECT DISTINCT ticker || '.SA' AS symbol FROM listagem_acoes WHERE suffix(ticker, '3')),
quo AS (SELECT symbol, count(*) AS barras, min(date) AS primeira, max(date) AS ultima FROM cotacoes GROUP BY symbol)
SELECT coalesce(sel.symbol, quo.symbol) AS symbol, sel.symbol IS NOT NULL AS listado,
       CAST(coalesce(barras, 0) AS BIGINT) AS barras, primeira, ultima
FROM sel FULL JOIN quo ON sel.symbol = quo.symbol
"""

FILTER_WATCHLIST_SQL = """
SELECT * FROM cotacoes WHERE symbol IN (
  SELECT symbol FROM cotacoes GROUP BY symbol ORDER BY sum(volume) DESC NULLS LAST, symbol LIMIT 3)
"""

JOIN_SEMI_SYMBOLS_SQL = """
SELECT * FROM cotacoes WHERE symbol IN (SELECT ticker || '.SA' FROM listagem_acoes WHERE suffix(ticker, '3'))
"""

APPEND_SUFFIX_SQL = "SELECT ticker, ticker || '.SA' AS symbol FROM listagem_acoes"

FILTER_SUFFIX_SQL = "SELECT * FROM listagem_acoes WHERE suffix(ticker, '3')"

TO_LOCAL_DATE_SQL = f"SELECT symbol, date, {_LOCAL_DATE.format(c='date')} AS Data FROM cotacoes"

TO_LOCAL_TIME_SQL = "SELECT symbol, date, timezone('America/Sao_Paulo', date) AS hora_local FROM cotacoes"

ROUND_COLUMNS_SQL = f"""
SELECT symbol, date, {_r2('open')} AS open, {_r2('high')} AS high, {_r2('low')} AS low, {_r2('close')} AS close,
       {_r2('adjclose')} AS adjclose, {_r2('dividends')} AS dividends FROM cotacoes
"""

PREVIOUS_VALUE_SQL = f"""
WITH {_SECTORS_CTE}, {_LATEST_BARS_CTE}, {_QUOTES_CTE}
SELECT Ticker, instante, Fechamento, Fechamento_Anterior FROM hist
"""

PERCENT_CHANGE_SQL = f"""
WITH {_SECTORS_CTE}, {_LATEST_BARS_CTE}, {_QUOTES_CTE}
SELECT Ticker, instante, Fechamento_Variacao FROM hist
"""

SORT_ASCENDING_SQL = f"""
WITH {_SECTORS_CTE}, {_LATEST_BARS_CTE}, {_QUOTES_CTE}
SELECT Ticker, Data, instante, Fechamento FROM hist ORDER BY Ticker, Data, instante
"""

JOIN_LEFT_USING_SQL = f"""
WITH {_SECTORS_CTE}
SELECT c.symbol AS Ticker, c.date, s.sectorDisp, s.industryDisp FROM cotacoes c LEFT JOIN sectors s ON c.symbol = s.Ticker
"""

PRICE_HISTORY_SQL = f"""
WITH cutoff AS (SELECT max({_LOCAL_DATE.format(c='date')}) AS d FROM cotacoes),
chosen AS (SELECT * FROM cotacoes WHERE symbol IN (SELECT ticker || '.SA' FROM listagem_acoes WHERE suffix(ticker, '3'))),
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC) AS rn FROM chosen) WHERE rn = 1)
SELECT * FROM latest WHERE {_LOCAL_DATE.format(c='date')} > (SELECT d FROM cutoff) - 30
  AND {_LOCAL_DATE.format(c='date')} <= (SELECT d FROM cutoff)
"""

PARSE_LOCALE_NUMBERS_SQL = LISTING_TYPED_SQL

TO_UTC_INSTANT_SQL = "SELECT symbol, date, timezone('UTC', timezone('America/Sao_Paulo', date)) AS instante_utc FROM cotacoes"
