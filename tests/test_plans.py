"""Physical plans: filters reach the Parquet scan, only needed columns are
read, top-k per group is limited before the shuffle, and no row-at-a-time
Python runs in the jobs."""

import pytest

from lagoa.plans import catalog, census, market, store
from tests.helpers import data_dir, plan_text


def test_municipality_filter_and_columns_reach_the_scan(spark):
    plan = plan_text(census.demand_by_district_job(spark, data_dir("sf0.001")))
    assert "EqualTo(NM_MUN,Águas Claras do Sertão)" in plan
    assert "ReadSchema: struct<NM_MUN:string,NM_DIST:string,v0001:string>" in plan


def test_quote_window_is_pushed_to_the_scan(spark):
    listing, bars, profiles = market._market(spark, data_dir("sf0.001"))
    plan = plan_text(market.enriched_quotes(listing, bars, profiles))
    assert "GreaterThanOrEqual(date," in plan and "LessThan(date," in plan
    assert "StringEndsWith(ticker,3)" in plan


def test_top_movers_limit_before_shuffle(spark):
    plan = plan_text(market.daily_top_movers_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        catalog.product_category_join_job,
        catalog.category_price_stats_job,
        census.demand_all_levels_job,
        census.census_level_lists_job,
        store.purchases_typed_job,
        market.quotes_full_history_job,
        market.ticker_sectors_job,
    ],
)
def test_no_python_in_the_plan(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [
        market.quotes_full_history_job,
        market.daily_top_movers_job,
        catalog.product_price_changes_job,
        census.demand_by_municipality_job,
        census.municipality_name_variants_job,
    ],
)
def test_no_step_collapses_to_one_partition(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
