"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from feedwharf.operators.grouping import ROWS_PER_TASK_CONF
from feedwharf.plans.index import discover_jobs
from tests.support import initial_physical_plan, settings

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: initial_physical_plan(JOBS[name](spark, small_data))


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("cars_union_all", 0),
        ("cars_union_by_name", 0),
        ("cars_sample_by_origin", 0),
        ("movies_release_date_repair", 0),
        ("movies_top_profit", 0),
        ("input_manifest_audit", 1),
        ("stocks_price_quantiles", 1),
        ("stocks_monthly_summary", 2),
    ],
)
def test_job_has_expected_shuffle_count(plan_of, name, n_shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == n_shuffles


@pytest.mark.parametrize(
    "name, step",
    [
        ("cars_from_europe", r"PushedFilters: .*EqualTo\(origin,Europe\)"),
        ("cars_usa_powerful", r"ReadSchema: struct<horsepower:bigint,origin:string>"),
        ("movies_good_comedies", r"PushedFilters: .*GreaterThan\(IMDB_Rating"),
        ("movies_total_profit", r"ReadSchema: struct<Title:string(,\w+:bigint){3}>"),
        ("movies_text_expressions", r"PushedFilters: .*GreaterThan\(production_budget"),
        (
            "stocks_parquet_scan",
            r"PushedFilters: .*LessThanOrEqual\(date.*GreaterThan\(price",
        ),
    ],
)
def test_filters_and_projections_are_pushed_down(plan_of, name, step):
    assert re.search(step, plan_of(name))


def test_top_comedies_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of("movies_top_comedies_by_distributor")
    )


def test_daily_trend_aggregates_by_day_before_shuffling_by_symbol(plan_of):
    plan = re.sub(r"#\d+", "", plan_of("stocks_daily_trend"))
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert shuffle_keys[::-1] == ["symbol, date, price", "symbol, date", "symbol"]


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("stocks_daily_trend", 3),
        ("stocks_monthly_summary", 2),
        ("stocks_distinct_rows", 1),
    ],
)
def test_large_input_is_repartitioned_before_aggregation(
    spark, plan_of, name, n_shuffles
):
    with settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        *later_stages, scan_stage = re.split(
            r"\bExchange ", re.sub(r"#\d+", "", plan_of(name))
        )
    assert len(later_stages) == n_shuffles and "Aggregate" not in scan_stage
    assert (
        int(re.match(r"hashpartitioning\(symbol, date, price, (\d+)\)", scan_stage)[1])
        > 50
    )


def test_batch_changes_limits_shuffles_without_broadcast_joins(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of("cars_batch_changes")
    assert len(re.findall(r"\bExchange ", plan)) == 3
    assert "/cars.parquet" not in plan
