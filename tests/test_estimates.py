"""Check that approximate aggregations match exact results within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import coalesce, col, lower, when

from tests.comparing import assert_matches_table, to_sorted_rows, query_with_shared_sql
from ticklake.plans import health, market
from ticklake.quality import sketches
from ticklake.sources.tables import BRONZE_TICKS, read_table


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, sorted_values, quantile, rank_error):
    low, high = (
        sorted_values[
            min(max(math.ceil(round(p * len(sorted_values), 9)), 1), len(sorted_values))
            - 1
        ]
        for p in (quantile - rank_error, quantile + rank_error)
    )
    assert low <= estimate <= high


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT ingest_ts::DATE AS day, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, timestamp))
        FROM usable GROUP BY ROLLUP (day)
    """
    expected = {
        day: counts for day, *counts in query_with_shared_sql(exact_sql, folder)
    }
    actual = {
        day: counts
        for day, *counts in to_sorted_rows(health.approx_distinct_quotes(spark, folder))
    }
    assert actual.keys() == expected.keys()
    for day, (tick_count, *distinct_counts) in expected.items():
        assert actual[day][0] == tick_count
        assert actual[day][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_merged_batch_sketches_match_single_pass_estimates(spark, awkward_dir):
    ticks_df = read_table(spark, awkward_dir, BRONZE_TICKS)
    is_even = col("ingest_seq") % 2 == 0
    sketches_df = sketches.build_daily_sketches(ticks_df.filter(is_even)).union(
        sketches.build_daily_sketches(ticks_df.filter(~is_even))
    )
    assert_matches_table(
        sketches.estimate_distinct_counts(sketches_df),
        sketches.estimate_distinct_counts(sketches.build_daily_sketches(ticks_df)),
    )


def test_lag_percentiles_are_within_half_percent_rank_error(spark, folder):
    exact_sql = """
        SELECT ingest_ts::DATE, list_sort(list((epoch_us(ingest_ts) - epoch_us(quoted_at)) / 1e6))
        FROM timed_bronze GROUP BY 1
    """
    lags_by_day = dict(query_with_shared_sql(exact_sql, folder))
    actual = to_sorted_rows(health.approx_lag_percentiles(spark, folder))
    assert {day: tick_count for day, tick_count, *_ in actual} == {
        day: len(values) for day, values in lags_by_day.items()
    }
    for day, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert_near_quantile(estimate, lags_by_day[day], quantile, 0.005)


def test_price_bands_are_within_one_percent_rank_error(spark, folder):
    exact_sql = "SELECT (coin_id, date_trunc('week', quoted_at)::DATE), list_sort(list(price)) FROM quotes GROUP BY 1"
    prices_by_coin_week = dict(query_with_shared_sql(exact_sql, folder))
    actual = to_sorted_rows(market.approx_price_bands(spark, folder))
    assert {
        (coin_id, week): quote_count for coin_id, week, quote_count, *_ in actual
    } == {key: len(values) for key, values in prices_by_coin_week.items()}
    for coin_id, week, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert_near_quantile(
                estimate, prices_by_coin_week[coin_id, week], quantile, 0.01
            )


def assert_hot_symbols(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= total / 100} <= {
        key for key, _, _ in actual
    }
    for key, estimate, total_ticks in actual:
        assert (
            total_ticks == total
            and exact_counts[key] >= total / 200
            and abs(estimate - exact_counts[key]) <= total / 400
        )


def test_finds_all_hot_symbols(spark, folder):
    exact_counts = dict(
        query_with_shared_sql(
            "SELECT coalesce(lower(symbol), 'unknown'), count(*) FROM bronze GROUP BY 1",
            folder,
        )
    )
    assert_hot_symbols(
        to_sorted_rows(health.approx_hot_symbols(spark, folder)), exact_counts
    )


def test_finds_hot_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    frequent_symbol = (
        when(row_id % 3 == 0, "HOT")
        .when(row_id % 99 == 1, "warm")
        .when(row_id % 249 == 2, "mild")
    )
    symbol = coalesce(frequent_symbol, row_id.cast("string"))
    ticks_df = spark.range(0, 200_000, 1, 8).select(symbol.alias("symbol"))
    exact_counts = dict(
        ticks_df.groupBy(lower("symbol")).count().filter("count > 1").collect()
    )
    exact_counts["all others"] = 200_000 - sum(exact_counts.values())
    actual = to_sorted_rows(sketches.find_hot_symbols(ticks_df))
    assert_hot_symbols(
        [*actual, ("all others", exact_counts["all others"], 200_000)], exact_counts
    )
