"""Market metric tests that supplement the reference SQL: non-default parameters, block sizes and brute-force checks."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.comparing import (
    assert_rows_equal,
    assert_matches_table,
    to_sorted_rows,
    query_with_shared_sql,
    run_reference_sql,
)
from tests.rows import at, make_fact, make_df, format_source_timestamp
from ticklake.functions.clock import MINUTE
from ticklake.market import as_of, comovement, overview, paths, smoothing
from ticklake.operators.correlation import find_top_correlated_peers
from ticklake.schemas import FACT_SCHEMA
from ticklake.sources.tables import FACTS, read_table


@pytest.fixture(scope="module")
def facts(spark, awkward_dir):
    return read_table(spark, awkward_dir, FACTS)


def test_peers_and_groups_are_independent_of_block_size(facts, awkward_dir):
    assert_matches_table(
        comovement.correlated_peers(facts, block_size=2),
        run_reference_sql("correlated_peers", awkward_dir),
    )
    assert_matches_table(
        comovement.comovement_groups(facts, block_size=3),
        run_reference_sql("comovement_groups", awkward_dir),
    )


def test_block_tiling_and_tile_pruning_do_not_change_peers(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(60, 30))
    points_df = spark.createDataFrame(
        [
            (
                f"s{row:02d}",
                date(2026, 1, 1) + timedelta(days=day + 100 * (row % 2)),
                float(value),
            )
            for (row, day), value in np.ndenumerate(values)
        ],
        "id string, day date, value double",
    )
    correlations = np.corrcoef(values)
    top_peers = {
        row: max(set(range(row % 2, 60, 2)) - {row}, key=correlations[row].item)
        for row in range(60)
    }
    assert_rows_equal(
        find_top_correlated_peers(points_df, peers=1, min_days=20, block_size=3).select(
            "id", "peer_id", "correlation"
        ),
        [
            (f"s{row:02d}", f"s{peer:02d}", correlations[row, peer])
            for row, peer in top_peers.items()
        ],
    )


@pytest.mark.parametrize("days", [1, 33, 900])
def test_matrix_free_leading_eigenpair_matches_numpy(days):
    z = np.random.default_rng(days).normal(size=(1000, days))
    eigenvalue, eigenvector = comovement.compute_leading_eigenpair(
        lambda vectors: z.T @ (z @ vectors), days
    )
    expected_values, expected_vectors = np.linalg.eigh(z.T @ z)
    assert eigenvalue == pytest.approx(expected_values[-1], rel=1e-12)
    assert eigenvector * np.sign(
        eigenvector @ expected_vectors[:, -1]
    ) == pytest.approx(expected_vectors[:, -1], abs=1e-7)


def test_series_constant_on_overlapping_days_is_not_a_peer(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=30)
    series_by_id = {
        "short": noise[:10],
        "flat_at_first": [0.1] * 10 + list(noise[10:]),
        "faint_at_first": list(5 + 1e-9 * noise[:10]) + list(noise[10:]),
    }
    points = [
        (series_id, date(2026, 1, 1) + timedelta(days=day), float(value))
        for series_id, series in series_by_id.items()
        for day, value in enumerate(series)
    ]
    peers_df = find_top_correlated_peers(
        spark.createDataFrame(points, "id string, day date, value double"),
        peers=3,
        min_days=10,
    )
    assert_rows_equal(
        peers_df.filter("id = 'short'").select("peer_id", F.round("correlation", 6)),
        [("faint_at_first", 1.0)],
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_market_factor_matches_direct_eigendecomposition(spark, request, data):
    data_dir = request.getfixturevalue(data)
    series_sql = """
        SELECT coin_id, list(day), list(r) FROM log_returns GROUP BY 1 HAVING count(*) >= 20 AND min(r) < max(r)
    """
    coin_series = query_with_shared_sql(series_sql, data_dir)
    all_days = sorted({day for _, days, _ in coin_series for day in days})
    z = np.zeros((len(coin_series), len(all_days)))
    for row, (_, days, returns) in enumerate(coin_series):
        z[row, [all_days.index(day) for day in days]] = (
            returns - np.mean(returns)
        ) / np.std(returns, ddof=1)
    eigenvalues, eigenvectors = np.linalg.eigh(z @ z.T)
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())

    expected = [
        (coin_id, float(loading), float(eigenvalues[-1] / (z**2).sum()))
        for (coin_id, _, _), loading in zip(coin_series, loadings)
    ]
    assert_rows_equal(
        comovement.compute_market_factor(read_table(spark, data_dir, FACTS)), expected
    )


def test_ema_matches_recurrence_for_short_half_life(facts, awkward_dir):
    expected, state_by_coin = [], {}
    for fact_id, coin_id, quoted_at, price in query_with_shared_sql(
        "SELECT fact_id, coin_id, quoted_at, price FROM quotes ORDER BY 3, 1",
        awkward_dir,
    ):
        prev_quoted_at, ema = state_by_coin.get(coin_id, (quoted_at, price))
        weight = 0.5 ** ((quoted_at - prev_quoted_at) / timedelta(hours=1))
        state_by_coin[coin_id] = quoted_at, weight * ema + (1 - weight) * price
        expected.append((fact_id, state_by_coin[coin_id][1]))
    assert_rows_equal(
        smoothing.compute_price_ema(facts, half_life_hours=1).select("fact_id", "ema"),
        expected,
    )


def test_ema_of_constant_price_is_exact(facts):
    assert to_sorted_rows(
        smoothing.compute_price_ema(facts)
        .filter("coin_id = 'PEG'")
        .select("ema")
        .distinct()
    ) == [(0.1,)]


@pytest.mark.parametrize("hours", [1, 3])
def test_short_trailing_range_matches_sql_window_frame(facts, awkward_dir, hours):
    reference_sql = f"""
        SELECT fact_id, max(price) OVER w, min(price) OVER w, count(*) OVER w FROM quotes
        WINDOW w AS (PARTITION BY coin_id ORDER BY epoch_ms(quoted_at) RANGE {hours * 3_600_000 - 1} PRECEDING)
    """
    assert_rows_equal(
        paths.compute_trailing_range(facts, hours).drop(
            "coin_id", "quoted_at", "price"
        ),
        query_with_shared_sql(reference_sql, awkward_dir),
    )


@pytest.mark.parametrize("minutes", [0, 10, 600])
def test_cross_rates_match_range_join_for_any_max_age(facts, awkward_dir, minutes):
    reference_sql = f"""
        SELECT q.fact_id, last(b.price ORDER BY b.quoted_at, b.fact_id)
        FROM quotes q LEFT JOIN quotes b
          ON b.coin_id = 'W1' AND b.quoted_at BETWEEN q.quoted_at - INTERVAL {minutes} MINUTES AND q.quoted_at
        WHERE q.coin_id <> 'W1' GROUP BY 1
    """
    rates_df = as_of.compute_cross_rates(facts, "W1", minutes * MINUTE)
    assert_rows_equal(
        rates_df.select("fact_id", "base_price"),
        query_with_shared_sql(reference_sql, awkward_dir),
    )


def test_drawdown_treats_price_equal_to_peak_as_recovery_not_new_peak(spark):
    prices = [10.0, 9.0, 10.0, 5.0, 7.0, 10.0, 5.0, 12.0]
    facts_df = make_df(
        spark,
        [
            make_fact("A", format_source_timestamp(at(minutes=40 * step)), price)
            for step, price in enumerate(prices)
        ],
        FACT_SCHEMA,
    )
    assert_rows_equal(
        paths.compute_max_drawdown(facts_df),
        [("A", 0.5, at(0), 10.0, at(minutes=120), 5.0, at(minutes=200))],
    )


@pytest.mark.parametrize("max_weight", [0.15, 0.2, 0.5])
def test_capped_weights_sum_to_one(facts, max_weight):
    daily_stats_df = (
        overview.compute_capped_weights(facts, max_weight)
        .groupBy("day")
        .agg(F.sum("weight"), F.max("weight"), count("weight"))
    )
    for _, total_weight, largest_weight, num_coins in to_sorted_rows(daily_stats_df):
        assert total_weight == pytest.approx(1)
        assert largest_weight <= max(max_weight, 1 / num_coins)
