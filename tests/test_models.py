"""Evaluate the models on held-out data and on synthetic series with known structure."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.comparing import (
    assert_rows_equal,
    assert_matches_table,
    to_sorted_rows,
    query_with_shared_sql,
)
from tests.rows import at, make_fact, make_df, format_source_timestamp, tick
from ticklake.models import anomalies, direction, forecasts, segments
from ticklake.models.linear import LinearModel, fit_ridge
from ticklake.schemas import BRONZE_TICK_SCHEMA, FACT_SCHEMA
from ticklake.sources.tables import FACTS, read_table

FIRST_TEST_DAY = date(2026, 4, 13)


@pytest.fixture(scope="module")
def facts(spark, sample_dir):
    return read_table(spark, sample_dir, FACTS)


def perturb_facts_from(facts_df, start_day):
    """Scale prices and volumes by a deterministic per-row factor from ``start_day`` onward."""
    factor = when(
        col("timestamp") >= start_day, pmod(F.hash("fact_id"), lit(5)) + 1
    ).otherwise(1)
    return facts_df.withColumns(
        {name: col(name) * factor for name in ("price", "volume_24h_usd")}
    )


def test_volume_forecast_beats_previous_day_baseline(facts, sample_dir):
    result = forecasts.forecast_volume(facts, FIRST_TEST_DAY)
    reference_sql = """
        WITH volumes AS (
            SELECT coin_id, day, ln(volume_24h_usd) AS v FROM closes
            WHERE isfinite(volume_24h_usd) AND volume_24h_usd > 0
        )
        SELECT a.coin_id, a.day, a.v, b.v FROM volumes a JOIN volumes b ON a.coin_id = b.coin_id AND b.day = a.day - 1
        WHERE a.day >= '2026-04-13'
    """
    assert_rows_equal(
        result.rows.drop("forecast"), query_with_shared_sql(reference_sql, sample_dir)
    )
    actual, baseline, forecast = np.array(
        to_sorted_rows(result.rows.select("actual", "baseline", "forecast"))
    ).T
    assert (result.error, result.baseline_error) == pytest.approx(
        [
            np.sqrt(np.mean((actual - predicted) ** 2))
            for predicted in (forecast, baseline)
        ]
    )
    assert result.error <= 0.95 * result.baseline_error


def test_volatility_forecast_beats_median_baseline(facts, sample_dir):
    result = forecasts.forecast_volatility(facts, FIRST_TEST_DAY)
    reference_sql = """
        SELECT a.coin_id, a.day, abs(a.r)
        FROM log_returns a JOIN log_returns b ON a.coin_id = b.coin_id AND b.day BETWEEN a.day - 14 AND a.day - 1
        WHERE a.day >= '2026-04-13' GROUP BY ALL HAVING count(*) >= 5
    """
    assert_rows_equal(
        result.rows.drop("forecast"), query_with_shared_sql(reference_sql, sample_dir)
    )
    [(median,)] = query_with_shared_sql(
        "SELECT median(abs(r)) FROM log_returns WHERE day < '2026-04-13'", sample_dir
    )
    actual, forecast = np.array(
        to_sorted_rows(result.rows.select("actual", "forecast"))
    ).T
    assert (result.error, result.baseline_error) == pytest.approx(
        [np.mean(np.abs(actual - predicted)) for predicted in (forecast, median)]
    )
    assert result.error <= 0.97 * result.baseline_error and forecast.min() >= 0


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volume, forecasts.forecast_volatility]
)
def test_forecast_is_independent_of_future_quotes_and_partitioning(facts, forecast):
    variants = (facts, perturb_facts_from(facts, "2026-04-16").repartition(5))
    assert_matches_table(
        *[
            forecast(df, FIRST_TEST_DAY)
            .rows.filter("day <= '2026-04-16'")
            .select("coin_id", "day", "forecast")
            for df in variants
        ]
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volume, forecasts.forecast_volatility]
)
@pytest.mark.parametrize("first_test_day", [FIRST_TEST_DAY, date(1900, 1, 1)])
def test_forecasts_are_finite_on_edge_cases_and_without_training_data(
    spark, awkward_dir, forecast, first_test_day
):
    values = to_sorted_rows(
        forecast(read_table(spark, awkward_dir, FACTS), first_test_day).rows.select(
            "forecast"
        )
    )
    assert values and all(math.isfinite(value) for value, in values)


@pytest.mark.parametrize(
    "count, expected", [(0, 0.5), (1, 1.25), (9, 1.85), (999, 1.9985)]
)
def test_ridge_fit_moves_from_prior_to_data_as_sample_grows(spark, count, expected):
    train_df = spark.range(count).select(lit(1.0).alias("x"))
    assert fit_ridge(
        train_df, 2 * col("x"), LinearModel({"x": 0.5}), strength=1.0
    ).weights == {"x": expected}


def test_volume_forecast_learns_from_few_training_days(spark):
    rows = [
        make_fact(
            "AAA", format_source_timestamp(at(days=day)), volume_24h_usd=1e5 * 3**day
        )
        for day in range(9)
    ]
    result = forecasts.forecast_volume(
        make_df(spark, rows, FACT_SCHEMA), at(days=7).date()
    )
    assert result.error < result.baseline_error


def test_direction_forecast_trains_on_full_history_unless_window_is_set(spark):
    up_flags = [day < 70 or day % 2 for day in range(30 * 7)]
    log_prices = np.cumsum([0, *(0.01 if is_up else -0.01 for is_up in up_flags)])
    rows = [
        make_fact("AAA", format_source_timestamp(at(days=day)), math.exp(log_price))
        for day, log_price in enumerate(log_prices)
    ]
    examples = direction.build_examples(make_df(spark, rows, FACT_SCHEMA))
    last_monday = at(days=30 * 7).date()
    expanding_fold, rolling_fold = (
        direction.build_folds(examples, weeks)[-1] for weeks in (None, 10)
    )
    assert (
        expanding_fold.monday,
        expanding_fold.known_since,
        rolling_fold.known_since,
    ) == (last_monday, at().date(), at(days=20 * 7).date())
    assert (expanding_fold.base_rate, rolling_fold.base_rate) == pytest.approx(
        (np.mean(up_flags[:-1]), 0.5)
    )


def test_clustering_raises_when_not_converged(facts):
    with pytest.raises(RuntimeError, match="did not converge"):
        segments.cluster_coins(facts, max_passes=1)


def test_direction_forecast_learns_momentum_without_lookahead(spark):
    rng, rows = random.Random(3), []
    for coin_index in range(25):
        log_price = log_return = 0.0
        for day in range(35):
            log_return = 0.7 * log_return + rng.gauss(0, 0.02)
            log_price += log_return
            rows.append(
                make_fact(
                    f"C{coin_index}",
                    format_source_timestamp(at(days=day)),
                    math.exp(log_price),
                )
            )
    facts_df = make_df(spark, rows, FACT_SCHEMA)
    predictions_df = direction.forecast_direction(facts_df)

    overall = (
        direction.backtest(predictions_df).filter("trained_before IS NULL").first()
    )
    assert overall.hit_rate > 0.65 and overall.brier < 0.9 * overall.base_rate_brier
    assert_rows_equal(
        predictions_df.filter("went_up IS NULL").groupBy("day").count(),
        [(at(days=34).date(), 25)],
    )
    variants = (
        predictions_df,
        direction.forecast_direction(perturb_facts_from(facts_df, "2026-05-27")),
    )
    assert_matches_table(
        *[
            df.filter("day < '2026-05-27'").select(
                "coin_id", "day", F.round("probability_up", 6)
            )
            for df in variants
        ]
    )


def test_holdout_scores_only_later_weeks_and_reveals_regime_change(spark):
    def make_quotes(days, trend_days):
        log_prices = np.cumsum(
            [0.01 if day // trend_days % 2 else -0.01 for day in days]
        )
        rows = [
            make_fact(
                f"C{coin_index}",
                format_source_timestamp(at(days=day)),
                math.exp(log_price),
            )
            for coin_index in range(5)
            for day, log_price in zip(days, log_prices)
        ]
        return make_df(spark, rows, FACT_SCHEMA)

    scores_df = direction.evaluate_holdout(
        make_quotes(range(28), trend_days=7), make_quotes(range(28, 35), trend_days=1)
    )
    assert_rows_equal(
        scores_df.select("trained_before", "forecasts"),
        [(at(days=28).date(), 30), (None, 30)],
    )
    assert scores_df.first().hit_rate <= 0.5


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_clusters_are_compact_and_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    facts_df = read_table(spark, data_dir, FACTS)
    segments_df = segments.cluster_coins(facts_df)
    features_sql = """
        SELECT coin_id, ln(0.001 + stddev_pop(ln(price))), avg(ln(market_cap_usd)),
               avg(ln(volume_24h_usd / market_cap_usd))
        FROM quotes
        WHERE isfinite(market_cap_usd) AND market_cap_usd > 0 AND isfinite(volume_24h_usd) AND volume_24h_usd > 0
        GROUP BY 1 HAVING count(*) >= 10
    """
    assert_rows_equal(
        segments_df.drop("segment"), query_with_shared_sql(features_sql, data_dir)
    )
    assert_matches_table(segments_df, segments.cluster_coins(facts_df.repartition(5)))

    matrix = np.array(to_sorted_rows(segments_df.drop("coin_id")))
    points = matrix[:, :3] / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3].astype(int)
    quartiles = np.digitize(points[:, 1], np.quantile(points[:, 1], [0.25, 0.5, 0.75]))

    def squared_distances(assignments):
        return np.array(
            [
                ((points - points[assignments == cluster].mean(axis=0)) ** 2).sum(
                    axis=1
                )
                for cluster in range(4)
            ]
        ).T

    assert (squared_distances(labels).argmin(axis=1) == labels).all()
    assert (
        squared_distances(labels).min(axis=1).sum()
        <= squared_distances(quartiles)[np.arange(len(points)), quartiles].sum()
    )


@pytest.mark.parametrize(
    "sizes, expected", [([1] * 9 + [2, 3, 4], 4), ([1, 1, 2], 2), ([1], 1)]
)
def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, sizes, expected):
    rows = [
        make_fact(
            f"C{coin_index}",
            format_source_timestamp(at(step)),
            market_cap_usd=10.0**size,
            volume_24h_usd=10.0**size,
        )
        for coin_index, size in enumerate(sizes)
        for step in range(10)
    ]
    assert to_sorted_rows(
        segments.cluster_coins(make_df(spark, rows, FACT_SCHEMA))
        .select("segment")
        .distinct()
    ) == [(segment,) for segment in range(expected)]


def test_injected_anomalies_are_detected_and_classified(spark):
    rng = random.Random(4)

    def add_noise(value, sigma):
        return value * math.exp(rng.gauss(0, sigma))

    def make_noisy_tick(
        seq,
        symbol="AAA",
        price_factor=1.0,
        cap_factor=1.0,
        volume_factor=1.0,
        delay=None,
    ):
        price = add_noise(100, 0.02) * price_factor
        quoted_at = format_source_timestamp(at(seq - (delay or add_noise(30, 0.3))))
        return tick(
            seq,
            symbol,
            price,
            quoted_at,
            market_cap=price * 1e7 * cap_factor,
            volume=add_noise(1e5, 0.2) * volume_factor,
            circulating_supply=1e7,
        )

    history = [
        make_fact(
            "AAA",
            format_source_timestamp(at(days=-day)),
            add_noise(100, 0.02),
            volume_24h_usd=add_noise(1e5, 0.2),
        )
        for day in range(1, 40)
    ]
    history.append(
        make_fact("AAA", format_source_timestamp(at(days=-1, hours=1)), 1000.0)
    )
    anomalous_ticks = [
        make_noisy_tick(0, price_factor=3),
        make_noisy_tick(1, cap_factor=2),
        make_noisy_tick(2, volume_factor=50),
        make_noisy_tick(3, delay=86400),
    ]
    normal_ticks = [
        *map(make_noisy_tick, range(4, 200)),
        make_noisy_tick(200, "NEW"),
        tick(201, price=math.nan, timestamp=None, market_cap=None, volume=0.0),
    ]
    scores_df = anomalies.score_ticks(
        make_df(spark, anomalous_ticks + normal_ticks * 2, BRONZE_TICK_SCHEMA),
        make_df(spark, history, FACT_SCHEMA),
    )

    assert_rows_equal(
        scores_df.filter("is_anomaly").select("ingest_seq", "main_deviation"),
        enumerate(anomalies.DEVIATION_NAMES),
    )
    assert scores_df.filter(col("score").between(0, 1e6)).count() == 202
