"""Reports that fit a model to the stored facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticklake.models import anomalies, direction, forecasts, segments
from ticklake.operators.star import build_candidate_facts, new_fact_rows
from ticklake.sources.tables import BRONZE_TICKS, FACTS, SILVER_TICKS, read_table

# Default train/test split date; forecast models are trained on earlier days.
FIRST_TEST_DAY = date(2026, 4, 13)


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four segments by price range, size and turnover."""
    return segments.cluster_coins(read_table(spark, data_dir, FACTS))


def volume_forecast(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Forecast each coin's daily volume on held-out days."""
    return forecasts.forecast_volume(
        read_table(spark, data_dir, FACTS), first_test_day
    ).rows


def volatility_forecast(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Forecast the magnitude of each coin's daily price move on held-out days."""
    return forecasts.forecast_volatility(
        read_table(spark, data_dir, FACTS), first_test_day
    ).rows


def price_direction_forecast(
    spark: SparkSession, data_dir: str, training_weeks: int = 0
) -> DataFrame:
    """Return each coin's walk-forward probability of a higher next-day close, trained on all earlier weeks by default."""
    return direction.forecast_direction(
        read_table(spark, data_dir, FACTS), training_weeks or None
    )


def price_direction_backtest(
    spark: SparkSession, data_dir: str, training_weeks: int = 0
) -> DataFrame:
    """Backtest the direction forecast against the base rate, per week and overall."""
    return direction.backtest(price_direction_forecast(spark, data_dir, training_weeks))


def price_direction_holdout(
    spark: SparkSession, data_dir: str, training_weeks: int = 0
) -> DataFrame:
    """Evaluate the direction forecast on the weeks of silver data not yet loaded into gold."""
    facts = read_table(spark, data_dir, FACTS)
    holdout_facts = new_fact_rows(
        build_candidate_facts(read_table(spark, data_dir, SILVER_TICKS)), facts
    )
    return direction.evaluate_holdout(facts, holdout_facts, training_weeks or None)


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid bronze tick against its coin's history in gold."""
    return anomalies.score_ticks(
        read_table(spark, data_dir, BRONZE_TICKS), read_table(spark, data_dir, FACTS)
    )
