"""Metrics derived from each coin's daily closes. Windows span calendar days, and gaps are never filled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lit,
    size,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from ticklake.functions.numbers import is_positive, sorted_median
from ticklake.market.quotes import (
    coin_day_window,
    get_daily_closes,
    compute_log_returns,
    sorted_trailing_values,
    with_previous_close,
)

DAYS_PER_YEAR = 365
VOLATILITY_DAYS = 14
USUAL_VOLUME_DAYS = 14
MIN_DAYS = 5
SURGE_MULTIPLE = 3
BETA_MIN_DAYS = 10


def compute_daily_returns(facts: DataFrame) -> DataFrame:
    """Compute each daily close's simple return relative to the previous calendar day."""
    return with_previous_close(get_daily_closes(facts))


def compute_moving_averages(
    facts: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return daily closes with their moving average and observation count for each window size, in days."""
    columns = {}
    for days in window_sizes:
        columns[f"average_{days}d"] = avg("close").over(coin_day_window(1 - days, 0))
        columns[f"days_{days}d"] = (
            count("close").over(coin_day_window(1 - days, 0)).cast("int")
        )
    return get_daily_closes(facts).withColumns(columns)


def compute_rolling_volatility(
    facts: DataFrame, window_days: int = VOLATILITY_DAYS
) -> DataFrame:
    """Compute the annualised standard deviation of trailing log returns; null with fewer than ``MIN_DAYS`` returns."""
    trailing_window = coin_day_window(1 - window_days, 0)
    return_count = count("log_return").over(trailing_window)
    volatility = stddev_samp("log_return").over(trailing_window) * math.sqrt(
        DAYS_PER_YEAR
    )
    metrics = {
        "return_days": return_count.cast("int"),
        "volatility": when(return_count >= MIN_DAYS, volatility),
    }
    return compute_log_returns(facts).withColumns(metrics).drop("log_return")


def find_volume_surges(
    facts: DataFrame, min_multiple: float = SURGE_MULTIPLE
) -> DataFrame:
    """Find days when a coin's closing volume is at least ``min_multiple`` times its prior two-week median."""
    volumes = get_daily_closes(facts, "volume_24h_usd").filter(
        is_positive("volume_24h_usd")
    )
    with_history = volumes.withColumn(
        "before", sorted_trailing_values("volume_24h_usd", USUAL_VOLUME_DAYS)
    )
    volume_ratios = (
        with_history.filter(size("before") >= MIN_DAYS)
        .select(
            "coin_id",
            "day",
            "volume_24h_usd",
            sorted_median(col("before")).alias("usual_volume"),
        )
        .withColumn("multiple", try_divide("volume_24h_usd", "usual_volume"))
    )
    return volume_ratios.filter(col("multiple") >= min_multiple)


def benchmark_beta(
    facts: DataFrame, benchmark: str, min_days: int = BETA_MIN_DAYS
) -> DataFrame:
    """Regress every other coin's log returns on those of ``benchmark`` using ordinary least squares."""
    is_benchmark = col("coin_id") == benchmark
    benchmark_returns = compute_log_returns(facts.filter(is_benchmark)).select(
        "day", col("log_return").alias("x")
    )
    # The benchmark has at most one row per calendar day, so it is small enough to broadcast.
    paired_returns = compute_log_returns(facts.filter(~is_benchmark)).join(
        broadcast(benchmark_returns), "day"
    )
    paired_returns = paired_returns.withColumnRenamed("log_return", "y")

    x_varies = F.max("x") > F.min("x")
    y_varies = F.max("y") > F.min("y")
    covariance = covar_pop("x", "y")
    beta = when(
        x_varies, when(y_varies, try_divide(covariance, var_pop("x"))).otherwise(0.0)
    )
    correlation = try_divide(covariance, stddev_pop("x") * stddev_pop("y"))
    regressions = paired_returns.groupBy("coin_id").agg(
        count(lit(1)).cast("int").alias("shared_days"),
        beta.alias("beta"),
        (avg("y") - beta * avg("x")).alias("alpha"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )
    return regressions.filter(col("shared_days") >= min_days)
