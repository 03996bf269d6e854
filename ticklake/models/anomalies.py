"""Anomaly scoring of incoming ticks against each coin's history.

Each tick gets four robust z-scores: price against the coin's recent level, market cap against price
times supply, volume against the coin's baseline, and ingestion delay against the feed's baseline.
The score is their Mahalanobis distance, so deviations that follow the usual correlations score lower
than those that break them. Baselines use medians and quantile ranges, which are robust to outliers
in the history.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    date_diff,
    desc,
    greatest,
    lit,
    log,
    log1p,
    percentile,
    row_number,
    signum,
    sqrt,
    struct,
    when,
)

from ticklake.functions.clock import quote_time, utc_day
from ticklake.functions.numbers import clamp, safe_log
from ticklake.market.quotes import get_daily_closes, previous_day_value
from ticklake.operators.balancing import lookup
from ticklake.operators.cleaning import rename_columns, normalise_valid_ticks
from ticklake.operators.dedupe import message_key_columns
from ticklake.operators.ranking import compute_exact_quantiles
from ticklake.quality.bronze import ingest_lag_seconds
from ticklake.schemas import MEASURES
from ticklake.sources.scratch import materialize

DEVIATION_NAMES = ("price", "market_cap", "volume", "delay")
ANOMALY_THRESHOLD = 6.0
MIN_CLOSES, RECENT_CLOSES = 5, 3
# Interquartile range and median-to-90th-percentile distance of the standard normal distribution.
QUARTILE_RANGE, DECILE_DISTANCE = 1.349, 1.282
# Lower bounds for the z-score scales, in log space; pegged coins would otherwise have a scale of zero.
MIN_SCALES = {"price": 0.002, "market_cap": 0.01, "volume": 0.1, "delay": 0.25}
# Correlations are estimated from z-scores clipped to this limit, then shrunk towards zero.
INLIER_LIMIT, SHRINKAGE = 3.0, 0.1


def build_coin_profiles(facts: DataFrame) -> DataFrame:
    """Compute the centre and scale of log returns, market cap residuals and log volume per coin with enough history."""
    log_close = log("close")
    closes = get_daily_closes(
        facts, "market_cap_usd", "volume_24h_usd", "circulating_supply"
    ).withColumns(
        {
            "step": log_close - previous_day_value(log_close),
            "age": row_number().over(
                Window.partitionBy("coin_id").orderBy(desc("day"))
            ),
        }
    )

    def compute_baseline(value: Column, name: str) -> Column:
        quartiles = percentile(value, [0.25, 0.5, 0.75])
        scale = _apply_min_scale((quartiles[2] - quartiles[0]) / QUARTILE_RANGE, name)
        return struct(quartiles[1].alias("centre"), scale.alias("scale"))

    profiles = closes.groupBy(col("coin_id").alias("symbol")).agg(
        F.median(when(col("age") <= RECENT_CLOSES, log_close)).alias("level"),
        F.max("day").alias("level_day"),
        compute_baseline(col("step"), "price").alias("step_norm"),
        compute_baseline(_market_cap_residual(log_close), "market_cap").alias(
            "cap_norm"
        ),
        compute_baseline(safe_log("volume_24h_usd"), "volume").alias("volume_norm"),
        count("step").alias("steps"),
    )
    return profiles.filter(col("steps") >= MIN_CLOSES).drop("steps")


def score_ticks(
    ticks: DataFrame, facts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each valid message with its z-scores, anomaly ``score`` and the name of its largest deviation.

    A z-score is null, and counts as zero, if the tick lacks the value or the coin lacks the required history.
    The gold layer stores no ingestion times, so the baseline delay is estimated from the ticks themselves.
    """
    deviations = _compute_deviations(ticks, materialize(build_coin_profiles(facts)))
    z_scores = [coalesce(f"{name}_z", lit(0.0)) for name in DEVIATION_NAMES]
    whitening_matrix = _compute_whitening_matrix(deviations, z_scores).tolist()
    whitened = [
        sum(z * weight for z, weight in zip(z_scores, row)) for row in whitening_matrix
    ]
    magnitudes = [
        struct(F.abs(z).alias("size"), lit(name).alias("name"))
        for name, z in zip(DEVIATION_NAMES, z_scores)
    ]
    scored = deviations.withColumn("score", sqrt(sum(value**2 for value in whitened)))
    return scored.withColumns(
        {
            "main_deviation": greatest(*magnitudes)["name"],
            "is_anomaly": col("score") > threshold,
        }
    )


def _compute_deviations(ticks: DataFrame, profiles: DataFrame) -> DataFrame:
    message_keys = message_key_columns(ticks)
    ingest_lag = ingest_lag_seconds()
    quotes = materialize(
        rename_columns(normalise_valid_ticks(ticks))
        .select(
            *message_keys,
            "symbol",
            "ingest_ts",
            quote_time(col("timestamp")).alias("quoted_at"),
            *MEASURES,
        )
        .distinct()
        .withColumn("delay", signum(ingest_lag) * log1p(F.abs(ingest_lag)))
    )
    # Late ticks are common and early ones are rare, so each side of the median delay has its own scale.
    p10, median, p90 = map(
        lit,
        compute_exact_quantiles(
            quotes, [], "delay", low=0.1, centre=0.5, high=0.9
        ).first(),
    )
    delay_scale = (
        when(col("delay") < median, median - p10).otherwise(p90 - median)
        / DECILE_DISTANCE
    )

    log_price = safe_log("price")
    # Model the price as a random walk: its scale grows with the square root of the time since the reference level.
    days_apart = (
        F.abs(date_diff(utc_day(coalesce("quoted_at", "ingest_ts")), "level_day")) + 1
    )
    # Market cap should equal price times supply, so it can be scored even without history.
    cap_centre = coalesce("cap_norm.centre", lit(0.0))
    cap_scale = coalesce("cap_norm.scale", lit(MIN_SCALES["market_cap"]))
    deviations = {
        "price_z": (log_price - col("level"))
        / (col("step_norm.scale") * sqrt(days_apart)),
        "market_cap_z": (_market_cap_residual(log_price) - cap_centre) / cap_scale,
        "volume_z": (safe_log("volume_24h_usd") - col("volume_norm.centre"))
        / col("volume_norm.scale"),
        "delay_z": (col("delay") - median) / _apply_min_scale(delay_scale, "delay"),
    }
    with_deviations = lookup(
        quotes, profiles, "symbol", "left", spread_by=message_keys
    ).withColumns(deviations)
    return with_deviations.select(
        *message_keys, "symbol", "ingest_ts", "price", *deviations
    )


def _compute_whitening_matrix(
    deviations: DataFrame, z_scores: list[Column]
) -> np.ndarray:
    """Compute the Cholesky whitening matrix that decorrelates the z-scores."""
    clipped = [clamp(z, INLIER_LIMIT) for z in z_scores]
    moments = deviations.agg(
        *[covar_pop(x, y) for x in clipped for y in clipped]
    ).first()
    covariance = np.array([moment or 0.0 for moment in moments]).reshape(
        len(z_scores), -1
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    correlation = (1 - SHRINKAGE) * covariance / np.outer(stddev, stddev)
    np.fill_diagonal(correlation, 1.0)
    return np.linalg.inv(np.linalg.cholesky(correlation.round(8)))


def _market_cap_residual(log_price: Column) -> Column:
    return safe_log("market_cap_usd") - safe_log("circulating_supply") - log_price


def _apply_min_scale(scale: Column, name: str) -> Column:
    return greatest(scale, lit(MIN_SCALES[name]))
