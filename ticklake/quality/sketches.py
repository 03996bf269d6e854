"""Approximate feed statistics from fixed-size sketches, each built in one pass without shuffling ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from ticklake.functions.clock import utc_day
from ticklake.functions.keys import routing_key
from ticklake.operators.cleaning import normalise_valid_ticks, with_quote_time
from ticklake.quality.bronze import ingest_lag_seconds

# 2^14 registers: at most 8 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of quantiles is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2_000
# Frequent-item counts are off by at most 3.5 / TRACKED_KEYS of all rows.
TRACKED_KEYS = 10_000
HOT_SYMBOL_MIN_SHARE = 0.0075


def build_daily_sketches(ticks: DataFrame) -> DataFrame:
    """Count valid ticks per arrival day and build HyperLogLog sketches of their symbols and quotes.

    Values are hashed first, because the sketch would skip an empty symbol.
    """
    quote_hash = xxhash64("symbol", col("timestamp").isNull(), "timestamp")
    return (
        normalise_valid_ticks(ticks)
        .groupBy(utc_day("ingest_ts").alias("day"))
        .agg(
            count(lit(1)).alias("ticks"),
            hll_sketch_agg(xxhash64("symbol"), REGISTER_BITS).alias("symbol_sketch"),
            hll_sketch_agg(quote_hash, REGISTER_BITS).alias("quote_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols and quotes per day and overall (null day) from ``build_daily_sketches`` output.

    Sketches for the same day are merged, so those of later batches can simply be appended.
    """

    def estimate_cardinality(sketch_column: str) -> Column:
        return coalesce(hll_sketch_estimate(hll_union_agg(sketch_column)), lit(0))

    aggregates = [
        coalesce(F.sum("ticks"), lit(0)).alias("ticks"),
        estimate_cardinality("symbol_sketch").alias("symbols"),
        estimate_cardinality("quote_sketch").alias("quotes"),
    ]
    return (
        sketches.groupBy("day")
        .agg(*aggregates)
        .unionByName(sketches.agg(*aggregates), allowMissingColumns=True)
    )


def estimate_lag_percentiles(ticks: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 ingestion lag per arrival day."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    daily_lags = (
        with_quote_time(ticks)
        .groupBy(utc_day("ingest_ts").alias("day"))
        .agg(
            count(lit(1)).alias("ticks"),
            percentile_approx(
                ingest_lag_seconds(), list(percentiles.values()), LAG_ACCURACY
            ).alias("lags"),
        )
    )
    return daily_lags.select(
        "day",
        "ticks",
        *[col("lags")[index].alias(name) for index, name in enumerate(percentiles)],
    )


def find_hot_symbols(
    ticks: DataFrame, min_share: float = HOT_SYMBOL_MIN_SHARE
) -> DataFrame:
    """Find bronze partitions with roughly ``min_share`` or more of all ticks, using a frequent-items sketch."""
    top_k = call_function(
        "approx_top_k",
        routing_key("symbol"),
        lit(int(1 / min_share) + 1),
        lit(TRACKED_KEYS),
    )
    summary = ticks.agg(top_k.alias("top"), count(lit(1)).alias("total_ticks"))
    symbol_counts = summary.select(
        inline("top").alias("symbol_key", "ticks"), "total_ticks"
    )
    return symbol_counts.filter(col("ticks") >= col("total_ticks") * min_share)
