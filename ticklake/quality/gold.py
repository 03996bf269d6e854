"""Data quality checks for the gold star schema: key integrity, feed gaps and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ticklake.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    micros_between,
    millis_between,
    period,
    quote_time,
    utc_day,
)
from ticklake.functions.keys import fact_id
from ticklake.functions.numbers import is_positive, sorted_median
from ticklake.functions.reuse import evaluate_once
from ticklake.market.quotes import QUOTE_ORDER, select_quotes
from ticklake.operators.cleaning import with_quote_time
from ticklake.operators.ranking import compute_exact_quantiles
from ticklake.operators.windows import with_lag_lead

LATENCY_TARGET = 2 * HOUR
MAX_QUOTE_GAP = DAY
MARKET_CAP_TOLERANCE = 0.05
SPIKE_RATIO = 1.5
SPIKE_REACH = 3
SPIKE_MIN_NEIGHBOURS = 4


def audit_integrity(facts: DataFrame, coins: DataFrame) -> DataFrame:
    """Run six key, referential integrity and value checks, returning checked and failed row counts for each.

    The facts are scanned once and aggregated per coin before the join with the dimension.
    """
    fact_counts = facts.groupBy("coin_id").agg(
        count(lit(1)).alias("facts"),
        count_if(col("fact_id") != fact_id("coin_id", "timestamp")).alias("wrong_ids"),
        count_if(quote_time(col("timestamp")).isNull()).alias("bad_times"),
        count_if(~is_positive("price").eqNullSafe(True)).alias("bad_prices"),
    )
    dim_counts = coins.groupBy("coin_id").agg(
        count(lit(1)).alias("coins"),
        count_if(col("coin_id") != col("symbol")).alias("other_symbols"),
    )
    checks = {
        "orphan_fact": ("facts", when(col("coins").isNull(), col("facts"))),
        "wrong_fact_id": ("facts", "wrong_ids"),
        "bad_timestamp": ("facts", "bad_times"),
        "bad_price": ("facts", "bad_prices"),
        "coin_without_facts": ("coins", when(col("facts").isNull(), col("coins"))),
        "coin_id_not_symbol": ("coins", "other_symbols"),
    }

    def sum_or_zero(counts: Column | str) -> Column:
        return coalesce(F.sum(counts), lit(0))

    results = [
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(checked).alias("checked"),
            sum_or_zero(failed).alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return (
        fact_counts.join(dim_counts, "coin_id", "full")
        .agg(array(*results).alias("checks"))
        .select(inline("checks"))
    )


def find_same_instant_facts(facts: DataFrame) -> DataFrame:
    """Find instants with duplicate facts for a coin, caused by differently formatted source timestamps."""
    instants = (
        with_quote_time(facts)
        .groupBy("coin_id", "quoted_at")
        .agg(
            count(lit(1)).alias("facts"),
            F.min(struct("processed_at", "fact_id"))["fact_id"].alias("first_fact_id"),
            (F.min("price") != F.max("price")).alias("prices_differ"),
        )
    )
    return instants.filter(col("facts") > 1)


def summarize_load_latency(
    facts: DataFrame, target_micros: int = LATENCY_TARGET
) -> DataFrame:
    """Summarize quote-to-cleaning latency in seconds per processing day, and count facts over ``target_micros``."""
    cleaned_at = when(
        col("processed_at").endswith("Z"), col("processed_at").try_cast("timestamp")
    )
    latencies = with_quote_time(facts).select(
        utc_day(cleaned_at).alias("day"),
        (micros_between("quoted_at", cleaned_at) / SECOND).alias("age"),
    )
    latencies = latencies.filter(col("day").isNotNull() & col("age").isNotNull())
    daily_stats = latencies.groupBy("day").agg(
        count(lit(1)).alias("facts"),
        count_if(col("age") > target_micros / SECOND).alias("over_target"),
        F.max("age").alias("max_age"),
    )
    return daily_stats.join(
        compute_exact_quantiles(
            latencies, ["day"], "age", median_age=0.5, p95_age=0.95
        ),
        "day",
    )


def feed_gaps(facts: DataFrame, max_gap_micros: int = MAX_QUOTE_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap_micros`` between consecutive quotes of a coin.

    Such a gap cannot fit inside a time bucket of that width, so only each bucket's first and last quotes are compared.
    """
    bucket_bounds = (
        select_quotes(facts)
        .groupBy("coin_id", period("quoted_at", max_gap_micros))
        .agg(F.min("quoted_at").alias("gap_end"), F.max("quoted_at").alias("last"))
    )
    gaps = bucket_bounds.withColumn(
        "gap_start", lag("last").over(Window.partitionBy("coin_id").orderBy("gap_end"))
    )
    return gaps.filter(micros_between("gap_start", "gap_end") > max_gap_micros).select(
        "coin_id",
        "gap_start",
        "gap_end",
        millis_between("gap_start", "gap_end").alias("gap_ms"),
    )


def find_stale_coins(
    coins: DataFrame, facts: DataFrame, max_gap_micros: int = MAX_QUOTE_GAP
) -> DataFrame:
    """Find dimension coins with no quotes, or none within ``max_gap_micros`` of the latest quote overall."""
    last_quote_times = (
        select_quotes(facts)
        .groupBy("coin_id")
        .agg(F.max("quoted_at").alias("last_quoted_at"))
    )
    as_of = last_quote_times.agg(F.max("last_quoted_at")).scalar()
    staleness = coins.join(last_quote_times, "coin_id", "left").select(
        "coin_id",
        "coin_name",
        "last_quoted_at",
        millis_between("last_quoted_at", as_of).alias("silent_ms"),
    )
    return staleness.filter(
        coalesce(col("silent_ms") * 1000 > max_gap_micros, lit(True))
    )


def find_market_cap_mismatches(
    facts: DataFrame, tolerance: float = MARKET_CAP_TOLERANCE
) -> DataFrame:
    """Find facts where price times supply deviates from the market cap by more than the relative ``tolerance``."""
    implied_cap = col("price") * col("circulating_supply")
    has_valid_inputs = (
        is_positive("price")
        & is_positive("market_cap_usd")
        & is_positive("circulating_supply")
    )
    deviations = facts.filter(has_valid_inputs).select(
        "fact_id",
        "coin_id",
        "timestamp",
        "market_cap_usd",
        implied_cap.alias("implied_cap"),
        (try_divide(implied_cap, "market_cap_usd") - 1).alias("deviation"),
    )
    return deviations.filter(F.abs("deviation") > tolerance)


def find_price_spikes(facts: DataFrame, max_ratio: float = SPIKE_RATIO) -> DataFrame:
    """Find prices that differ by more than a factor of ``max_ratio`` from the median of three quotes on each side."""
    offsets = {f"before_{step}": -step for step in range(1, SPIKE_REACH + 1)}
    offsets |= {f"after_{step}": step for step in range(1, SPIKE_REACH + 1)}
    quotes = select_quotes(facts)
    hour_bucket = period("quoted_at", HOUR)
    with_adjacent_prices = with_lag_lead(
        quotes, ["coin_id"], QUOTE_ORDER, hour_bucket, col("price"), **offsets
    )
    with_neighbours = with_adjacent_prices.withColumn(
        "neighbours", evaluate_once(sort_array(array_compact(array(*offsets))))
    )
    ratios = (
        with_neighbours.filter(size("neighbours") >= SPIKE_MIN_NEIGHBOURS)
        .select(
            *quotes.columns, sorted_median(col("neighbours")).alias("neighbour_median")
        )
        .withColumn("ratio", try_divide("price", "neighbour_median"))
    )
    return ratios.filter((col("ratio") > max_ratio) | (col("ratio") < 1 / max_ratio))
