"""Exact data quality reports for bronze ticks: validity, duplicates, ingest lag and ordering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
)

from ticklake.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    millis_between,
    period,
    period_start,
    utc_day,
)
from ticklake.operators.cleaning import (
    get_rejection_rules,
    load_count_aggregates,
    normalise_valid_ticks,
    with_quote_time,
)
from ticklake.operators.dedupe import arrival_order_columns, message_key_columns
from ticklake.operators.ranking import compute_exact_quantiles
from ticklake.operators.windows import with_preceding_aggregates

LATE_AFTER_SECONDS = 600


def ingest_lag_seconds() -> Column:
    """Return arrival time minus event time in seconds; negative if the source clock is ahead."""
    return micros_between("quoted_at", "ingest_ts") / SECOND


def compute_quality_counts(ticks: DataFrame) -> DataFrame:
    """Count loaded ticks, skipped ticks and violations of each rule per arrival day, plus a total row with a null day."""
    daily_counts = ticks.groupBy(utc_day("ingest_ts").alias("day")).agg(
        count(lit(1)).alias("ticks"),
        *load_count_aggregates(),
        *[
            count_if(is_violated).alias(rule)
            for rule, is_violated in get_rejection_rules().items()
        ],
    )
    total_counts = daily_counts.agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in daily_counts.columns[1:]
        ]
    )
    return daily_counts.unionByName(total_counts, allowMissingColumns=True)


def compute_duplicate_quote_rate(ticks: DataFrame) -> DataFrame:
    """Compute the fraction of ticks that duplicate a previously received quote, per symbol and arrival day."""
    poll_counts = (
        normalise_valid_ticks(ticks)
        .groupBy("symbol", "timestamp", utc_day("ingest_ts").alias("day"))
        .agg(count_distinct(struct(*message_key_columns(ticks))).alias("polls"))
    )
    is_first_day = col("day") == F.min("day").over(
        Window.partitionBy("symbol", "timestamp")
    )
    daily_counts = (
        poll_counts.withColumn("is_new", is_first_day)
        .groupBy("symbol", "day")
        .agg(F.sum("polls").alias("ticks"), count_if("is_new").alias("new_quotes"))
    )
    return daily_counts.withColumn(
        "repeat_share", (col("ticks") - col("new_quotes")) / col("ticks")
    )


def summarize_ingest_lag(
    ticks: DataFrame,
    bucket_width: int = HOUR,
    late_after_seconds: float = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Compute the exact median and maximum ingest lag per arrival time bucket (hourly by default).

    Also count late ticks and ticks with negative lag. Each message is counted once.
    """
    lags = (
        with_quote_time(ticks)
        .select(
            *message_key_columns(ticks),
            period_start("ingest_ts", bucket_width).alias("hour_start"),
            ingest_lag_seconds().alias("lag"),
        )
        .filter(col("hour_start").isNotNull() & col("lag").isNotNull())
        .distinct()
    )
    lag_stats = lags.groupBy("hour_start").agg(
        count(lit(1)).alias("ticks"),
        F.max("lag").alias("max_lag"),
        count_if(col("lag") > late_after_seconds).alias("late"),
        count_if(col("lag") < 0).alias("ahead"),
    )
    medians = compute_exact_quantiles(lags, ["hour_start"], "lag", median_lag=0.5)
    return lag_stats.join(medians, "hour_start").select(
        "hour_start", "ticks", "median_lag", "max_lag", "late", "ahead"
    )


def find_out_of_order_ticks(ticks: DataFrame) -> DataFrame:
    """Find ticks that arrived after a newer quote for the same symbol, with their lag behind it in milliseconds."""
    order_cols = arrival_order_columns(ticks)
    messages = (
        with_quote_time(normalise_valid_ticks(ticks))
        .select("symbol", "quoted_at", *order_cols)
        .distinct()
    )
    running_max_df = with_preceding_aggregates(
        messages,
        ["symbol"],
        order_cols,
        period("ingest_ts", MINUTE),
        newest_before=(F.max, col("quoted_at")),
    )
    return running_max_df.filter(col("quoted_at") < col("newest_before")).select(
        *message_key_columns(ticks),
        "symbol",
        "ingest_ts",
        "quoted_at",
        "newest_before",
        millis_between("quoted_at", "newest_before").alias("behind_ms"),
    )
