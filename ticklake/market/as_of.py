"""As-of joins that find the latest quote at or before a timestamp without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from ticklake.functions.clock import DAY, HOUR, MINUTE, micros_between, period
from ticklake.market.quotes import QUOTE_ORDER, quote_order_struct, select_quotes
from ticklake.operators.balancing import lookup
from ticklake.sources.scratch import materialize

BUCKET_WIDTH = 5 * MINUTE


def compute_cross_rates(
    facts: DataFrame, base_coin_id: str, max_age: int = HOUR
) -> DataFrame:
    """Price all other coins' quotes in the base coin, using its latest quote that is at most ``max_age`` older.

    The as-of match runs once per distinct timestamp, so at most 300,000 times per five-minute bucket regardless
    of the number of coins. Quotes then join to the matches on timestamp, which coins polled together share.
    """
    quotes = select_quotes(facts)
    is_base = col("coin_id") == base_coin_id
    other_quotes = quotes.filter(~is_base)
    bucket = period("quoted_at", BUCKET_WIDTH).alias("slot")
    base_quotes = quotes.filter(is_base).select(
        bucket, "quoted_at", quote_order_struct("price").alias("base")
    )
    # Forward-fill each bucket's last base quote into the later buckets where it can still match.
    later_buckets = sequence(col("slot") + 1, col("slot") + max_age // BUCKET_WIDTH + 1)
    forward_filled = (
        base_quotes.groupBy("slot")
        .agg(F.max("base").alias("base"))
        .withColumn("slot", explode(later_buckets))
    )
    lookup_times = (
        other_quotes.select("quoted_at").distinct().select(bucket, "quoted_at")
    )

    timeline = base_quotes.unionByName(
        forward_filled, allowMissingColumns=True
    ).unionByName(lookup_times, allowMissingColumns=True)
    running_window = Window.partitionBy("slot").orderBy(asc_nulls_first("quoted_at"))
    is_fresh = micros_between("match.quoted_at", "quoted_at") <= max_age
    matches = (
        timeline.withColumn("match", F.max("base").over(running_window))
        .filter(col("base").isNull() & is_fresh)
        .select(
            "quoted_at",
            col("match.quoted_at").alias("base_quoted_at"),
            col("match.price").alias("base_price"),
        )
    )
    return lookup(
        other_quotes, materialize(matches), "quoted_at", "left", spread_by=["fact_id"]
    ).select(
        *quotes.columns,
        "base_quoted_at",
        "base_price",
        (col("price") / col("base_price")).alias("rate"),
    )


def get_latest_quotes(facts: DataFrame, lookback: int = DAY) -> DataFrame:
    """Return each coin's latest quote and ``earlier_price``, its price as of ``lookback`` before that quote.

    Daily closes are sufficient except on the cutoff day, so only that day's quotes, up to and including
    the cutoff hour, are joined back in. The join key is coin and hour, so a heavily quoted coin does
    not become a hot key.
    """
    metric_cols = ("price", "market_cap_usd", "volume_24h_usd")
    quotes = select_quotes(facts, *metric_cols[1:])
    daily_closes = quotes.groupBy("coin_id", period("quoted_at", DAY)).agg(
        F.max(quote_order_struct(*metric_cols)).alias("close")
    )
    latest_quoted_at = F.max("close.quoted_at").over(Window.partitionBy("coin_id"))
    is_closed_by_cutoff = col("close.quoted_at") <= col("cutoff")
    latest_per_coin = (
        daily_closes.withColumn(
            "cutoff", timestamp_micros(unix_micros(latest_quoted_at) - lookback)
        )
        .groupBy("coin_id", "cutoff")
        .agg(
            F.max("close").alias("last"),
            F.max(when(is_closed_by_cutoff, col("close"))).alias("early_close"),
        )
    )

    hours_up_to_cutoff = sequence(
        period("cutoff", DAY) * (DAY // HOUR), period("cutoff", HOUR)
    )
    quotes_by_hour = quotes.select(
        "coin_id", period("quoted_at", HOUR).alias("hour"), *QUOTE_ORDER, "price"
    )
    cutoff_day_quote = F.max(
        when(col("quoted_at") <= col("cutoff"), quote_order_struct("price"))
    )
    return (
        latest_per_coin.withColumn("hour", explode(hours_up_to_cutoff))
        .join(quotes_by_hour, ["coin_id", "hour"], "left")
        .groupBy("coin_id", "last", "early_close")
        .agg(
            coalesce(cutoff_day_quote["price"], "early_close.price").alias(
                "earlier_price"
            )
        )
        .select(
            "coin_id",
            "last.quoted_at",
            *[f"last.{name}" for name in metric_cols],
            "earlier_price",
        )
    )
