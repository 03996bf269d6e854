"""Resample and aggregate irregular quotes into fixed time intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from ticklake.functions.clock import (
    DAY,
    HOUR,
    floor_div,
    millis_between,
    period,
    period_start,
    utc_day,
    week_start,
)
from ticklake.market.quotes import QUOTE_ORDER, quote_order_struct, select_quotes

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def build_candles(
    facts: DataFrame, interval: int = HOUR, start_column: str = "hour_start"
) -> DataFrame:
    """Open, high, low and close per coin and period. Volume is a rolling figure, so the last one stands."""
    quotes = select_quotes(facts, "volume_24h_usd").withColumn(
        start_column, period_start("quoted_at", interval)
    )
    last_quote = F.max(quote_order_struct("price", "volume_24h_usd"))
    return quotes.groupBy("coin_id", start_column).agg(
        F.min(quote_order_struct("price"))["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last_quote["price"].alias("close"),
        count(lit(1)).alias("quotes"),
        last_quote["volume_24h_usd"].alias("volume_24h_usd"),
    )


def resample_prices(
    facts: DataFrame, interval: int = HOUR, max_age: int = DAY
) -> DataFrame:
    """Forward-fill each coin's price at every ``interval`` boundary, using quotes less than ``max_age`` old.

    Only the latest quote at or before each grid point can appear, so the others are dropped first.
    Each remaining quote is then forward-filled until it expires or the next one replaces it.
    """
    quotes = select_quotes(facts).withColumn(
        "first", floor_div(unix_micros("quoted_at") + (interval - 1), interval)
    )
    latest_quotes = quotes.groupBy("coin_id", "first").agg(
        F.max(quote_order_struct("price")).alias("quote")
    )
    last_before_next = (
        lead("first").over(Window.partitionBy("coin_id").orderBy("first")) - 1
    )
    last_before_expiry = floor_div(
        unix_micros("quote.quoted_at") + (max_age - 1), interval
    )
    spans = latest_quotes.withColumn(
        "last", least(last_before_next, last_before_expiry)
    ).filter(col("last") >= col("first"))
    return spans.withColumn("point", explode(sequence("first", "last"))).select(
        "coin_id",
        timestamp_micros(col("point") * interval).alias("grid_time"),
        "quote.price",
        "quote.quoted_at",
    )


def compute_daily_twap(facts: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per coin and day, from the first quote to midnight.

    Quote durations are computed within hourly partitions; only each hour's last quote depends on a later hour.
    """
    quotes = select_quotes(facts).withColumn("hour", period("quoted_at", HOUR))
    hour_window = Window.partitionBy("coin_id", "hour").orderBy(*QUOTE_ORDER)
    with_durations = quotes.withColumn(
        "held_ms", millis_between("quoted_at", lead("quoted_at").over(hour_window))
    )
    hourly_stats = with_durations.groupBy("coin_id", "hour").agg(
        F.sum(col("price") * col("held_ms")).alias("inner"),
        F.min("quoted_at").alias("first_at"),
        F.max("quoted_at").alias("last_at"),
        F.max(when(col("held_ms").isNull(), col("price"))).alias("last_price"),
        count(lit(1)).alias("quotes"),
    )
    day_window = Window.partitionBy("coin_id", "day").orderBy("hour")
    midnight = timestamp_micros((period("last_at", DAY) + 1) * DAY)
    end_time = coalesce(lead("first_at").over(day_window), midnight)
    with_end_times = hourly_stats.withColumn("day", utc_day("first_at")).withColumn(
        "until", end_time
    )
    weighted_sum = coalesce("inner", lit(0)) + col("last_price") * millis_between(
        "last_at", "until"
    )
    covered_ms = F.sum(millis_between("first_at", "until"))
    return with_end_times.groupBy("coin_id", "day").agg(
        (F.sum(weighted_sum) / covered_ms).alias("twap"),
        covered_ms.alias("covered_ms"),
        F.sum("quotes").alias("quotes"),
    )


def compute_weekly_price_bands(facts: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th price percentiles per coin and week."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    weekly_stats = (
        select_quotes(facts)
        .groupBy("coin_id", week_start(utc_day("quoted_at")).alias("week_start"))
        .agg(
            count(lit(1)).alias("quotes"),
            percentile_approx(
                "price", list(percentiles.values()), PERCENTILE_ACCURACY
            ).alias("prices"),
        )
    )
    return weekly_stats.withColumns(
        {name: col("prices")[index] for index, name in enumerate(percentiles)}
    ).drop("prices")
