"""Path-dependent metrics over each coin's quote sequence.

Facts can be heavily skewed towards one coin, so nothing here sorts all of a coin's quotes in one task.
Work is partitioned by coin and hour, which the gold layer bounds at one fact per millisecond and symbol
variant. State is carried across hours through one summary row per hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from ticklake.functions.clock import HOUR, period
from ticklake.functions.numbers import is_positive
from ticklake.market.quotes import QUOTE_ORDER, select_quotes
from ticklake.operators.cleaning import with_quote_time
from ticklake.operators.windows import with_preceding_aggregates, with_lag_lead

SUPPLY_CHANGE_THRESHOLD = 0.01


def compute_trailing_range(facts: DataFrame, window_hours: int = 24) -> DataFrame:
    """Return each quote with its coin's high, low and quote count over the trailing ``window_hours``.

    A sliding frame would rescan all of its rows for every quote. Instead, the window is split into three
    parts: the full hours it contains, the current hour up to the quote, and the remainder of the hour in
    which it starts. A summary row supplies the first part. For the last, a copy of each quote is shifted
    forward by ``window_hours``. Two running aggregates per hour then combine the parts.
    """
    quotes = select_quotes(facts).withColumn("hour", period("quoted_at", HOUR))
    full_hours_window = (
        Window.partitionBy("coin_id").orderBy("hour").rangeBetween(1 - window_hours, -1)
    )
    summaries = quotes.groupBy("coin_id", "hour").agg(
        F.max(F.max("price")).over(full_hours_window).alias("high"),
        F.min(F.min("price")).over(full_hours_window).alias("low"),
        F.sum(count(lit(1))).over(full_hours_window).alias("count"),
        lit(-1).alias("offset"),
    )

    is_copy, price = col("is_copy"), col("price")
    with_shifted_copies = quotes.withColumn(
        "is_copy", explode(array(lit(False), lit(True)))
    ).select(
        "coin_id",
        when(is_copy, col("hour") + window_hours).otherwise(col("hour")).alias("hour"),
        pmod(unix_micros("quoted_at"), lit(HOUR)).alias("offset"),
        when(is_copy, price).alias("old_price"),
        when(~is_copy, struct("fact_id", "quoted_at", "price")).alias("quote"),
    )
    combined = with_shifted_copies.unionByName(summaries, allowMissingColumns=True)

    hour_window = Window.partitionBy("coin_id", "hour")
    running_window = hour_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unexpired_window = hour_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    high = greatest(
        F.max(coalesce("quote.price", "high")).over(running_window),
        F.max("old_price").over(unexpired_window),
    )
    low = least(
        F.min(coalesce("quote.price", "low")).over(running_window),
        F.min("old_price").over(unexpired_window),
    )
    count_increment = when(col("quote").isNotNull(), 1).otherwise(col("count"))
    quote_count = F.sum(count_increment).over(running_window) + count("old_price").over(
        unexpired_window
    )

    metrics = {
        f"high_{window_hours}h": high,
        f"low_{window_hours}h": low,
        f"quotes_{window_hours}h": quote_count,
    }
    with_metrics = combined.withColumns(metrics).filter(col("quote").isNotNull())
    return with_metrics.select(
        "quote.fact_id", "coin_id", "quote.quoted_at", "quote.price", *metrics
    )


def compute_max_drawdown(facts: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery time.

    Quotes are grouped by the latest preceding quote at the running maximum. Each such episode contains
    the decline and at most one quote that reaches the peak again, which marks the recovery.
    """
    price = col("price")
    peak_price = col("last_at_peak.price")
    with_peaks = with_preceding_aggregates(
        select_quotes(facts),
        ["coin_id"],
        QUOTE_ORDER,
        period("quoted_at", HOUR),
        last_at_peak=(F.max, struct("price", *QUOTE_ORDER)),
        first_at_peak=(F.min, struct((-price).alias("depth"), "quoted_at")),
    )
    trough = struct((price / peak_price - 1).alias("change"), *QUOTE_ORDER, "price")
    episodes = with_peaks.groupBy(
        "coin_id", "last_at_peak", col("first_at_peak.quoted_at").alias("peak_at")
    ).agg(
        F.min(when(price < peak_price, trough)).alias("trough"),
        F.min(when(price >= peak_price, col("quoted_at"))).alias("recovered_at"),
    )
    drawdown = struct(
        "trough", "peak_at", peak_price.alias("peak_price"), "recovered_at"
    )
    max_drawdowns = episodes.groupBy("coin_id").agg(
        F.min(when(col("trough").isNotNull(), drawdown)).alias("fall")
    )
    return max_drawdowns.select(
        "coin_id",
        coalesce(-col("fall.trough.change"), lit(0.0)).alias("max_drawdown"),
        "fall.peak_at",
        "fall.peak_price",
        col("fall.trough.quoted_at").alias("trough_at"),
        col("fall.trough.price").alias("trough_price"),
        "fall.recovered_at",
    )


def find_supply_changes(
    facts: DataFrame, threshold: float = SUPPLY_CHANGE_THRESHOLD
) -> DataFrame:
    """Find mints and burns: relative changes in circulating supply between consecutive facts above ``threshold``."""
    supply = col("circulating_supply")
    supplies = with_quote_time(facts.filter(is_positive(supply))).select(
        "fact_id", "coin_id", "quoted_at", supply
    )
    with_previous = with_lag_lead(
        supplies,
        ["coin_id"],
        QUOTE_ORDER,
        period("quoted_at", HOUR),
        supply,
        previous_supply=-1,
    )
    change = supply / col("previous_supply") - 1
    return with_previous.filter(F.abs(change) > threshold).select(
        "fact_id",
        "coin_id",
        "quoted_at",
        "previous_supply",
        supply,
        change.alias("change"),
        when(change > 0, "mint").otherwise("burn").alias("kind"),
    )
