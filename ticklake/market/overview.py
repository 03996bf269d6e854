"""Market-wide rankings, shares, indices and totals.

The number of coins grows with the data, so no window partition here holds all coins for a day. Tables
with one row per day are bounded by the date range and are broadcast.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    product,
    row_number,
    try_divide,
    when,
)

from ticklake.functions.clock import week_start
from ticklake.functions.numbers import INFINITY, is_positive, magnitude_band
from ticklake.market.as_of import get_latest_quotes
from ticklake.market.quotes import (
    get_daily_closes,
    previous_day_value,
    with_previous_close,
)
from ticklake.operators.ranking import rank_descending
from ticklake.operators.windows import with_preceding_aggregates
from ticklake.sources.scratch import materialize

MOVERS_PER_SIDE = 5
INDEX_BASE = 1000.0
MAX_WEIGHT = 0.2
LARGE_CAP, MID_CAP = 1e9, 1e7


def build_market_board(facts: DataFrame, coins: DataFrame) -> DataFrame:
    """Return each coin's latest quote with its name, 24-hour price change and market cap rank."""
    latest_quotes = materialize(get_latest_quotes(facts))
    has_cap = coalesce(is_positive("market_cap_usd"), lit(False))
    ranks = rank_descending(latest_quotes.filter(has_cap), "market_cap_usd", "cap_rank")
    # Coins without a market cap bypass the join to avoid skew: they would all shuffle to one task.
    return (
        latest_quotes.filter(has_cap)
        .join(ranks, "market_cap_usd")
        .unionByName(latest_quotes.filter(~has_cap), allowMissingColumns=True)
        .join(coins.select("coin_id", "coin_name"), "coin_id", "left")
        .select(
            "coin_id",
            "coin_name",
            "quoted_at",
            "price",
            "market_cap_usd",
            "volume_24h_usd",
            (col("price") / col("earlier_price") - 1).alias("change_24h"),
            "cap_rank",
        )
    )


def get_top_movers(
    facts: DataFrame, coins: DataFrame, top_n: int = MOVERS_PER_SIDE
) -> DataFrame:
    """Return each day's top gainers and losers. Spark applies the limit per partition before the shuffle."""
    daily_return = col("daily_return")
    nonzero_returns = with_previous_close(get_daily_closes(facts)).filter(
        daily_return != 0
    )
    with_side = nonzero_returns.withColumn(
        "side", when(daily_return > 0, "gainer").otherwise("loser")
    )
    position = row_number().over(
        Window.partitionBy("day", "side").orderBy(F.abs(daily_return).desc(), "coin_id")
    )
    movers = with_side.withColumn("position", position).filter(col("position") <= top_n)
    return movers.join(coins.select("coin_id", "coin_name"), "coin_id", "left").select(
        "day", "side", "position", "coin_id", "coin_name", "close", "daily_return"
    )


def get_closing_market_caps(facts: DataFrame) -> DataFrame:
    """Return the daily closing market caps that are finite and positive, with no fallback to earlier quotes."""
    closes = get_daily_closes(facts, "market_cap_usd")
    return closes.filter(is_positive("market_cap_usd")).select(
        "day", "coin_id", "market_cap_usd"
    )


def compute_dominance(facts: DataFrame) -> DataFrame:
    """Compute each coin's daily share of total market cap, its rank and the cumulative share through that rank."""
    market_caps = get_closing_market_caps(facts)
    market_cap = col("market_cap_usd")
    daily_totals = market_caps.groupBy("day").agg(F.sum(market_cap).alias("total"))
    ranked = with_preceding_aggregates(
        market_caps,
        ["day"],
        [market_cap.desc(), "coin_id"],
        -magnitude_band(market_cap),
        coins_above=(F.sum, lit(1)),
        cap_above=(F.sum, market_cap),
    )
    return ranked.join(broadcast(daily_totals), "day").select(
        *market_caps.columns,
        (market_cap / col("total")).alias("dominance"),
        (coalesce("coins_above", lit(0)) + 1).cast("int").alias("cap_rank"),
        ((coalesce("cap_above", lit(0)) + market_cap) / col("total")).alias(
            "cumulative_dominance"
        ),
    )


def compute_market_index(facts: DataFrame) -> DataFrame:
    """Compute a daily index of coin returns, weighted by the previous day's market caps.

    Only coins with a close on both days are included, so listings and delistings cause no discontinuity.
    """
    market_cap = col("market_cap_usd")
    closes = with_previous_close(get_daily_closes(facts, "market_cap_usd"))
    closes = closes.withColumn(
        "weight", previous_day_value(when(is_positive(market_cap), market_cap))
    )
    index_returns = closes.groupBy("day").agg(
        count("weight").alias("members"),
        (F.sum(col("weight") * col("daily_return")) / F.sum("weight")).alias(
            "index_return"
        ),
    )
    # The unpartitioned window is safe because one row per calendar day fits in a single task.
    cumulative_growth = product(1 + coalesce("index_return", lit(0.0))).over(
        Window.orderBy("day")
    )
    return index_returns.withColumn("index_level", INDEX_BASE * cumulative_growth)


def compute_capped_weights(
    facts: DataFrame, max_weight: float = MAX_WEIGHT
) -> DataFrame:
    """Compute daily market cap weights, redistributing any excess over ``max_weight`` to the other coins.

    Redistribution converges to ``min(max_weight, k * market_cap)``. If the ``j`` largest coins are capped,
    ``k`` is the remaining weight divided by the remaining market cap; the true ``k`` is the maximum over ``j``.
    Fewer than ``1 / max_weight`` coins can be capped, so no iteration is needed.
    """
    market_caps = get_closing_market_caps(facts)
    market_cap = col("market_cap_usd")
    max_capped = math.floor(1 / max_weight)
    position = row_number().over(
        Window.partitionBy("day").orderBy(market_cap.desc(), "coin_id")
    )
    top_coins = market_caps.select("day", "coin_id", position.alias("position")).filter(
        col("position") <= max_capped
    )

    # Sum the uncapped coins directly: subtracting a dominant coin from the total would lose precision.
    ranked = market_caps.join(broadcast(top_coins), ["day", "coin_id"], "left").fillna(
        {"position": max_capped + 1}
    )
    candidate_scales = [
        try_divide(
            lit(1 - num_capped * max_weight),
            F.sum(when(col("position") > num_capped, market_cap)),
        )
        for num_capped in range(max_capped + 1)
    ]
    daily_scales = ranked.groupBy("day").agg(
        greatest(*candidate_scales).alias("k"), count(lit(1)).alias("coins")
    )
    weight = when(col("coins") <= max_capped, 1 / col("coins")).otherwise(
        least(lit(max_weight), col("k") * market_cap)
    )
    return market_caps.join(broadcast(daily_scales), "day").select(
        *market_caps.columns, weight.alias("weight")
    )


def build_weekly_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate coin counts, close counts and traded volume by week and market cap tier; null marks a subtotal."""
    market_cap = col("market_cap_usd")
    volume = col("volume_24h_usd")
    tier = when(
        is_positive(market_cap),
        when(market_cap >= LARGE_CAP, "large")
        .when(market_cap >= MID_CAP, "mid")
        .otherwise("small"),
    )
    closes = get_daily_closes(facts, "market_cap_usd", "volume_24h_usd").withColumns(
        {"week_start": week_start("day"), "tier": coalesce(tier, lit("unknown"))}
    )
    totals = closes.cube("week_start", "tier").agg(
        count_distinct("coin_id").alias("coins"),
        count(lit(1)).alias("coin_days"),
        F.sum(when((volume >= 0) & (volume < INFINITY), volume)).alias("volume_usd"),
    )
    return totals.filter(col("coin_days") > 0)
