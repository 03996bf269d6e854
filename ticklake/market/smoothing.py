"""Exponential moving average (EMA) over irregular quotes, without a sequential scan of any coin's quotes.

The recurrence is ``ema = w * previous ema + (1 - w) * price``, where ``w`` halves with every half-life
since the previous quote. Unrolled, the EMA is a sum with one term ``(1 - w) * price`` per quote, each
decaying with the same half-life. Terms scaled to the same reference time are additive, so they are
summed per coin and hour, and then accumulated across hours.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expm1,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from ticklake.functions.clock import HOUR, floor_div, period
from ticklake.market.quotes import QUOTE_ORDER, select_quotes

# Limit the epoch length so that scaled terms stay well within the range of a double.
HALF_LIVES_PER_EPOCH = 64


def compute_price_ema(facts: DataFrame, half_life_hours: int = 24) -> DataFrame:
    """Return each quote with its coin's price EMA, weighted by elapsed time rather than quote count."""
    price = col("price")
    quote_micros = unix_micros("quoted_at")
    hour_window = Window.partitionBy("coin_id", "hour").orderBy(*QUOTE_ORDER)
    # The term for each hour's first quote depends on an earlier hour, so it is null here.
    quotes = select_quotes(facts).withColumn("hour", period("quoted_at", HOUR))
    quotes = quotes.withColumn(
        "term",
        _ema_term(
            price, lag(quote_micros).over(hour_window), quote_micros, half_life_hours
        ),
    )
    carryover = _compute_hourly_carryover(quotes, half_life_hours)

    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    term_sum = col("carried") + coalesce(F.sum("term").over(running_window), lit(0.0))
    ema = term_sum / _intra_hour_growth_factor(quote_micros, half_life_hours)
    # Clamp the EMA so rounding errors cannot push it outside the running price range, even for a constant price.
    low = least("low", F.min(price).over(running_window))
    high = greatest("high", F.max(price).over(running_window))
    # Every hour has a matching row. An inner join would add a filter to only one side and prevent shuffle reuse.
    return quotes.join(carryover, ["coin_id", "hour"], "left").select(
        "fact_id",
        "coin_id",
        "quoted_at",
        price,
        least(greatest(ema, low), high).alias("ema"),
    )


def _compute_hourly_carryover(quotes: DataFrame, half_life_hours: int) -> DataFrame:
    """For each coin and hour, compute the sum of terms through its first quote and the low and high of prior hours."""
    hourly_stats = quotes.groupBy("coin_id", "hour").agg(
        coalesce(F.sum("term"), lit(0.0)).alias("later_terms"),
        F.max(when(col("term").isNull(), col("price"))).alias("first_price"),
        unix_micros(F.min("quoted_at")).alias("first"),
        unix_micros(F.max("quoted_at")).alias("last"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    coin_window = Window.partitionBy("coin_id").orderBy("hour")
    preceding_window = coin_window.rowsBetween(Window.unboundedPreceding, -1)
    first_price = col("first_price")
    first_micros = col("first")
    # A coin's first quote initialises the EMA, so it gets full weight.
    first_term = coalesce(
        _ema_term(
            first_price, lag("last").over(coin_window), first_micros, half_life_hours
        ),
        first_price * _intra_hour_growth_factor(first_micros, half_life_hours),
    )
    hourly_stats = hourly_stats.withColumns(
        {
            "first_term": first_term,
            "low": F.min("low").over(preceding_window),
            "high": F.max("high").over(preceding_window),
        }
    )
    hourly_stats = _with_decayed_sum(
        hourly_stats, col("first_term") + col("later_terms"), half_life_hours
    )
    return hourly_stats.select(
        "coin_id",
        "hour",
        (col("past") + col("first_term")).alias("carried"),
        "low",
        "high",
    )


def _with_decayed_sum(
    hourly_stats: DataFrame, terms: Column, half_life_hours: int
) -> DataFrame:
    """Add ``past``: the sum of ``terms`` over the coin's prior hours, decayed to the start of the current hour.

    A running sum requires scaling all terms to one reference time, but the scale factor would overflow over
    a long history. The sum therefore restarts each epoch, and the decayed totals of prior epochs are added.
    """
    epoch_hours = HALF_LIVES_PER_EPOCH * half_life_hours
    growth_factor = F.pow(lit(2.0), pmod("hour", lit(epoch_hours)) / half_life_hours)
    coin_window = Window.partitionBy("coin_id").orderBy("hour")
    epoch_window = Window.partitionBy("coin_id", "epoch").orderBy("hour")
    preceding_frame = (Window.unboundedPreceding, -1)

    epoch_total = struct("epoch", (col("in_epoch") + col("scaled")).alias("total"))
    with_epoch_sums = (
        hourly_stats.withColumns(
            {
                "epoch": floor_div(col("hour"), epoch_hours),
                "scaled": terms * growth_factor,
            }
        )
        .withColumn(
            "in_epoch",
            coalesce(
                F.sum("scaled").over(epoch_window.rowsBetween(*preceding_frame)),
                lit(0.0),
            ),
        )
        .withColumn(
            "ended", when(lead("epoch").over(coin_window) > col("epoch"), epoch_total)
        )
        .withColumn(
            "epochs",
            collect_list("ended").over(coin_window.rowsBetween(*preceding_frame)),
        )
    )

    def add_decayed_total(acc: Column, prior_epoch: Column) -> Column:
        return acc + prior_epoch.total * F.pow(
            lit(0.5), (col("epoch") - prior_epoch.epoch) * HALF_LIVES_PER_EPOCH
        )

    return with_epoch_sums.withColumn(
        "past",
        (aggregate("epochs", lit(0.0), add_decayed_total) + col("in_epoch"))
        / growth_factor,
    )


def _ema_term(
    price: Column, previous_micros: Column, quote_micros: Column, half_life_hours: int
) -> Column:
    """Return ``(1 - w) * price`` for a quote, scaled to the start of its hour. Timestamps are in microseconds."""
    smoothing_factor = -expm1(
        (previous_micros - quote_micros) / (half_life_hours * HOUR) * math.log(2)
    )
    return (
        price
        * smoothing_factor
        * _intra_hour_growth_factor(quote_micros, half_life_hours)
    )


def _intra_hour_growth_factor(quote_micros: Column, half_life_hours: int) -> Column:
    """Return the inverse decay factor that scales a term at ``quote_micros`` to the start of its hour."""
    return F.pow(lit(2.0), pmod(quote_micros, lit(HOUR)) / (half_life_hours * HOUR))
