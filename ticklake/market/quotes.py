"""Quotes, closes and returns: what the other market modules start from."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_diff,
    lag,
    log,
    sort_array,
    struct,
    unix_date,
    when,
)

from ticklake.functions.clock import utc_day
from ticklake.operators.cleaning import filter_priced_quotes

QUOTE_ORDER = ("quoted_at", "fact_id")


def select_quotes(facts: DataFrame, *extra: str) -> DataFrame:
    """The id, coin, time and price of each quote, and the ``extra`` fact columns."""
    # Joins on the coin add this filter to their branch. With it on all branches, they share their shuffles.
    of_a_coin = facts.filter(col("coin_id").isNotNull())
    return filter_priced_quotes(of_a_coin).select(
        "fact_id", "coin_id", "quoted_at", "price", *extra
    )


def quote_order_struct(*columns: str) -> Column:
    """A struct that sorts as quotes do and carries ``columns``; its ``max`` is the last quote of a group."""
    return struct(*QUOTE_ORDER, *columns)


def get_daily_closes(facts: DataFrame, *extra: str) -> DataFrame:
    """Per coin and day with quotes, the ``close`` and the ``extra`` columns of that last quote.

    The result has at most one row per coin and day, so windows over a coin's closes stay small.
    """
    closes = select_quotes(facts, *extra).groupBy(
        "coin_id", utc_day("quoted_at").alias("day")
    )
    return closes.agg(F.max(quote_order_struct("price", *extra)).alias("last")).select(
        "coin_id",
        "day",
        col("last.price").alias("close"),
        *[f"last.{name}" for name in extra],
    )


def coin_day_window(first: int, last: int) -> WindowSpec:
    """A coin's rows from ``first`` to ``last`` calendar days after each row's day; negative is before."""
    return _day_ordered_window().rangeBetween(first, last)


def sorted_trailing_values(value: Column | str, days: int) -> Column:
    """The coin's values on the ``days`` calendar days before each row's day, as a sorted array."""
    return sort_array(collect_list(value).over(coin_day_window(-days, -1)))


def previous_day_value(value: Column | str) -> Column:
    """``value`` of the coin's row on the calendar day before; gaps are not bridged."""
    return when(
        date_diff("day", lag("day").over(_day_ordered_window())) == 1,
        lag(value).over(_day_ordered_window()),
    )


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and the simple ``daily_return``; both are null after a day without quotes."""
    paired = closes.withColumn("previous_close", previous_day_value("close"))
    return paired.withColumn("daily_return", col("close") / col("previous_close") - 1)


def compute_log_returns(facts: DataFrame) -> DataFrame:
    """Per coin and day that follows a day with a close, the logarithm of the ratio of the two closes."""
    returns = get_daily_closes(facts).withColumn(
        "log_return", log(col("close") / previous_day_value("close"))
    )
    return returns.filter(col("log_return").isNotNull()).select(
        "coin_id", "day", "log_return"
    )


def _day_ordered_window() -> WindowSpec:
    return Window.partitionBy("coin_id").orderBy(unix_date("day"))
