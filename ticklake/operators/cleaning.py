"""Validation rules and transformations that turn bronze ticks into silver rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from ticklake.functions.clock import QUOTE_TIME_PATTERN, format_run_timestamp
from ticklake.functions.keys import normalize_symbol
from ticklake.functions.numbers import is_positive
from ticklake.schemas import CORRUPT_RECORD_SCHEMA

# Default lineage values for the feed, and the bronze-to-silver column name mapping.
CURRENCY = "USD"
SOURCE = "coingecko"
SILVER_COLUMN_RENAMES = {
    "name": "coin_name",
    "market_cap": "market_cap_usd",
    "volume": "volume_24h_usd",
}


def get_rejection_rules() -> dict[str, Column]:
    """Return a mapping from each rejection reason to the condition that triggers it.

    Empty strings, NaN prices and unparseable timestamps are not rejected: silver preserves the source
    values, and downstream reports apply their own filters.
    """
    return {
        "null_name": col("name").isNull(),
        "null_symbol": col("symbol").isNull(),
        "null_price": col("price").isNull(),
        "nonpositive_price": col("price").isNotNull() & (col("price") <= 0),
    }


def is_usable() -> Column:
    """Return a predicate that is true when a tick passes all validation rules. It is never null."""
    is_valid = lit(True)
    for condition in get_rejection_rules().values():
        is_valid &= ~condition
    return is_valid


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null name and symbol and a positive price."""
    return ticks.filter(is_usable())


def filter_rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Return invalid ticks, listing every failed rule in the comma-separated ``reasons`` column."""
    reasons = concat_ws(
        ",",
        *[
            when(condition, reason)
            for reason, condition in get_rejection_rules().items()
        ]
    )
    return ticks.filter(~is_usable()).withColumn("reasons", reasons)


def normalise_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with normalized symbols. Validation runs first, so ``--`` is kept and becomes ``''``."""
    return filter_valid_ticks(ticks).withColumn("symbol", normalize_symbol("symbol"))


def with_quote_time(df: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string into ``quoted_at``, dropping rows with an invalid timestamp."""
    raw_timestamp = col("timestamp")
    parsed_df = df.filter(raw_timestamp.rlike(QUOTE_TIME_PATTERN)).withColumn(
        "quoted_at", raw_timestamp.try_cast("timestamp")
    )
    return parsed_df.filter(col("quoted_at").isNotNull())


def filter_priced_quotes(df: DataFrame) -> DataFrame:
    """Return ticks or facts with a finite positive price and a valid timestamp, as required for a price series."""
    return with_quote_time(df.filter(is_positive("price")))


def rename_columns(ticks: DataFrame) -> DataFrame:
    """Rename columns to their silver names, which make the entity or unit explicit."""
    return ticks.withColumnsRenamed(SILVER_COLUMN_RENAMES)


def add_lineage(
    df: DataFrame,
    run_ts: datetime | None = None,
    currency: str = CURRENCY,
    source: str = SOURCE,
) -> DataFrame:
    """Add lineage columns for the processing time, data source and quote currency."""
    return df.withColumns(
        {
            "processed_at": format_run_timestamp(run_ts),
            "source": lit(source),
            "currency": lit(currency),
        }
    )


def clean_ticks(
    ticks: DataFrame,
    run_ts: datetime | None = None,
    currency: str = CURRENCY,
    source: str = SOURCE,
) -> DataFrame:
    """Validate and normalize bronze ticks, rename columns and add lineage. Duplicates and extra columns are kept."""
    return add_lineage(
        rename_columns(normalise_valid_ticks(ticks).drop(*CORRUPT_RECORD_SCHEMA.names)),
        run_ts,
        currency,
        source,
    )


def load_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the ticks loaded and skipped during cleaning."""
    return [
        count_if(is_usable()).alias("loaded"),
        count_if(~is_usable()).alias("skipped"),
    ]
