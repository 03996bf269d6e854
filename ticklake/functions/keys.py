"""Symbol normalization and derivation of keys and partition values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
    upper,
    url_encode,
    when,
    xxhash64,
)

from ticklake.functions.clock import format_utc

# Characters that cleaning strips from a ticker, and the bronze key for ticks without a ticker.
NON_SYMBOL_CHARACTERS = "[^A-Za-z0-9]"
UNKNOWN_KEY = "unknown"

UNDATED = "undated"


def normalize_symbol(symbol: Column | str) -> Column:
    """Keep only a ticker's ASCII letters and digits, then uppercase it: ``sol-123`` becomes ``SOL123``."""
    return upper(regexp_replace(symbol, NON_SYMBOL_CHARACTERS, ""))


def routing_key(symbol: Column | str) -> Column:
    """Return a tick's routing key: its lowercased symbol, including punctuation."""
    return coalesce(lower(symbol), lit(UNKNOWN_KEY))


def folder_name(symbol: Column | str) -> Column:
    """Return the routing key as a partition value that is valid on any file system.

    Bronze is not validated, and one overlong or unprintable symbol must not permanently block the
    stream. Such keys become a readable prefix plus a hash; rows always keep the original symbol.
    """
    key = routing_key(symbol)
    hashed_key = concat_ws(
        "~", left(url_encode(key), lit(40)), lower(F.hex(xxhash64(key)))
    )
    return when(key.rlike(r"\A[ -~]{0,64}\z"), key).otherwise(hashed_key)


def object_key(symbol: Column | str, ingest_ts: Column | str) -> Column:
    """Return a tick's object key, one per symbol and second: ``bronze/qvx/2026-04-27_18-05-09.json``."""
    return concat(
        lit("bronze/"),
        routing_key(symbol),
        format_utc(ingest_ts, "/%s_%02d-%02d-%02d.json"),
    )


def fact_id(symbol: Column | str, timestamp: Column | str) -> Column:
    """Return the hex SHA-256 of ``SYMBOL-timestamp``, or of the symbol alone if the timestamp is null.

    The timestamp is hashed as a string, so the same instant in two formats yields two distinct facts.
    """
    return sha2(concat_ws("-", symbol, timestamp), 256)


def quote_day(timestamp: Column | str) -> Column:
    """Return the gold fact partition value: the timestamp string's date prefix, or ``undated`` if invalid."""
    prefix = substring(timestamp, 1, 10)
    is_date = prefix.try_cast("date").cast("string") == prefix
    return when(is_date, prefix).otherwise(UNDATED)
