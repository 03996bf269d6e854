"""Recover skipped ticks with unambiguous repairs: parse string prices and look up missing names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ticklake.functions.keys import fact_id, normalize_symbol
from ticklake.functions.numbers import INFINITY
from ticklake.functions.reuse import bind, evaluate_once
from ticklake.functions.strict_json import parse_json_object, decode_utf8
from ticklake.operators.balancing import lookup
from ticklake.operators.cleaning import is_usable
from ticklake.operators.dedupe import (
    arrival_order_columns,
    first_per,
    message_key_columns,
)
from ticklake.schemas import TEXT, schema

RECOVERED = "recovered"
COVERED = "covered"
UNUSABLE = "unusable"
# The JSON number grammar from RFC 8259.
JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def parse_string_price(payload: Column) -> Column:
    """Parse a message's string-encoded price; return null unless it is exactly a finite JSON number."""

    def parse_number(text: Column) -> Column:
        number = text.try_cast("double")
        return when(
            text.rlike(JSON_NUMBER_PATTERN) & (F.abs(number) < INFINITY), number
        )

    return bind(
        parse_json_object(decode_utf8(payload), schema(price=TEXT))["price"],
        parse_number,
    )


def repair_ticks(skipped: DataFrame, coins: DataFrame) -> DataFrame:
    """Repair bronze ticks that still have their ``msg_value``, adding ``coin_id`` and ``fact_id``.

    String prices are parsed as numbers, and missing names are filled from ``coins``.
    ``fact_id`` is null for the ticks that cleaning would still skip.
    """
    price = evaluate_once(coalesce("price", parse_string_price(col("msg_value"))))
    priced = skipped.withColumn("price", price).withColumn(
        "coin_id", normalize_symbol("symbol")
    )
    enriched = lookup(
        priced,
        coins.select("coin_id", "coin_name"),
        "coin_id",
        "left",
        spread_by=message_key_columns(skipped),
    )
    repaired = enriched.withColumn("name", coalesce("name", "coin_name")).drop(
        "coin_name"
    )
    return repaired.withColumn(
        "fact_id", when(is_usable(), fact_id("coin_id", "timestamp"))
    )


def with_repair_outcome(repaired: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Add an ``outcome`` column. Only the first tick per ``fact_id`` not in ``existing_facts`` is recovered."""
    order = arrival_order_columns(repaired)
    message_keys = message_key_columns(repaired)
    usable = repaired.filter(col("fact_id").isNotNull()).select("fact_id", *order)
    recovered = first_per(usable, ["fact_id"], order).join(
        existing_facts.select("fact_id").distinct(), "fact_id", "left_anti"
    )
    joined = repaired.join(
        recovered.select(*message_keys, lit(RECOVERED).alias("outcome")),
        message_keys,
        "left",
    )
    fallback_outcome = when(col("fact_id").isNull(), UNUSABLE).otherwise(COVERED)
    return joined.withColumn("outcome", coalesce("outcome", fallback_outcome))
