"""Convert API responses to topic messages, and messages to bronze ticks."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    encode,
    lit,
    posexplode_outer,
    size,
    struct,
    to_json,
    upper,
    when,
)
from pyspark.sql.types import StructType

from ticklake.functions.clock import SECOND, period_start
from ticklake.functions.keys import object_key, routing_key
from ticklake.functions.reuse import evaluate_once
from ticklake.functions.strict_json import (
    parse_json_object,
    parse_json_object_array,
    extract_undeclared_fields,
    decode_utf8,
)
from ticklake.operators.balancing import lookup, spread
from ticklake.operators.dedupe import message_key_columns
from ticklake.operators.messages import build_message_id
from ticklake.schemas import EMPTY_SCHEMA, SNAPSHOT_SCHEMA, TICK_SCHEMA, schema

# Maps quote API field names to tick field names.
TICK_FIELDS = {
    "name": "name",
    "symbol": "symbol",
    "current_price": "price",
    "market_cap": "market_cap",
    "total_volume": "volume",
    "circulating_supply": "circulating_supply",
    "last_updated": "timestamp",
}


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode each response body into one row per element, with its ``position`` and ``api_id``.

    An empty array produces no rows. A body that is not a JSON array produces one row of nulls with
    ``is_corrupt`` set and the body in ``corrupt_text``, so that failed polls can still be counted.
    """
    parsed = spread(responses, "response_id").withColumn(
        "coins", evaluate_once(parse_json_object_array(col("body"), SNAPSHOT_SCHEMA))
    )
    is_corrupt = col("coins").isNull()
    coins = parsed.filter(is_corrupt | (size("coins") > 0)).select(
        "response_id",
        "fetched_at",
        posexplode_outer("coins").alias("position", "coin"),
        is_corrupt.alias("is_corrupt"),
        when(is_corrupt, col("body")).alias("corrupt_text"),
    )
    flattened = coins.select(
        "response_id", "fetched_at", "position", "coin.*", "is_corrupt", "corrupt_text"
    )
    return flattened.withColumnRenamed("id", "api_id")


def filter_by_watchlist(
    coins: DataFrame, watchlist: DataFrame | Collection[str], column: str = "api_id"
) -> DataFrame:
    """Keep coins whose ``column`` value is in the watchlist, plus all rows from corrupt responses.

    ``watchlist`` is a collection of values or a DataFrame with that column. Nulls never match.
    """
    if not isinstance(watchlist, DataFrame):
        return coins.filter(col("is_corrupt") | col(column).isin(list(watchlist)))
    watchlist_keys = (
        watchlist.select(column).distinct().withColumn("_watched", lit(True))
    )
    joined = lookup(
        coins, watchlist_keys, column, "left", spread_by=["response_id", "position"]
    )
    return joined.filter(col("is_corrupt") | col("_watched")).drop("_watched")


def project_ticks(coins: DataFrame) -> DataFrame:
    """Select the seven tick fields and the feed position of each coin, upper-casing the symbol."""
    fields = [col(source).alias(target) for source, target in TICK_FIELDS.items()]
    return coins.select("response_id", "fetched_at", "position", *fields).withColumn(
        "symbol", upper("symbol")
    )


def tick_to_json() -> Column:
    """Serialize a row's tick fields as a UTF-8 JSON object, including nulls."""
    return encode(
        to_json(struct(*TICK_SCHEMA.names), {"ignoreNullFields": "false"}), "UTF-8"
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode each row from ``project_ticks`` as a topic message with a payload and a ``msg_id``.

    A broker assigns its own partitions, offsets and timestamps. A file-backed topic has no broker,
    so the response id serves as the partition and the array position as the offset. This keeps
    messages unique and in arrival order without any coordination between tasks.
    """
    return ticks.select(
        col("position").cast("long").alias("msg_offset"),
        col("response_id").alias("msg_partition"),
        col("fetched_at").alias("broker_ts"),
        tick_to_json().alias("msg_value"),
        build_message_id().alias("msg_id"),
    ).fillna({"msg_offset": 0})


def build_tick_messages(
    responses: DataFrame, watchlist: DataFrame | Collection[str]
) -> DataFrame:
    """Build one message per watched coin in each response, and one with null fields per corrupt response."""
    return encode_ticks(
        project_ticks(filter_by_watchlist(flatten_responses(responses), watchlist))
    )


def decode_ticks(
    messages: DataFrame,
    extra_fields: StructType = EMPTY_SCHEMA,
    carried: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode each message into an unvalidated bronze tick, including any declared ``extra_fields``.

    A payload that is not a UTF-8 JSON object produces null fields and sets ``is_corrupt``. It is kept in
    ``corrupt_text``, or in ``corrupt_bytes`` if it is invalid UTF-8. The ``carried`` columns are appended.
    """
    text = decode_utf8("msg_value")
    tick = evaluate_once(parse_json_object(text, schema(TICK_SCHEMA, extra_fields)))
    decoded = spread(messages, "msg_partition", "msg_offset").withColumn("tick", tick)
    is_corrupt = col("tick").isNull()
    return decoded.select(
        "msg_partition",
        col("msg_offset").alias("ingest_seq"),
        col("broker_ts").alias("ingest_ts"),
        "tick.*",
        is_corrupt.alias("is_corrupt"),
        when(is_corrupt, text).alias("corrupt_text"),
        when(is_corrupt & text.isNull(), col("msg_value")).alias("corrupt_bytes"),
        *carried,
    )


def landed_ticks(
    messages: DataFrame, extra_fields: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Decode like ``decode_ticks``, collecting all other fields in ``undeclared`` and keeping any ``msg_id``."""
    undeclared = extract_undeclared_fields(
        col("msg_value").cast("string"), schema(TICK_SCHEMA, extra_fields).names
    )
    id_columns = ["msg_id"] if "msg_id" in messages.columns else []
    ticks = decode_ticks(messages, extra_fields, [*id_columns, "msg_value"])
    return ticks.withColumn("undeclared", when(~col("is_corrupt"), undeclared)).drop(
        "msg_value"
    )


def last_write_wins(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per symbol and arrival second, with the number of ticks it would overwrite.

    Bronze keeps every tick; this view measures the data loss of storing one file per symbol and second.
    """
    sortable_tick = struct(
        "ingest_seq", *[name for name in ticks.columns if name != "ingest_seq"]
    )
    latest = ticks.groupBy(
        routing_key("symbol").alias("_key"),
        period_start("ingest_ts", SECOND).alias("_second"),
    ).agg(
        F.max(sortable_tick).alias("tick"),
        (count_distinct(struct(*message_key_columns(ticks))) - 1).alias("overwritten"),
    )
    return latest.select(
        object_key("tick.symbol", "tick.ingest_ts").alias("object_key"),
        "tick.*",
        "overwritten",
    )
