"""Explicit schemas for all stored tables. Additional silver fields are inferred only on request."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
NUMBER = DoubleType()
LONG = LongType()
FLAG = BooleanType()
INSTANT = TimestampType()
DATE = DateType()
BYTES = BinaryType()


def schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``fields`` as nullable fields."""
    inherited = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        inherited + [StructField(name, data_type) for name, data_type in fields.items()]
    )


RESPONSE_SCHEMA = schema(
    response_id=LONG,
    fetched_at=INSTANT,
    requested_ids=ArrayType(TEXT),
    http_status=IntegerType(),
    body=TEXT,
)
WATCHLIST_SCHEMA = schema(api_id=TEXT, added_at=INSTANT)

# One element of a response body, using the quote API's field names.
SNAPSHOT_SCHEMA = schema(
    id=TEXT,
    name=TEXT,
    symbol=TEXT,
    current_price=NUMBER,
    market_cap=NUMBER,
    total_volume=NUMBER,
    circulating_supply=NUMBER,
    last_updated=TEXT,
)

# The JSON payload of a topic message. `timestamp` stays the raw source string because fact ids hash it.
TICK_SCHEMA = schema(
    name=TEXT,
    symbol=TEXT,
    price=NUMBER,
    market_cap=NUMBER,
    volume=NUMBER,
    circulating_supply=NUMBER,
    timestamp=TEXT,
)
MESSAGE_SCHEMA = schema(
    msg_offset=LONG, msg_partition=LONG, broker_ts=INSTANT, msg_value=BYTES
)
# Optional producer-assigned message id. It is sent alongside the payload and is stable across retries.
MESSAGE_ID_SCHEMA = schema(msg_id=TEXT)
SENT_MESSAGE_SCHEMA = schema(MESSAGE_SCHEMA, MESSAGE_ID_SCHEMA)

ARRIVAL_SCHEMA = schema(ingest_seq=LONG, ingest_ts=INSTANT)
BRONZE_TICK_SCHEMA = schema(ARRIVAL_SCHEMA, TICK_SCHEMA)
SILVER_TICK_SCHEMA = schema(
    ARRIVAL_SCHEMA,
    coin_name=TEXT,
    symbol=TEXT,
    price=NUMBER,
    market_cap_usd=NUMBER,
    volume_24h_usd=NUMBER,
    circulating_supply=NUMBER,
    timestamp=TEXT,
    processed_at=TEXT,
    source=TEXT,
    currency=TEXT,
)

# Offsets are unique only within a topic partition, so the stored layers keep the partition too.
MESSAGE_PARTITION_SCHEMA = schema(msg_partition=LONG)
CORRUPT_RECORD_SCHEMA = schema(is_corrupt=FLAG, corrupt_text=TEXT, corrupt_bytes=BYTES)
BRONZE_SCHEMA = schema(
    BRONZE_TICK_SCHEMA, MESSAGE_PARTITION_SCHEMA, CORRUPT_RECORD_SCHEMA
)
SILVER_SCHEMA = schema(SILVER_TICK_SCHEMA, MESSAGE_PARTITION_SCHEMA)
# Bronze column for message fields that were not in the declared schema at ingestion time.
UNDECLARED_FIELDS_SCHEMA = schema(undeclared=MapType(TEXT, VariantType()))

DIM_SCHEMA = schema(
    coin_id=TEXT,
    coin_name=TEXT,
    symbol=TEXT,
    source=TEXT,
    currency=TEXT,
    created_at=TEXT,
)
FACT_SCHEMA = schema(
    fact_id=TEXT,
    coin_id=TEXT,
    timestamp=TEXT,
    price=NUMBER,
    market_cap_usd=NUMBER,
    volume_24h_usd=NUMBER,
    circulating_supply=NUMBER,
    processed_at=TEXT,
)

# The measure columns of a quote, as named in silver and gold.
MEASURES = ("price", "market_cap_usd", "volume_24h_usd", "circulating_supply")

# The star schema keyed by the API's coin id. `response_id` and `position` locate a version's first tick.
COIN_VERSION_SCHEMA = schema(
    version_id=TEXT,
    api_id=TEXT,
    version=IntegerType(),
    coin_name=TEXT,
    symbol=TEXT,
    valid_from=INSTANT,
    valid_to=INSTANT,
    response_id=LONG,
    position=IntegerType(),
)
VERSIONED_FACT_SCHEMA = schema(
    quote_id=TEXT,
    version_id=TEXT,
    api_id=TEXT,
    timestamp=TEXT,
    **dict.fromkeys(MEASURES, NUMBER)
)

EMPTY_SCHEMA = schema()
