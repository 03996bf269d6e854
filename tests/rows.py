"""Factories for small test rows. All coins and values are synthetic."""

import hashlib
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2026, 4, 27, tzinfo=UTC)
NOON = "2026-04-27T12:00:00Z"
RUN_TIMESTAMP = "2026-04-28T00:00:00.000000Z"


def at(seconds: float = 0, **more: float) -> datetime:
    return START + timedelta(seconds=seconds, **more)


def format_source_timestamp(dt: datetime, whole: bool = False) -> str:
    """Format a datetime as an ISO 8601 source timestamp, with milliseconds unless ``whole`` is set."""
    return (
        dt.replace(tzinfo=None).isoformat(
            timespec="seconds" if whole else "milliseconds"
        )
        + "Z"
    )


def make_fact_id(symbol: str, timestamp: str | None) -> str:
    return hashlib.sha256(
        (symbol if timestamp is None else f"{symbol}-{timestamp}").encode()
    ).hexdigest()


def tick(
    seq: int,
    symbol: str | None = "AAA",
    price: float | None = 1.0,
    timestamp: str | None = NOON,
    **more,
) -> dict:
    metrics = {
        "price": price,
        "market_cap": 2.2e12 + 1,
        "volume": 5e10,
        "circulating_supply": 1.97e7,
    }
    row = {
        "ingest_seq": seq,
        "ingest_ts": at(seq % 100_000),
        "name": "Alpha",
        "symbol": symbol,
        "timestamp": timestamp,
    }
    return row | metrics | more


def cleaned(
    seq: int,
    symbol: str = "AAA",
    price: float = 1.0,
    timestamp: str | None = NOON,
    **more,
) -> dict:
    metrics = {
        "price": price,
        "market_cap_usd": 2.2e12 + 1,
        "volume_24h_usd": 5e10,
        "circulating_supply": 1.97e7,
    }
    row = {
        "ingest_seq": seq,
        "ingest_ts": at(seq % 100_000),
        "coin_name": "Alpha",
        "symbol": symbol,
    }
    return (
        row
        | metrics
        | {
            "timestamp": timestamp,
            "processed_at": RUN_TIMESTAMP,
            "source": "feed",
            "currency": "USD",
        }
        | more
    )


def make_fact(coin_id: str, timestamp: str | None, price: float = 1.0, **more) -> dict:
    metrics = {
        "price": price,
        "market_cap_usd": price * 1e7,
        "volume_24h_usd": 1e5,
        "circulating_supply": 1e7,
    }
    row = {
        "fact_id": make_fact_id(coin_id, timestamp),
        "coin_id": coin_id,
        "timestamp": timestamp,
        "processed_at": RUN_TIMESTAMP,
    }
    return row | metrics | more


def make_coin(symbol: str, name: str = "Alpha", **more) -> dict:
    row = {
        "coin_id": symbol,
        "coin_name": name,
        "symbol": symbol,
        "source": "feed",
        "currency": "USD",
    }
    return row | {"created_at": RUN_TIMESTAMP} | more


def make_message(
    offset: int, value: dict | bytes | None, partition: int = 0, **more
) -> dict:
    encoded = json.dumps(value).encode() if isinstance(value, dict) else value
    row = {
        "msg_offset": offset,
        "msg_partition": partition,
        "broker_ts": at(offset % 100_000),
        "msg_value": encoded,
    }
    return row | more


def make_payload(
    symbol: str | None = "AAA",
    price: object = 1.0,
    timestamp: str | None = NOON,
    **more,
) -> dict:
    row = tick(0, symbol, price, timestamp)
    return {
        name: value for name, value in row.items() if not name.startswith("ingest")
    } | more


def make_quote(
    api_id: object,
    symbol: object = "aaa",
    price: object = 1.0,
    last_updated: object = NOON,
    **more,
) -> dict:
    metrics = {
        "current_price": price,
        "market_cap": 2200000000001,
        "total_volume": 5e10,
        "circulating_supply": 19700000,
    }
    return (
        {"id": api_id, "symbol": symbol, "name": "Alpha", "last_updated": last_updated}
        | metrics
        | more
    )


def make_response(response_id: int, body: list | str | None, **more) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    row = {
        "response_id": response_id,
        "fetched_at": at(10 * response_id),
        "requested_ids": [],
        "http_status": 200,
        "body": text,
    }
    return row | more


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, for asserting that a job did not modify them."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
