"""Test encoding API responses as messages and decoding them. All corrupt bodies and values are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal, assert_matches_table, run_reference_sql
from tests.rows import (
    at,
    make_df,
    make_message,
    make_payload,
    make_quote,
    make_response,
    tick,
)
from ticklake.operators import ingest
from ticklake.operators.messages import parse_message_id
from ticklake.plans import steps
from ticklake.schemas import (
    BRONZE_TICK_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    TICK_SCHEMA,
    WATCHLIST_SCHEMA,
)
from ticklake.sources.topic import KafkaTopic, from_kafka_records, to_kafka_records


def get_published_payloads(spark, bodies, watchlist):
    responses_df = make_df(
        spark,
        [make_response(response_id, body) for response_id, body in enumerate(bodies)],
        RESPONSE_SCHEMA,
    )
    messages_df = ingest.build_tick_messages(responses_df, watchlist).orderBy(
        "msg_partition", "msg_offset"
    )
    return [json.loads(row.msg_value) for row in messages_df.collect()]


def test_publishes_one_message_per_watchlist_coin(spark):
    body = [
        make_quote("alpha", "aaa", 110000),
        make_quote("other"),
        make_quote("beta", "bß", 0.5, market_cap=None),
    ]
    assert get_published_payloads(spark, [body], ["alpha", "beta"]) == [
        make_payload("AAA", 110000),
        make_payload("BSS", 0.5, market_cap=None),
    ]


def test_empty_response_produces_no_messages(spark):
    assert get_published_payloads(spark, ["[]"], ["alpha"]) == []


@pytest.mark.parametrize("as_table", [False, True])
def test_corrupt_response_produces_one_all_null_message(spark, as_table):
    watchlist = (
        make_df(spark, [{"api_id": None}, {"api_id": "alpha"}], WATCHLIST_SCHEMA)
        if as_table
        else ["alpha"]
    )
    bodies = ['{"status": 1}', '[{"id": "alpha"', None, [make_quote(None)]]
    assert (
        get_published_payloads(spark, bodies, watchlist)
        == [dict.fromkeys(TICK_SCHEMA.names)] * 3
    )


def test_watchlist_filter_supports_custom_key_column(spark):
    coins_df = ingest.flatten_responses(
        make_df(
            spark,
            [make_response(1, [make_quote("a", "x"), make_quote("b", "y")])],
            RESPONSE_SCHEMA,
        )
    )
    assert_rows_equal(
        ingest.filter_by_watchlist(coins_df, ["y"], "symbol").select("api_id"), [("b",)]
    )


def test_corrupt_responses_preserve_raw_text(spark):
    coins_df = ingest.flatten_responses(
        make_df(
            spark,
            [make_response(1, "<html>"), make_response(2, [None])],
            RESPONSE_SCHEMA,
        )
    )
    assert_rows_equal(
        coins_df.select("response_id", "position", "is_corrupt", "corrupt_text"),
        [(1, None, True, "<html>"), (2, 0, False, None)],
    )


def test_encode_decode_round_trip(spark, awkward_dir):
    messages_df = steps.encoded_messages(spark, awkward_dir).withColumn(
        "msg_value", col("msg_value").cast("binary")
    )
    assert (
        messages_df.select("msg_partition", "msg_offset").distinct().count()
        == messages_df.count()
    )
    assert_matches_table(
        ingest.decode_ticks(messages_df).select(*TICK_SCHEMA.names),
        run_reference_sql("publish_ticks", awkward_dir),
    )


def test_corrupt_messages_preserve_raw_text_or_bytes(spark):
    values = [make_payload(), b"{x", b"\xff\xfe", None]
    ticks_df = ingest.decode_ticks(
        make_df(
            spark,
            [make_message(offset, value) for offset, value in enumerate(values)],
            MESSAGE_SCHEMA,
        )
    )
    assert_rows_equal(
        ticks_df.select(
            "ingest_seq", "symbol", "is_corrupt", "corrupt_text", "corrupt_bytes"
        ),
        [
            (0, "AAA", False, None, None),
            (1, None, True, "{x", None),
            (2, None, True, None, b"\xff\xfe"),
            (3, None, True, None, None),
        ],
    )


def test_last_write_wins_for_ticks_in_same_second(spark):
    ticks = [
        tick(1, "BTC", ingest_ts=at(0.9)),
        tick(2, "btc", 2.0, ingest_ts=at(0.1)),
        tick(1, "BTC", ingest_ts=at(0.9)),
    ]
    latest_df = ingest.last_write_wins(make_df(spark, ticks, BRONZE_TICK_SCHEMA))
    assert_rows_equal(
        latest_df.select("object_key", "price", "overwritten"),
        [("bronze/btc/2026-04-27_00-00-00.json", 2.0, 1)],
    )


def test_kafka_record_conversion_round_trip(spark):
    records_df = spark.createDataFrame(
        [(None, b"{}", "crypto_prices", 3, 2**33, at(5), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    messages_df = from_kafka_records(records_df)
    assert_matches_table(
        messages_df,
        make_df(
            spark, [make_message(2**33, b"{}", 3, broker_ts=at(5))], MESSAGE_SCHEMA
        ),
    )
    assert_matches_table(to_kafka_records(messages_df), records_df.select("value"))


def test_message_id_is_sent_in_header_and_payload_matches_tick_schema(spark):
    responses_df = make_df(
        spark,
        [
            make_response(4, [make_quote("other"), make_quote("a")]),
            make_response(5, None),
        ],
        RESPONSE_SCHEMA,
    )
    records_df = to_kafka_records(ingest.build_tick_messages(responses_df, ["a"]))
    assert records_df.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    assert all(
        list(json.loads(row.value)) == TICK_SCHEMA.names for row in records_df.collect()
    )
    headerless_df = records_df.limit(1).withColumn(
        "headers", lit(None).cast(records_df.schema["headers"].dataType)
    )
    consumed_df = records_df.union(headerless_df).withColumns(
        {"offset": lit(0), "partition": lit(0), "timestamp": lit(at())}
    )
    assert_rows_equal(
        from_kafka_records(consumed_df).select(*parse_message_id()),
        [(4, 1), (5, None), (None, None)],
    )


def test_kafka_source_includes_headers_and_limits_offsets_per_trigger():
    options = KafkaTopic("broker:9092", max_messages=500).source_options()
    assert (
        options.items()
        >= {"maxOffsetsPerTrigger": "500", "includeHeaders": "true"}.items()
    )


def test_kafka_source_starts_at_latest_offset_by_default():
    topic = KafkaTopic("broker:9092")
    assert (
        topic.source_options().items()
        >= {"subscribe": "crypto_prices", "startingOffsets": "latest"}.items()
    )
    assert topic.from_start().source_options()["startingOffsets"] == "earliest"
    assert (
        topic.sink_options().items()
        >= {"kafka.bootstrap.servers": "broker:9092", "topic": "crypto_prices"}.items()
    )
