"""Test that streaming report results are independent of micro-batch boundaries and restarts."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, assert_matches_table, run_reference_sql
from tests.restarts import uncommit_last_batch
from tests.rows import at, make_df, make_message, make_payload, tick
from ticklake.plans.replay import append_parquet
from ticklake.schemas import (
    BRONZE_SCHEMA,
    BRONZE_TICK_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    TEXT,
    schema,
)
from ticklake.sources.batch_tables import BatchTable
from ticklake.sources.tables import BRONZE_TICKS, COINS, MESSAGES, read_table
from ticklake.streaming import monitors, prices


def feed(folder, stream, table, deliveries, repeat_at=None):
    """Run the stream once per input batch and return its output table. The batch at index ``repeat_at`` is replayed."""
    spark = deliveries[0].sparkSession
    for batch_index, batch_df in enumerate(deliveries):
        append_parquet(batch_df, f"{folder}/inbox")
        source_df = spark.readStream.schema(batch_df.schema).parquet(f"{folder}/inbox")
        stream(
            source_df, f"{folder}/live", f"{folder}/checkpoint", every=None
        ).awaitTermination()
        if batch_index == repeat_at:
            uncommit_last_batch(f"{folder}/checkpoint")
    return table(f"{folder}/live").read(spark)


@pytest.mark.parametrize("name", ["stream_price_jumps", "stream_new_listings"])
def test_results_are_independent_of_batch_boundaries_for_in_order_input(
    spark, awkward_dir, tmp_path, name
):
    listing_stream = partial(
        monitors.new_listing_stream, coins=read_table(spark, awkward_dir, COINS)
    )
    stream, table = (
        (prices.price_jump_stream, prices.jump_table)
        if "jumps" in name
        else (listing_stream, monitors.listing_table)
    )
    ticks_df = read_table(spark, awkward_dir, BRONZE_TICKS)
    ingest_ts = col("ingest_ts")
    boundaries = [at(), at(hours=20, minutes=4), at(hours=25), at(days=9)]
    batches = [
        ticks_df.filter((ingest_ts >= start) & (ingest_ts < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert_matches_table(
        feed(tmp_path, stream, table, batches, repeat_at=1),
        run_reference_sql(name, awkward_dir),
    )


def test_out_of_order_earlier_message_retracts_candle_high(spark, tmp_path):
    first_batch = [
        make_message(5, make_payload(price=9.0)),
        make_message(6, make_payload(price=2.0, timestamp="2026-04-27T12:04:59.999Z")),
    ]
    batches = [
        make_df(spark, rows, MESSAGE_SCHEMA)
        for rows in (first_batch, [make_message(1, make_payload(price=1.0))])
    ]
    assert_rows_equal(
        feed(tmp_path, prices.candle_stream, prices.candle_table, batches),
        [("AAA", at(hours=12), 1.0, 2.0, 1.0, 2.0, 2)],
    )


def test_late_tick_merges_sessions_and_deduplication_is_per_partition(spark, tmp_path):
    first_batch = [
        tick(0, msg_partition=0),
        tick(600, msg_partition=0),
        tick(901, msg_partition=0),
    ]
    late_batch = [
        tick(300, msg_partition=0),
        tick(600, msg_partition=0),
        tick(600, msg_partition=1),
    ]
    sessions_df = feed(
        tmp_path,
        monitors.feed_session_stream,
        monitors.session_table,
        [make_df(spark, rows, BRONZE_SCHEMA) for rows in (first_batch, late_batch)],
    )
    assert_rows_equal(
        sessions_df, [("AAA", at(0), at(600), 4), ("AAA", at(901), at(901), 1)]
    )


def test_very_late_tick_matches_only_nearby_sessions_of_same_symbol(spark, tmp_path):
    table = monitors.session_table(str(tmp_path))
    existing_sessions = [
        (symbol, at(days=day), at(days=day, minutes=9), 2)
        for symbol in ("AAA", "BBB")
        for day in range(10)
    ]
    table.commit(spark.createDataFrame(existing_sessions, monitors.SESSION_SCHEMA), 0)
    ticks_df = make_df(
        spark,
        [
            tick(0, ingest_ts=at(days=1, minutes=-4)),
            tick(1, ingest_ts=at(days=9, minutes=12)),
        ],
        BRONZE_SCHEMA,
    )
    assert_rows_equal(
        monitors.find_extendable_sessions(table, ticks_df),
        [existing_sessions[1], existing_sessions[9]],
    )


def test_crash_between_alert_and_state_commits_does_not_duplicate_alerts(
    spark, tmp_path
):
    ticks = [
        tick(second, price=price, timestamp=f"2026-04-27T12:00:0{second}Z")
        for second, price in enumerate([100.0, 110.0, 111.0, 90.0])
    ]
    run_stream = partial(feed, tmp_path, prices.price_jump_stream, prices.jump_table)
    run_stream([make_df(spark, ticks[:2], BRONZE_TICK_SCHEMA)], repeat_at=0)
    (tmp_path / "live/last_accepted_quotes/batch_id=0").rename(
        tmp_path / "never-written"
    )
    assert_rows_equal(
        run_stream([make_df(spark, ticks[2:], BRONZE_TICK_SCHEMA)]).select(
            "ingest_seq", "previous_price"
        ),
        [(1, 100.0), (3, 111.0)],
    )


def test_batch_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = BatchTable(str(tmp_path), schema(key=TEXT, value=LONG), ("key",), fan_in=2)
    changes = [
        ("a", 0, False),
        ("b", 1, False),
        ("c", 2, False),
        ("a", 3, False),
        ("b", 1, True),
        ("c", 5, False),
    ]
    for batch_id, change in enumerate([*changes, ("d", 6, False)]):
        table.commit(
            spark.createDataFrame(
                [change], "key string, value long, is_removed boolean"
            ),
            batch_id,
        )
    table.commit(spark.createDataFrame([("a", 99)], "key string, value long"), 6)

    assert_rows_equal(table.read(spark), [("a", 3), ("c", 5), ("d", 6)])
    assert sorted(path.name for path in tmp_path.glob("batch_id=*")) == [
        "batch_id=3",
        "batch_id=5",
        "batch_id=6",
    ]
    with pytest.raises(ValueError, match="checkpoint"):
        table.has_batch(spark, 0)
