"""Streams that stay bounded: batches of a given size, ticks that were sent twice, and tables filed by arrival."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pytest

from tests.comparing import assert_rows_equal, assert_matches_table
from tests.restarts import uncommit_last_batch, stop
from tests.rows import (
    at,
    cleaned,
    make_df,
    make_message,
    make_payload,
    make_quote,
    make_response,
    tick,
)
from ticklake.cli import main
from ticklake.jobs import flow
from ticklake.jobs.maintenance import compact_silver
from ticklake.plans.replay import append_parquet, generate_scratch_database_name
from ticklake.schemas import (
    BRONZE_TICK_SCHEMA,
    RESPONSE_SCHEMA,
    SENT_MESSAGE_SCHEMA,
    SILVER_TICK_SCHEMA,
)
from ticklake.session import settings
from ticklake.sources import arrivals, bronze
from ticklake.sources.access import create_file_stream_reader
from ticklake.sources.batch_tables import WindowedStateLog
from ticklake.sources.bronze import read_bronze, bronze_sink, read_bronze_stream
from ticklake.sources.gold import Gold
from ticklake.sources.lake import Lake
from ticklake.sources.silver import read_silver, silver_sink, read_symbol_partition
from ticklake.sources.topic import FolderTopic
from ticklake.streaming import following, monitors
from ticklake.streaming.ingest import LandingReport, bronze_stream, bronze_stream_once
from ticklake.streaming.runner import start


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path))


@pytest.fixture
def set_hour(monkeypatch):
    return lambda hour: monkeypatch.setattr(arrivals, "now", lambda: at(hours=hour))


def send_messages(spark, lake, messages):
    append_parquet(
        make_df(spark, messages, SENT_MESSAGE_SCHEMA).coalesce(1), lake.topic
    )


def test_plain_json_ticks_get_same_ingest_seq_in_stream_batch_and_split_reads(
    spark, lake, monkeypatch
):
    Path(lake.bronze).mkdir()
    lines = [
        json.dumps(make_payload(price=price))
        for price in [9.0, 9.0, 9.0, *range(1, 30)]
    ]
    # One line is deliberately truncated.
    Path(lake.bronze, "ticks.json").write_text(
        "\ufeff" + "\r\n \n".join([*lines[:2], "{cut", *lines[2:]]) + "\n"
    )
    expected = read_bronze(spark, lake.bronze).toArrow()
    assert expected.sort_by("ingest_seq")["price"].to_pylist() == [
        9,
        9,
        None,
        9,
        *range(1, 30),
    ]

    stream_df = read_bronze_stream(spark, lake.bronze)
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        lake.path("copy"), checkpointLocation=lake.checkpoint("copy")
    ).awaitTermination()
    assert_matches_table(spark.read.parquet(lake.path("copy")), expected)
    monitors.feed_session_stream(
        stream_df, lake.path("live"), lake.checkpoint("live"), every=None
    ).awaitTermination()
    assert_rows_equal(
        monitors.session_table(lake.path("live")).read(spark).select("ticks"),
        [(len(lines),)],
    )

    monkeypatch.setattr(bronze, "WHOLE_FILE_BYTES", 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert_matches_table(read_bronze(spark, lake.bronze), expected)


def test_read_bronze_parses_files_lazily(spark, lake):
    bronze_sink(make_df(spark, [tick(0)], BRONZE_TICK_SCHEMA), lake.bronze)
    Path(lake.bronze, "symbol_key=aaa", "part-unreadable.json.gz").write_text(
        "made-up bytes that are not gzip"
    )
    ticks_df = read_bronze(spark, lake.bronze)
    assert (
        ticks_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ticks_df.collect()


def test_backlog_drains_in_size_limited_batches_across_restart(spark, lake):
    for offset in range(6):
        send_messages(spark, lake, [make_message(offset, make_payload())])
    topic = FolderTopic(
        lake.topic,
        max_bytes=2
        * max(file.stat().st_size for file in Path(lake.topic).glob("part-*")),
    )
    bronze_stream(
        spark, topic, lake.bronze, lake.checkpoint("land"), every=None
    ).awaitTermination()
    uncommit_last_batch(lake.checkpoint("land"))
    bronze_stream(
        spark, topic, lake.bronze, lake.checkpoint("land"), every=None
    ).awaitTermination()
    assert len(list(Path(lake.checkpoint("land"), "commits").glob("[0-9]"))) == 3
    assert_rows_equal(
        read_bronze(spark, lake.bronze).select("ingest_seq"),
        [(offset,) for offset in range(6)],
    )


def test_resent_ticks_are_deduplicated_across_batches_and_restarts(
    spark, lake, monkeypatch, set_hour
):
    reports = []
    poll_id = "2026-04-27T00:00:00.000000Z/1"

    def run_ingest():
        topic = FolderTopic(lake.topic, max_files=1)
        checkpoint = lake.checkpoint("land")
        bronze_stream_once(
            spark, topic, lake.bronze, checkpoint, None, on_batch=reports.append
        ).awaitTermination()

    def make_sent_message(offset, msg_id, partition=0, **overrides):
        return make_message(
            offset, make_payload(), partition, msg_id=msg_id, **overrides
        )

    send_messages(
        spark,
        lake,
        [
            make_sent_message(0, f"{poll_id}/0"),
            make_sent_message(1, f"{poll_id}/0", 1),
            make_sent_message(2, f"{poll_id}/1"),
            make_sent_message(3, "own-id"),
        ],
    )
    set_hour(0)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(WindowedStateLog, "append", stop)
        run_ingest()
    set_hour(1)
    send_messages(
        spark,
        lake,
        [
            make_sent_message(4, None),
            make_sent_message(5, None),
            make_sent_message(6, f"{poll_id}/1", 2, broker_ts=at(days=400)),
        ],
    )
    run_ingest()
    uncommit_last_batch(lake.checkpoint("land"))
    send_messages(spark, lake, [make_sent_message(7, "own-id")])
    run_ingest()
    assert reports == [
        LandingReport(4, 3, 1),
        LandingReport(3, 2, 1),
        LandingReport(3, 2, 1),
        LandingReport(1, 0, 1),
    ]
    assert_rows_equal(
        read_bronze(spark, lake.bronze).select("ingest_seq"),
        [(0,), (2,), (3,), (4,), (5,)],
    )
    with pytest.raises(ValueError, match="filed by arrival"):
        bronze_stream(
            spark, FolderTopic(lake.topic), lake.bronze, lake.checkpoint("other")
        )


def test_completed_partitions_are_not_relisted_and_late_files_are_read_once(
    spark, lake, monkeypatch, set_hour
):
    listed_partitions = []
    original_silver_stream = flow.silver_stream

    def spy_silver_stream(session, path, *args):
        listed_partitions.append(path[-2:] if "/arrival=" in path else "others")
        return original_silver_stream(session, path, *args)

    def run_cleaning(**options):
        listed_partitions.clear()
        flow.run_cleaning_stream(
            spark, lake.bronze, lake.silver, lake.checkpoint("clean"), None, **options
        )
        return listed_partitions

    def write_backdated_file(name):
        Path(lake.bronze, name).parent.mkdir(exist_ok=True)
        Path(lake.bronze, name).write_text(json.dumps(make_payload(name=name)))
        os.utime(Path(lake.bronze, name), (0, 0))

    monkeypatch.setattr(flow, "silver_stream", spy_silver_stream)
    for hour, expected_partitions in enumerate([["00"], ["00", "01"], ["01", "02"]]):
        set_hour(hour)
        arrivals.ensure_arrival_partition(spark, lake.bronze)
        bronze_sink(
            make_df(spark, [tick(hour, name=str(hour))], BRONZE_TICK_SCHEMA),
            lake.bronze,
        )
        assert run_cleaning() == expected_partitions
    source_log = Path(
        lake.checkpoint("clean"), "by-arrival/periods/arrival=2026-04-27T02/sources/0/0"
    ).read_text()
    assert source_log.count('"path"') == 1

    late_files = [
        "arrivals-2019/a.json",
        "arr/b.json",
        "c.json",
        "arr/next-day.json",
        "arrival=2026-04-27T00/d.json",
    ]
    for name in late_files[:3]:
        write_backdated_file(name)
    assert run_cleaning() == ["others", "02"]
    write_backdated_file(late_files[3])
    write_backdated_file(late_files[4])
    assert run_cleaning() == ["02"]
    set_hour(24)
    assert run_cleaning() == ["others", "02"]
    main(
        [
            "show-backlog",
            "--lake",
            str(Path(lake.bronze).parent),
            "--stage",
            "clean",
            "--output",
            lake.path("left"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(lake.path("left")).selectExpr(
            "right(period, 2)", "files", "unread_files", "is_stranded"
        ),
        [
            (None, 4, 0, False),
            ("00", 2, 1, True),
            ("01", 1, 0, False),
            ("02", 1, 0, False),
        ],
    )
    assert run_cleaning(recheck=True) == ["others", "00", "02"]
    assert run_cleaning(recheck=True) == ["others", "02"]
    assert_rows_equal(
        read_silver(spark, lake.silver).select("coin_name"),
        [(name,) for name in ["0", "1", "2", *late_files]],
    )


def test_backlog_counts_uncommitted_files_before_and_after_log_compaction(
    spark, tmp_path
):
    table_dir = tmp_path / "a table of 100%"
    checkpoint = str(tmp_path / "checkpoint")

    def collect_backlog():
        backlog_df = following.backlog(spark, str(table_dir), checkpoint)
        return backlog_df.select(
            "period", "files", "unread_files", "unread_bytes", "is_stranded"
        ).collect()

    assert collect_backlog() == []
    (table_dir / "arrival=0").mkdir(parents=True)
    for i in range(4):
        (table_dir / "arrival=0" / f"ß {i}%20+.txt").write_text("12345")
    assert collect_backlog() == [("arrival=0", 4, 4, 20, False)]
    compaction_conf = {"spark.sql.streaming.fileSource.log.compactInterval": 2}
    with settings(spark, compaction_conf):
        writer = (
            create_file_stream_reader(spark, None, max_files=1)
            .text(str(table_dir))
            .writeStream.format("noop")
        )
        start(writer, checkpoint, every=None).awaitTermination()
    Path(checkpoint, "sources/0/0").unlink()
    assert collect_backlog() == [("arrival=0", 4, 0, 0, False)]
    uncommit_last_batch(checkpoint)
    assert collect_backlog() == [("arrival=0", 4, 1, 5, False)]


def test_running_load_picks_up_new_partitions_and_misses_no_rows_after_compaction(
    spark, lake, monkeypatch, set_hour
):
    def append_tick(hour, symbol):
        set_hour(hour)
        silver_sink(
            make_df(
                spark, [cleaned(hour, symbol, timestamp=str(hour))], SILVER_TICK_SCHEMA
            ),
            lake.silver,
        )

    monkeypatch.setattr(following, "WATCH_SECONDS", 0.2)
    set_hour(0)
    arrivals.ensure_arrival_partition(spark, lake.silver)
    reports = Queue()
    paths = (lake.silver, lake.gold, lake.checkpoint("load"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            flow.load_arrivals, spark, *paths, "100 milliseconds", on_batch=reports.put
        )
        try:
            for hour in (0, 1):
                append_tick(hour, "A")
                while Gold(spark, lake.gold).facts().count() <= hour:
                    reports.get(timeout=60)
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
    future.result()

    append_tick(2, "A")
    append_tick(3, "B")
    assert read_symbol_partition(spark, lake.silver, "a").count() == 3
    compact_silver(spark, lake.silver)
    partition_dirs = [
        str(file.parent.relative_to(lake.silver))
        for file in Path(lake.silver).glob("[as]*/**/*.parquet")
    ]
    assert sorted(partition_dirs) == [
        "arrival=2026-04-27T03/symbol_key=b",
        "symbol_key=a",
    ]
    flow.load_arrivals(spark, *paths, None)
    assert (
        Gold(spark, lake.gold).facts().count() == 4
        and read_symbol_partition(spark, lake.silver, "a").count() == 3
    )


def test_arrival_partitioning_persists_across_runs_and_rejects_legacy_checkpoint(
    spark, lake, set_hour
):
    database = generate_scratch_database_name()
    for hour in (0, 1):
        set_hour(hour)
        append_parquet(
            make_df(
                spark,
                [make_response(hour, [make_quote("a", f"s{hour}")])],
                RESPONSE_SCHEMA,
            ),
            lake.responses,
        )
        warehouse = flow.run_end_to_end(
            spark, lake, ["a"], database=database, by_arrival=hour == 0
        )
    assert_rows_equal(
        warehouse.table("fact_market_metrics").select("coin_id"), [("S0",), ("S1",)]
    )
    assert [
        len(arrivals.list_arrival_partitions(spark, path))
        for path in (lake.bronze, lake.silver)
    ] == [2, 2]
    assert read_silver(spark, lake.silver).count() == 2
    with pytest.raises(ValueError, match="cannot go by arrival"):
        flow.load_arrivals(
            spark,
            lake.silver,
            lake.gold,
            lake.checkpoint("publish"),
            None,
            by_arrival=True,
        )
