"""Live reports on a bronze that is filed by arrival, where one stream after another keeps the same table."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, assert_matches_table, run_reference_sql
from tests.restarts import uncommit_last_batch, stop
from tests.rows import at, get_file_mtimes, make_df, tick
from ticklake.cli import main
from ticklake.jobs.watching import watch_bronze
from ticklake.plans.replay import append_json
from ticklake.schemas import BRONZE_SCHEMA
from ticklake.sources.arrivals import format_arrival_partition
from ticklake.sources.batch_tables import BatchTable
from ticklake.sources.files import AtomicMarker, Location
from ticklake.sources.lake import Lake
from ticklake.sources.tables import BRONZE_TICKS, COINS, read_table
from ticklake.streaming import monitors, prices
from ticklake.streaming.batches import SharedBatchSequence
from ticklake.streaming.following import STATE

FIRST, SECOND, THIRD = (format_arrival_partition(at(hours=hour)) for hour in range(3))


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path))


def put(spark, lake, subdir, ticks):
    append_json(
        make_df(spark, ticks, BRONZE_SCHEMA).coalesce(1), f"{lake.bronze}/{subdir}"
    )


def run_watch_once(spark, lake, report, **kwargs):
    watch_bronze(
        spark,
        report,
        lake.bronze,
        lake.path("live"),
        lake.checkpoint("live"),
        None,
        **kwargs,
    )


def test_streams_share_batch_sequence_and_retried_batch_keeps_its_number(
    spark, tmp_path
):
    marker = AtomicMarker(Location(spark, str(tmp_path)))
    batches = [
        (FIRST, 0),
        (FIRST, 0),
        (FIRST, 1),
        (SECOND, 0),
        (SECOND, 0),
        ("others", 0),
        (FIRST, 2),
    ]
    assert [
        SharedBatchSequence(marker, stream).number(batch_id)
        for stream, batch_id in batches
    ] == [0, 0, 1, 2, 2, 3, 4]
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("is_stored", [False, True])
def test_interrupted_batch_is_counted_once_when_backlog_arrives_before_restart(
    spark, lake, monkeypatch, is_stored
):
    put(spark, lake, FIRST, [tick(0), tick(600)])
    if is_stored:
        run_watch_once(spark, lake, monitors.feed_session_stream)
        uncommit_last_batch(Path(lake.checkpoint("live"), STATE, "periods", FIRST))
    else:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
            patch.setattr(BatchTable, "commit", stop)
            run_watch_once(spark, lake, monitors.feed_session_stream)
    put(spark, lake, "backlog", [tick(300), tick(600)])
    run_watch_once(spark, lake, monitors.feed_session_stream)
    assert_rows_equal(
        monitors.session_table(lake.path("live")).read(spark),
        [("AAA", at(0), at(600), 3)],
    )


def test_quality_alert_aggregates_skipped_ticks_across_streams(spark, lake):
    put(spark, lake, FIRST, [tick(0), tick(1, price=None)])
    put(spark, lake, SECOND, [tick(2, price=0.0)])
    run_watch_once(spark, lake, monitors.quality_alert_stream)
    uncommit_last_batch(Path(lake.checkpoint("live"), STATE, "periods", SECOND))
    put(spark, lake, "backlog", [tick(900, symbol=None)])
    run_watch_once(spark, lake, monitors.quality_alert_stream)
    alert_windows = [(at(minutes=start), 4, 3, 0.75, True) for start in (-30, -15, 0)]
    non_alert_windows = [
        (at(minutes=-45), 3, 2, 2 / 3, False),
        (at(minutes=15), 1, 1, 1.0, False),
    ]
    assert_rows_equal(
        monitors.quality_table(lake.path("live")).read(spark),
        alert_windows + non_alert_windows,
    )


def test_cross_partition_tie_keeps_first_message_and_completed_partition_is_not_reread(
    spark, lake
):
    put(
        spark,
        lake,
        FIRST,
        [tick(5, "AAA", 1.0, ingest_ts=at()), tick(6, "BBB", 4.0, ingest_ts=at())],
    )
    put(spark, lake, SECOND, [tick(7, "BBB", 3.0, ingest_ts=at())])
    run_watch_once(spark, lake, prices.latest_quote_stream)
    completed_checkpoint = Path(lake.checkpoint("live"), STATE, "periods", FIRST)
    mtimes_before = get_file_mtimes(completed_checkpoint)
    Path(lake.bronze, FIRST, "unreadable.json.gz").write_text(
        "made-up bytes that are not gzip"
    )
    put(spark, lake, THIRD, [tick(4, "AAA", 2.0, ingest_ts=at())])
    run_watch_once(spark, lake, prices.latest_quote_stream)
    latest_df = prices.latest_quote_table(lake.path("live")).read(spark)
    assert_rows_equal(latest_df.select("symbol", "price"), [("AAA", 2.0), ("BBB", 4.0)])
    assert get_file_mtimes(completed_checkpoint) == mtimes_before


@pytest.mark.parametrize("name", ["stream_price_jumps", "stream_new_listings"])
def test_order_dependent_reports_carry_state_across_partitions(
    spark, awkward_dir, lake, name
):
    listing_stream = partial(
        monitors.new_listing_stream, coins=read_table(spark, awkward_dir, COINS)
    )
    report, get_table = {
        "stream_price_jumps": (prices.price_jump_stream, prices.jump_table),
        "stream_new_listings": (listing_stream, monitors.listing_table),
    }[name]
    ticks_df = read_table(spark, awkward_dir, BRONZE_TICKS)
    ingest_ts = col("ingest_ts")
    boundaries = [at(), at(hours=20, minutes=4), at(hours=25), at(days=9)]
    for partition, start, end in zip(
        (FIRST, SECOND, THIRD), boundaries, boundaries[1:]
    ):
        append_json(
            ticks_df.filter((ingest_ts >= start) & (ingest_ts < end)),
            f"{lake.bronze}/{partition}",
        )
    run_watch_once(spark, lake, report)
    assert_matches_table(
        get_table(lake.path("live")).read(spark), run_reference_sql(name, awkward_dir)
    )


def test_cli_shows_late_files_in_backlog_and_processes_them_on_recheck(spark, lake):
    command = ["watch", "--lake", lake.root, "--report", "feed-sessions", "--once"]
    put(spark, lake, FIRST, [tick(0)])
    put(spark, lake, SECOND, [tick(600)])
    main(command)
    put(spark, lake, FIRST, [tick(300)])
    main(
        [
            "show-backlog",
            "--lake",
            lake.root,
            "--stage",
            "feed-sessions",
            "--output",
            lake.path("backlog"),
        ]
    )
    backlog_df = spark.read.parquet(lake.path("backlog")).select(
        "period", "unread_files", "is_stranded"
    )
    assert_rows_equal(backlog_df, [(FIRST, 1, True), (SECOND, 0, False)])
    main([*command, "--recheck"])
    assert_rows_equal(
        monitors.session_table(lake.path("live")).read(spark),
        [("AAA", at(0), at(600), 3)],
    )
