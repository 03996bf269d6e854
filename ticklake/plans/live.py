"""Replays of the streaming reports, each returning its output table after the last batch.

Order-independent streams receive the second half of the feed first, so the first half arrives as late data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklake.jobs.watching import watch_bronze
from ticklake.operators.balancing import spread
from ticklake.plans.replay import (
    append_json,
    replay_batches,
    replay_arrival_partitions,
    split_by_time_midpoint,
)
from ticklake.sources.access import create_file_stream_reader
from ticklake.sources.scratch import new_scratch_path
from ticklake.sources.tables import BRONZE_TICKS, COINS, MESSAGES, read_table
from ticklake.streaming import monitors, prices


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute candles per symbol directly from the topic."""
    messages = spread(
        read_table(spark, data_dir, MESSAGES), "msg_partition", "msg_offset"
    )
    batches = split_by_time_midpoint(messages, "broker_ts")[::-1]
    return prices.candle_table(
        _replay_stream(spark, batches, prices.candle_stream)
    ).read(spark)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each symbol."""
    batches = _split_bronze_in_half(spark, data_dir)[::-1]
    return prices.latest_quote_table(
        _replay_stream(spark, batches, prices.latest_quote_stream)
    ).read(spark)


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for prices that moved more than five percent from the last accepted quote."""
    return prices.jump_table(
        _replay_stream(
            spark, _split_bronze_in_half(spark, data_dir), prices.price_jump_stream
        )
    ).read(spark)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skipped-tick rate over a one-hour sliding window and flag high rates."""
    batches = _split_bronze_in_half(spark, data_dir)[::-1]
    return monitors.quality_table(
        _replay_stream(spark, batches, monitors.quality_alert_stream)
    ).read(spark)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each symbol's feed was active."""
    batches = _split_bronze_in_half(spark, data_dir)[::-1]
    return monitors.session_table(
        _replay_stream(spark, batches, monitors.feed_session_stream)
    ).read(spark)


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that appear in the feed but not in the coin dimension."""
    coins = read_table(spark, data_dir, COINS)
    output_root = _replay_stream(
        spark,
        _split_bronze_in_half(spark, data_dir),
        monitors.new_listing_stream,
        coins=coins,
    )
    return monitors.listing_table(output_root).read(spark)


def latest_quotes_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest quote, from a bronze that is filed by arrival hour and gets files out of turn."""
    return prices.latest_quote_table(
        _replay_by_arrival_partition(spark, data_dir, prices.latest_quote_stream)
    ).read(spark)


def quality_alerts_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding share of skipped ticks, from a bronze that is filed by arrival hour and gets files out of turn."""
    return monitors.quality_table(
        _replay_by_arrival_partition(spark, data_dir, monitors.quality_alert_stream)
    ).read(spark)


def feed_sessions_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's live stretches, from a bronze that is filed by arrival hour and gets files out of turn."""
    return monitors.session_table(
        _replay_by_arrival_partition(spark, data_dir, monitors.feed_session_stream)
    ).read(spark)


def _replay_by_arrival_partition(
    spark: SparkSession, data_dir: str, report: Callable[..., StreamingQuery]
) -> str:
    """Run ``report`` over all bronze arrival partitions and return the root directory of its output tables."""
    output_root = new_scratch_path(spark, "live")

    def process_available(table_path: str, checkpoint: str, recheck: bool) -> None:
        watch_bronze(
            spark,
            report,
            table_path,
            output_root,
            checkpoint,
            every=None,
            recheck=recheck,
        )

    replay_arrival_partitions(
        read_table(spark, data_dir, BRONZE_TICKS),
        "ingest_ts",
        process_available,
        append_json,
    )
    return output_root


def _split_bronze_in_half(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_time_midpoint(
        read_table(spark, data_dir, BRONZE_TICKS), "ingest_ts"
    )


def _replay_stream(
    spark: SparkSession,
    deliveries: list[DataFrame],
    stream: Callable[..., StreamingQuery],
    **options
) -> str:
    """Run ``stream`` over the input batches and return the root directory of its output tables."""
    output_root = new_scratch_path(spark, "live")
    input_schema = deliveries[0].schema

    def start_query(input_dir: str, checkpoint: str) -> StreamingQuery:
        return stream(
            create_file_stream_reader(spark, input_schema).parquet(input_dir),
            output_root,
            checkpoint,
            every=None,
            **options
        )

    replay_batches(spark, deliveries, start_query)
    return output_root
