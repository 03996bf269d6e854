"""Entry points that orchestrate multiple pipeline stages."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklake.jobs.cleaning import CleaningReport, bronze_to_silver
from ticklake.jobs.gold_load import LoadReport, silver_to_gold
from ticklake.jobs.warehouse_load import sync_warehouse
from ticklake.session import many_small_files
from ticklake.sources.arrivals import ensure_arrival_partition, list_arrival_partitions
from ticklake.sources.gold import Gold
from ticklake.sources.lake import Lake
from ticklake.sources.responses import read_responses
from ticklake.sources.topic import BATCH_BYTES, FolderTopic, Topic
from ticklake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from ticklake.streaming.following import follow_table
from ticklake.streaming.ingest import (
    bronze_stream,
    bronze_stream_once,
    start_snapshot_stream,
)
from ticklake.streaming.layers import start_gold_stream, silver_stream
from ticklake.streaming.runner import POLL_INTERVAL


def bronze_to_gold(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    run_ts: datetime | None = None,
) -> tuple[CleaningReport, LoadReport]:
    """Clean a bronze backlog into silver, then load gold from silver. The gold load is idempotent."""
    cleaning_report = bronze_to_silver(spark, bronze_path, silver_path, run_ts)
    return cleaning_report, silver_to_gold(spark, silver_path, gold_path, run_ts)


def run_cleaning_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    by_arrival: bool = False,
    recheck: bool = False,
    **options,
) -> None:
    """Stream bronze into silver using ``follow_table``, passing ``options`` to ``silver_stream``.

    With ``by_arrival``, silver is also partitioned by arrival.
    """

    def start_query(
        source_path: str, checkpoint_path: str, trigger_interval: str | None
    ) -> StreamingQuery:
        return silver_stream(
            spark,
            source_path,
            silver_path,
            checkpoint_path,
            trigger_interval,
            **options,
        )

    if by_arrival:
        ensure_arrival_partition(spark, silver_path)
    with many_small_files(spark):
        follow_table(
            spark, bronze_path, checkpoint, start_query, every, by_arrival, recheck
        )


def load_arrivals(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    by_arrival: bool = False,
    recheck: bool = False,
    **options,
) -> None:
    """Stream silver into gold using ``follow_table``, passing ``options`` to ``start_gold_stream``."""

    def start_query(
        source_path: str, checkpoint_path: str, trigger_interval: str | None
    ) -> StreamingQuery:
        return start_gold_stream(
            spark, source_path, gold_path, checkpoint_path, trigger_interval, **options
        )

    with many_small_files(spark):
        follow_table(
            spark, silver_path, checkpoint, start_query, every, by_arrival, recheck
        )


def run_end_to_end(
    spark: SparkSession,
    lake: Lake,
    watchlist: DataFrame | Collection[str],
    topic: Topic | None = None,
    database: str = DEFAULT_DATABASE,
    response_format: str = "parquet",
    by_arrival: bool = False,
) -> Warehouse:
    """Process the available responses through every stage, from the lake to the warehouse SQL tables.

    Each stage tracks its own progress. After an interruption, or when new responses arrive, a call
    processes only the remaining work, so it is safe to run on a schedule. A lake initialized with
    ``by_arrival`` deduplicates resent ticks on ingestion, and its stages never re-list older files.
    """
    # Ingestion starts after publishing finishes, so reading from the latest offset would miss the first run's ticks.
    topic = (topic or FolderTopic(lake.topic)).from_start()
    responses = read_responses(
        spark, lake.responses, response_format, streaming=True, max_bytes=BATCH_BYTES
    )
    start_ingest = (
        bronze_stream_once
        if by_arrival or list_arrival_partitions(spark, lake.bronze)
        else bronze_stream
    )
    warehouse = Warehouse(spark, lake.warehouse, database)
    with many_small_files(spark):
        start_snapshot_stream(
            responses, watchlist, topic, lake.checkpoint("publish"), every=None
        ).awaitTermination()
        start_ingest(
            spark, topic, lake.bronze, lake.checkpoint("land"), every=None
        ).awaitTermination()
        run_cleaning_stream(
            spark, lake.bronze, lake.silver, lake.checkpoint("clean"), None, by_arrival
        )
        load_arrivals(
            spark, lake.silver, lake.gold, lake.checkpoint("load"), None, by_arrival
        )
        sync_warehouse(Gold(spark, lake.gold), warehouse)
    return warehouse
