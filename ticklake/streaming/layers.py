"""Incremental streaming loads: bronze to silver, silver to gold, and responses to the versioned star schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticklake.jobs.cleaning import CleaningReport, append_cleaned
from ticklake.jobs.gold_load import LoadReport, load_gold
from ticklake.jobs.versioned_load import VersionedLoadReport, load_versioned
from ticklake.operators.cleaning import CURRENCY, SOURCE
from ticklake.schemas import EMPTY_SCHEMA
from ticklake.sources.bronze import read_bronze_stream
from ticklake.sources.gold import Gold
from ticklake.sources.scratch import cached
from ticklake.sources.silver import read_silver_stream
from ticklake.sources.versioned_star import VersionedStar
from ticklake.streaming.runner import (
    POLL_INTERVAL,
    ensure_source_dir,
    begin_batch,
    start,
)


def silver_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    *,
    currency: str = CURRENCY,
    source: str = SOURCE,
    extra_fields: StructType = EMPTY_SCHEMA,
    max_files: int | None = None,
    max_bytes: int | None = None,
    on_batch: Callable[[CleaningReport], None] | None = None,
) -> StreamingQuery:
    """Clean each bronze file and append it to silver exactly once, reporting row counts per batch.

    Spark's file sink would tie silver to this stream and prevent compaction, so batches are written as
    plain appends. Rows carry the start time of their batch's first attempt, which is recorded in the
    checkpoint. A retried batch uses that timestamp to find the rows it has already written.
    """
    ticks = read_bronze_stream(
        spark, ensure_source_dir(spark, bronze_path), extra_fields, max_files, max_bytes
    )

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_ts, is_retry = begin_batch(batch_df.sparkSession, checkpoint, batch_id)
        with cached(batch_df) as bronze_df:
            report = append_cleaned(
                bronze_df,
                silver_path,
                run_ts,
                currency=currency,
                source=source,
                may_be_repeat=is_retry,
            )
        if on_batch:
            on_batch(report)

    return start(ticks.writeStream.foreachBatch(clean_batch), checkpoint, every)


def start_gold_stream(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    *,
    max_files: int | None = None,
    max_bytes: int | None = None,
    on_batch: Callable[[LoadReport], None] | None = None,
) -> StreamingQuery:
    """Load each new silver file into gold, one batch at a time.

    The fact table is the only state, so there is no lateness limit: late quotes are loaded, late
    duplicates are dropped, and batch retries are idempotent.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as silver_df:
            report = load_gold(silver_df, Gold(batch_df.sparkSession, gold_path))
        if on_batch:
            on_batch(report)

    silver_df = read_silver_stream(
        spark, ensure_source_dir(spark, silver_path), max_files, max_bytes
    )
    # Spark rejects a second active query with the same name, which limits each gold path to one load.
    writer = silver_df.writeStream.queryName(
        f"load {gold_path.rstrip('/')}"
    ).foreachBatch(load_batch)
    return start(writer, checkpoint, every)


def start_versioned_star_stream(
    responses: DataFrame,
    star_path: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    on_batch: Callable[[VersionedLoadReport], None] | None = None,
) -> StreamingQuery:
    """Load a stream of responses into the versioned star schema. The target tables are the only state."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        report = load_versioned(
            batch_df, VersionedStar(batch_df.sparkSession, star_path)
        )
        if on_batch:
            on_batch(report)

    writer = responses.writeStream.queryName(
        f"load {star_path.rstrip('/')}"
    ).foreachBatch(load_batch)
    return start(writer, checkpoint, every)
