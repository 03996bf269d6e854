"""Streaming ingestion from API responses to the topic, and from the topic to bronze."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticklake.functions.strict_json import ALLOW_DUPLICATE_KEYS_CONF
from ticklake.operators.ingest import landed_ticks, build_tick_messages
from ticklake.operators.messages import (
    ID_PERIOD,
    deduplicate_messages,
    select_message_ids,
)
from ticklake.schemas import MESSAGE_ID_SCHEMA, LONG, EMPTY_SCHEMA, schema
from ticklake.session import settings
from ticklake.sources.access import get_no_checksum_options
from ticklake.sources.batch_tables import WindowedStateLog
from ticklake.sources.bronze import write_bronze_batch, create_bronze_stream_writer
from ticklake.sources.scratch import cached
from ticklake.sources.symbol_folders import folder_write
from ticklake.sources.topic import Topic
from ticklake.streaming.runner import (
    BATCH_START_TIME_FORMAT,
    POLL_INTERVAL,
    begin_batch,
    start,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Per-batch counts of messages received, written to bronze and dropped as duplicates."""

    received: int
    landed: int
    dropped: int


def start_snapshot_stream(
    responses: DataFrame,
    watchlist: DataFrame | Collection[str],
    topic: Topic,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Publish a tick for each watchlist coin in a stream of responses, whether or not its quote changed.

    A malformed response never fails the stream; it produces a tick of nulls that the cleaning step counts.
    A watchlist table is read as of the start of the stream.
    """
    return start(
        topic.sink(build_tick_messages(responses, watchlist)), checkpoint, every
    )


def bronze_stream(
    spark: SparkSession,
    topic: Topic,
    bronze_path: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    extra_fields: StructType = EMPTY_SCHEMA,
) -> StreamingQuery:
    """Write every topic message to bronze exactly once with all its fields, including corrupt messages."""
    ticks = landed_ticks(topic.source(spark), extra_fields)
    with settings(
        spark,
        {**ALLOW_DUPLICATE_KEYS_CONF, **get_no_checksum_options(spark, bronze_path)},
    ), folder_write(ticks):
        return start(create_bronze_stream_writer(ticks, bronze_path), checkpoint, every)


def bronze_stream_once(
    spark: SparkSession,
    topic: Topic,
    bronze_path: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    extra_fields: StructType = EMPTY_SCHEMA,
    on_batch: Callable[[LandingReport], None] | None = None,
) -> StreamingQuery:
    """Write each tick to bronze once, regardless of how often or how late it is redelivered.

    Ticks are deduplicated by ``msg_id``, so identical quotes from separate polls are kept and messages without an
    id are always written. Ingested ids are stored in the checkpoint directory rather than in memory, so there is no
    lateness limit. Each batch is written as one delivery, so bronze is partitioned by arrival.
    """
    ingested_id_log = WindowedStateLog(
        f"{checkpoint}/landed", schema(MESSAGE_ID_SCHEMA, period=LONG), ID_PERIOD
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_start_ts, is_retry = begin_batch(
            batch_df.sparkSession, checkpoint, batch_id
        )
        with cached(batch_df) as messages:
            received_count = messages.count()
            with cached(
                deduplicate_messages(
                    messages,
                    ingested_id_log.earlier(select_message_ids(messages), batch_id),
                    received_count,
                )
            ) as new_messages:
                if written_count := new_messages.count():
                    batch_name = (
                        f"{batch_start_ts:{BATCH_START_TIME_FORMAT}}-{batch_id}"
                    )
                    write_bronze_batch(
                        landed_ticks(new_messages, extra_fields),
                        bronze_path,
                        batch_name,
                        is_retry,
                    )
                    ingested_id_log.append(select_message_ids(new_messages), batch_id)
        report = LandingReport(
            received_count, written_count, received_count - written_count
        )
        log.info("%s", report)
        if on_batch:
            on_batch(report)

    return start(
        topic.source(spark).writeStream.foreachBatch(ingest_batch), checkpoint, every
    )
