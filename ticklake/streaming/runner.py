"""Helpers for starting streaming queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklake.sources.files import Location

# Polling interval for the quote API.
POLL_INTERVAL = "10 seconds"
BATCH_START_TIME_FORMAT = "%Y%m%dT%H%M%S%fZ"


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with an ``availableNow`` trigger if it is None."""
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def begin_batch(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> tuple[datetime, bool]:
    """Record a batch's start in the checkpoint. Return its original start time and whether this is a retry.

    The marker is a single directory that is renamed for each batch, so markers do not accumulate.
    """
    marker_dir = Location(spark, checkpoint) / "begun"
    now = datetime.now(UTC)
    marker = marker_dir / f"{batch_id}-{now:{BATCH_START_TIME_FORMAT}}"
    for previous_marker in marker_dir.data_names():
        previous_batch_id, _, started_at = previous_marker.partition("-")
        if int(previous_batch_id) == batch_id:
            return (
                datetime.strptime(started_at, BATCH_START_TIME_FORMAT).replace(
                    tzinfo=UTC
                ),
                True,
            )
        (marker_dir / previous_marker).move_to(marker)
    marker.make_folder()
    return now, False


def ensure_source_dir(spark: SparkSession, path: str) -> str:
    """Create ``path`` if needed and return it, as a stream may start before its upstream stage has written."""
    source_dir = Location(spark, path)
    if not source_dir.exists() and not source_dir.matches():
        source_dir.make_folder()
    return path
