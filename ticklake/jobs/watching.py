"""Run a streaming report on bronze without listing or tracking the files of past arrival hours."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklake.sources.bronze import read_bronze_stream
from ticklake.sources.files import AtomicMarker, Location
from ticklake.streaming.batches import SharedBatchSequence
from ticklake.streaming.following import STATE, follow_table
from ticklake.streaming.runner import POLL_INTERVAL, ensure_source_dir


def watch_bronze(
    spark: SparkSession,
    report: Callable[..., StreamingQuery],
    bronze_path: str,
    output_root: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    by_arrival: bool = False,
    recheck: bool = False,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> None:
    """Stream bronze into a ``report`` from ``streaming.prices`` or ``streaming.monitors``, under ``output_root``.

    Each file is processed exactly once, even if a run is interrupted. Price jumps and new listings depend on
    batch order: ``follow_table`` reads files outside the arrival periods first, then the periods, oldest first.
    """
    sequence_marker = AtomicMarker(Location(spark, checkpoint) / STATE / "numbered")

    def start_query(
        path: str, query_checkpoint: str, trigger_interval: str | None
    ) -> StreamingQuery:
        ticks = read_bronze_stream(
            spark,
            ensure_source_dir(spark, path),
            max_files=max_files,
            max_bytes=max_bytes,
        )
        batch_sequence = (
            None
            if query_checkpoint == checkpoint
            else SharedBatchSequence(
                sequence_marker, query_checkpoint.rpartition("/")[2]
            )
        )
        return report(
            ticks,
            output_root,
            query_checkpoint,
            trigger_interval,
            numbering=batch_sequence,
        )

    follow_table(
        spark, bronze_path, checkpoint, start_query, every, by_arrival, recheck
    )
