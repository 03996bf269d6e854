"""Micro-batch helpers for live reports maintained by a succession of streams.

Following a table by arrival starts a new stream for each partition, with empty state and batch ids starting at
zero. A report continues across these streams by sharing one batch id sequence and using its own table as state.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ticklake.sources.batch_tables import BatchTable
from ticklake.sources.files import AtomicMarker
from ticklake.sources.scratch import cached

Aggregation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SharedBatchSequence:
    """Maps the batch ids of ``stream`` to a sequence shared by all streams with the same ``record``.

    Only the last batch is recorded. This is sufficient if the streams run sequentially and an interrupted batch
    is retried before any other starts, which ``following.follow_table`` guarantees.
    """

    record: AtomicMarker
    stream: str

    def number(self, batch_id: int) -> int:
        """Allocate the next shared batch id, starting at 0, or reuse the last one for a retried batch."""
        last_shared_id, _, last_batch_key = self.record.get().partition("@")
        batch_key = f"{self.stream}@{batch_id}"
        shared_id = (
            int(last_shared_id) + (last_batch_key != batch_key) if last_shared_id else 0
        )
        self.record.set(f"{shared_id}@{batch_key}")
        return shared_id


def create_foreach_batch_writer(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    numbering: SharedBatchSequence | None,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each batch and its shared id, or Spark's id without ``numbering``."""
    if numbering is None:
        return df.writeStream.foreachBatch(process_batch)
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, numbering.number(batch_id))
    )


def create_running_aggregate_writer(
    df: DataFrame,
    aggregate: Aggregation,
    merge: Aggregation,
    table: BatchTable,
    numbering: SharedBatchSequence | None,
) -> DataStreamWriter:
    """Return a writer that maintains a running ``aggregate`` of all input in ``table``, with one row per key.

    A standalone stream uses Spark's state store. Streams that share a batch sequence aggregate each batch and
    ``merge`` the result with the existing rows for the affected keys.
    """
    if numbering is None:
        return (
            aggregate(df)
            .writeStream.outputMode("update")
            .foreachBatch(table.commit_updates)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if table.has_batch(spark, batch_id):
            return
        with cached(aggregate(batch_df).select(*table.columns.names)) as updates_df:
            existing_df = table.read(spark, among=updates_df.select(*table.keys))
            table.commit(merge(updates_df.unionByName(existing_df)), batch_id)

    return create_foreach_batch_writer(df, upsert_batch, numbering)
