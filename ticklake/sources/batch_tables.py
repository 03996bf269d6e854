"""Plain Parquet tables maintained by a streaming query through ``foreachBatch``.

Spark replays a micro-batch if the query stopped before committing it, so every write here is safe
to retry. The cost of a batch scales with the rows it changes, not with the table size.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from ticklake.functions.clock import DAY, floor_div
from ticklake.operators.dedupe import collect_distinct_days, last_per
from ticklake.schemas import FLAG, LONG, schema
from ticklake.sources.access import create_append_writer, stored_parquet
from ticklake.sources.files import Location
from ticklake.sources.rewrites import (
    finish_rewrite,
    require_no_pending_rewrite,
    rewrite_table,
)

BATCH_COLUMN = "batch_id"
REMOVED_COLUMN = "is_removed"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch id, tied to a single streaming query and its checkpoint.

    Without ``keys`` the table is append-only. With ``keys`` each batch is an upsert: the latest batch
    wins for each key, and ``is_removed`` marks a tombstone. To keep reads fast, every ``fan_in`` batches
    are compacted into one partition, every ``fan_in`` of those into one, and so on. This tiered
    compaction rewrites each row only a few times.
    """

    path: str
    columns: StructType
    keys: tuple[str, ...] = ()
    fan_in: int = 32

    def read(
        self,
        spark: SparkSession,
        predicate: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``among``, whose columns must all be keys.

        ``predicate`` filters all versions of a row before the latest is selected.
        """
        require_no_pending_rewrite(spark, self.path)
        latest_rows = self._latest(spark, self._batch_ids(spark), predicate, among)
        return latest_rows.filter(~col(REMOVED_COLUMN).eqNullSafe(True)).select(
            *self.columns.names
        )

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether the batch is committed. Call this first: it also recovers an interrupted compaction."""
        finish_rewrite(spark, self.path)
        latest_id = max(self._batch_ids(spark), default=-1)
        if latest_id > batch_id:
            raise ValueError(
                f"{self.path} is at batch {latest_id}, ahead of its stream; was the checkpoint replaced?"
            )
        return latest_id == batch_id

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch atomically, unless it is already committed."""
        spark = rows.sparkSession
        if self.has_batch(spark, batch_id):
            return
        self._merge_before(spark, batch_id)
        table = Location(spark, self.path)
        staging_dir = table / "_pending" / uuid.uuid4().hex
        tombstone_columns = [REMOVED_COLUMN] if REMOVED_COLUMN in rows.columns else []
        rows.select(*self.columns.names, *tombstone_columns).write.parquet(
            staging_dir.path
        )
        staging_dir.move_to(table / f"{BATCH_COLUMN}={batch_id}")

    def commit_updates(self, updates: DataFrame, batch_id: int) -> None:
        """Commit a stateful query's output. An already committed batch is still evaluated so the state advances."""
        if self.has_batch(updates.sparkSession, batch_id):
            updates.write.format("noop").mode("append").save()
        else:
            self.commit(updates, batch_id)

    def _merge_before(self, spark: SparkSession, batch_id: int) -> None:
        """Compact the last N batches, keeping tombstones. N is the largest power of ``fan_in`` dividing ``batch_id``."""
        span = 1
        while batch_id and batch_id % (span * self.fan_in) == 0:
            span *= self.fan_in
        batch_ids = [
            stored_id
            for stored_id in self._batch_ids(spark)
            if stored_id >= batch_id - span
        ]
        if len(batch_ids) > 1:
            compacted = (
                self._latest(spark, batch_ids).drop(BATCH_COLUMN).hint("rebalance")
            )
            partitions = [
                f"{BATCH_COLUMN}={stored_id}" for stored_id in sorted(batch_ids)
            ]
            rewrite_table(
                spark,
                self.path,
                lambda path: compacted.write.parquet(f"{path}/{partitions[-1]}"),
                partitions,
            )

    def _latest(
        self,
        spark: SparkSession,
        batch_ids: list[int],
        predicate: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        read_schema = schema(self.columns, **{REMOVED_COLUMN: FLAG, BATCH_COLUMN: LONG})
        df = stored_parquet(
            spark,
            self.path,
            read_schema,
            [f"{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids],
        )
        if predicate is not None:
            df = df.filter(predicate)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        return (
            last_per(df, self.keys, [BATCH_COLUMN])
            if self.keys and len(batch_ids) > 1
            else df
        )

    def _batch_ids(self, spark: SparkSession) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in Location(spark, self.path).data_names()
        ]


@dataclass(frozen=True)
class WindowedStateLog:
    """An append-only log of streaming state, for results that arbitrarily late rows may update.

    A watermark would drop late rows, and without one Spark's state store is unbounded. This log
    grows on storage instead, and a batch reads only the time windows it touches. ``columns`` must include
    ``period``, the index of a window of ``width`` microseconds. A replayed batch appends its rows
    again, so readers must tolerate duplicates.
    """

    path: str
    columns: StructType
    width: int

    def append(self, rows: DataFrame, batch_id: int) -> None:
        entries = rows.select(*self.columns.names).withColumns(
            {
                BATCH_COLUMN: lit(batch_id).cast(LONG),
                "day_number": floor_div(col("period"), DAY // self.width),
            }
        )
        sorted_entries = entries.hint("rebalance", "day_number").sortWithinPartitions(
            "day_number", "period"
        )
        create_append_writer(sorted_entries).partitionBy("day_number").parquet(
            self.path
        )

    def earlier(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' entries for the periods in ``rows``. The time range bounds the periods collected."""
        periods = collect_distinct_days(rows, col("period")) if batch_id else []
        day_partitions = {
            f"day_number={period // (DAY // self.width)}" for period in periods
        }
        read_schema = schema(self.columns, **{BATCH_COLUMN: LONG, "day_number": LONG})
        entries = stored_parquet(
            rows.sparkSession, self.path, read_schema, day_partitions
        )
        # Use a SQL string, because ``isin`` would send thousands of literals to the JVM one call at a time.
        in_periods = expr(f"period IN ({','.join(map(str, periods)) or 'NULL'})")
        return entries.filter(in_periods & (col(BATCH_COLUMN) < batch_id)).select(
            *self.columns.names
        )
