"""Audit tables with one partition per run, for resumable jobs that write to several destinations.

A run starts by saving its work items and timestamp in ``<table>/_runs/<number>``, and ends by adding the partition
``run=<number>``. Both steps are atomic. An interrupted run resumes from the saved work items and timestamp,
so it makes the same decisions even if the source tables have changed in the meantime.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.functions.clock import utc_time
from ticklake.sources.access import (
    STRICT_READ_OPTIONS,
    stored_parquet,
    write_parquet_if_absent,
)
from ticklake.sources.files import AtomicMarker, Location
from ticklake.sources.scratch import cached

TIME_FORMAT = "%Y%m%dT%H%M%S%fZ"


@dataclass(frozen=True)
class Run:
    """A started job run. If ``is_repeat`` is set, an earlier attempt may have completed any part of it."""

    folder: Location
    number: int
    is_repeat: bool

    @property
    def time(self) -> datetime:
        return datetime.strptime(
            AtomicMarker(self.folder / "time").get(), TIME_FORMAT
        ).replace(tzinfo=UTC)

    @property
    def label(self) -> str:
        """An identifier for this run's output in other tables."""
        return f"{self.time:{TIME_FORMAT}}-{self.number}"

    def work(self) -> DataFrame:
        return self._read("work")

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` as ``name`` unless this run already has that snapshot, and return the stored rows."""
        write_parquet_if_absent(df, self.folder, name)
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        return self.folder.spark.read.options(**STRICT_READ_OPTIONS).parquet(
            (self.folder / name).path
        )


@dataclass(frozen=True)
class RunTable:
    """A table with one partition per completed run. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    columns: StructType

    def read(self) -> DataFrame:
        return stored_parquet(
            self.spark, self.path, self.columns, recursiveFileLookup="true"
        )

    def runs(
        self, find_work: Callable[[], DataFrame], run_ts: datetime | None = None
    ) -> Iterator[Run]:
        """Yield the interrupted run, if any, then a new run if there is work. ``complete`` each before advancing."""
        if (interrupted_run := self._next(is_repeat=True)).folder.exists():
            yield interrupted_run
        with cached(find_work()) as work_df:
            if not work_df.count():
                return
            staging_dir = Location(self.spark, self.path).pending()
            work_df.write.parquet((staging_dir / "work").path)
        AtomicMarker(staging_dir / "time").set(f"{utc_time(run_ts):{TIME_FORMAT}}")
        (Location(self.spark, self.path) / "_runs").make_folder()
        run = self._next(is_repeat=False)
        staging_dir.move_to(run.folder)
        yield run

    def complete(self, run: Run, df: DataFrame) -> None:
        write_parquet_if_absent(
            df.select(*self.columns.names),
            Location(self.spark, self.path),
            f"run={run.number}",
        )

    def _next(self, is_repeat: bool) -> Run:
        table = Location(self.spark, self.path)
        run_number = max(table.numbers(), default=0) + 1
        return Run(table / "_runs" / str(run_number), run_number, is_repeat)
