"""Helpers for checking the storage overhead of feeds with many low-volume symbols. All symbols are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ticklake.session import settings

SYMBOLS = [f"S{i}" for i in range(400)]
# Spawning even the smallest process causes more page faults than this.
FAULTS_PER_PROCESS = 50
# With these settings, a scan gets one task per four files unless small files are packed together.
SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "4m",
}


@contextmanager
def no_process_per_symbol(spark: SparkSession) -> Iterator[None]:
    """Fail if the JVM spawns a subprocess for each of ``SYMBOLS`` inside the block, based on child page faults."""
    stat_path = Path(f"/proc/{spark._jvm.ProcessHandle.current().pid()}/stat")
    if not stat_path.exists():
        pytest.skip("needs Linux's process statistics")

    def read_child_page_faults() -> int:
        return int(stat_path.read_text().rpartition(")")[2].split()[8])

    faults_before = read_child_page_faults()
    yield
    assert read_child_page_faults() - faults_before < FAULTS_PER_PROCESS * len(SYMBOLS)


def assert_one_row_per_symbol_in_few_tasks(df: DataFrame) -> None:
    with settings(df.sparkSession, SMALL_TASK_CONF):
        assert (
            df.rdd.getNumPartitions()
            <= 2 * df.sparkSession.sparkContext.defaultParallelism
        )
    assert sorted(row.symbol for row in df.select("symbol").collect()) == sorted(
        SYMBOLS
    )
