"""Helpers for creating scratch lakes and replaying tables as streaming input."""

import uuid
from collections.abc import Callable, Collection, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.sieve import sift
from ticklake.operators.star import new_fact_rows
from ticklake.session import many_small_files
from ticklake.sources.arrivals import format_arrival_partition
from ticklake.sources.bronze import WRITE_OPTIONS
from ticklake.sources.gold import Gold, write_facts
from ticklake.sources.scratch import materialize, new_scratch_path, temporary_folder
from ticklake.sources.tables import COINS, FACTS, read_table

# Replays use fixed run timestamps so that results are comparable across runs.
CLEANING_TIME = datetime(2026, 5, 5, 0, tzinfo=UTC)
LOAD_TIME = datetime(2026, 5, 5, 1, tzinfo=UTC)


def create_scratch_gold(spark: SparkSession, data_dir: str) -> Gold:
    """Create scratch gold tables seeded with the dimension and facts in ``data_dir``."""
    gold = Gold(spark, new_scratch_path(spark, "gold"))
    read_table(spark, data_dir, COINS).write.parquet(gold.dim_path)
    write_facts(read_table(spark, data_dir, FACTS), gold.fact_path)
    return gold


def get_added_facts(
    gold: Gold, initial_files: Collection[str], data_dir: str
) -> DataFrame:
    """Return the facts in ``gold`` that are not in ``data_dir``.

    ``initial_files`` is the result of ``gold.fact_files()`` right after ``create_scratch_gold``; only later files
    can contain new facts. Existing facts are pre-filtered by id to avoid shuffling the full history.
    """
    appended_facts = gold.facts_since(initial_files)
    return new_fact_rows(
        appended_facts,
        sift(
            read_table(gold.spark, data_dir, FACTS),
            appended_facts,
            "fact_id",
            appended_facts.count(),
        ),
    )


def generate_scratch_database_name() -> str:
    """Generate a unique database name so that replays do not collide in the session catalog."""
    return f"replay_{uuid.uuid4().hex}"


def materialize_scan(scan_df: DataFrame) -> DataFrame:
    """Materialize a scan of symbol partitions into a small number of files.

    Scans are planned lazily, under the caller's configuration. Spark's defaults would then launch a task for
    every few symbols.
    """
    with many_small_files(scan_df.sparkSession):
        return materialize(scan_df)


def split_by_time_midpoint(rows: DataFrame, arrival_col: str) -> list[DataFrame]:
    """Split rows into two batches: those at or before the midpoint of the ``arrival_col`` range, and the rest."""
    return spans(rows, arrival_col, 2)


def spans(rows: DataFrame, arrival_col: str, num_batches: int) -> list[DataFrame]:
    """Split rows into batches covering equal intervals of ``arrival_col``. Null timestamps go in the last batch."""
    min_micros, max_micros = rows.agg(
        F.min(unix_micros(arrival_col)), F.max(unix_micros(arrival_col))
    ).first()
    cutoffs = [
        (
            0
            if min_micros is None
            else min_micros + (max_micros - min_micros) * i // num_batches
        )
        for i in range(1, num_batches)
    ]
    cutoff_filters = [
        coalesce(col(arrival_col) <= timestamp_micros(lit(cutoff)), lit(False))
        for cutoff in cutoffs
    ]
    return [
        rows.filter(~prev_filter & curr_filter)
        for prev_filter, curr_filter in zip(
            [lit(False), *cutoff_filters], [*cutoff_filters, lit(True)]
        )
    ]


def append_parquet(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def append_json(ticks: DataFrame, path: str) -> None:
    ticks.write.mode("append").options(**WRITE_OPTIONS).json(path)


def replay_batches(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    start_query: Callable[[str, str], StreamingQuery],
    write: Callable[[DataFrame, str], None] = append_parquet,
) -> None:
    """Write each batch to an input directory and run ``start_query(input_dir, checkpoint)`` to completion.

    The query restarts for each batch, so every replay also exercises checkpoint recovery.
    """
    with temporary_folder(spark, "replay") as temp_dir, many_small_files(spark):
        for batch_df in batches:
            write(batch_df, f"{temp_dir}/inbox")
            start_query(
                f"{temp_dir}/inbox", f"{temp_dir}/checkpoint"
            ).awaitTermination()


def replay_arrival_partitions(
    rows: DataFrame,
    arrival_col: str,
    process_available: Callable[[str, str, bool], None],
    write: Callable[[DataFrame, str], None] = append_parquet,
) -> None:
    """Put all rows into a table that is filed by arrival, in every way that files can reach one.

    The first two quarters of the time span go into two periods. After ``catch_up(table, checkpoint, False)``, the
    third comes as a backlog beside them and the last is put into the completed period, for a run that rechecks.
    """
    earlier_partition = format_arrival_partition(CLEANING_TIME)
    later_partition = format_arrival_partition(LOAD_TIME)
    batches = iter(spans(rows, arrival_col, 4))
    with temporary_folder(rows.sparkSession, "replay") as temp_dir, many_small_files(
        rows.sparkSession
    ):
        for subdirs, recheck in (
            ((earlier_partition, later_partition), False),
            (("backlog", earlier_partition), True),
        ):
            for subdir in subdirs:
                write(next(batches), f"{temp_dir}/table/{subdir}")
            process_available(f"{temp_dir}/table", f"{temp_dir}/checkpoint", recheck)
