"""Following a table that is filed by arrival, at a cost that does not grow with its age.

A file stream lists its whole folder for every batch and remembers every file that it has seen. Here each arrival
period has a stream and a checkpoint of its own. Once a period is complete and drained, a bookmark passes it, and
neither its files nor its checkpoint are looked at again.

Files outside the periods, such as a backlog that is moved in late or the output of a compaction, have one more
stream. It runs when a name appears at the top of the table or the table was rewritten, and otherwise once a day.

The streams take turns. A batch that was interrupted is repeated before any other stream begins one.
"""

import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ticklake.sources import arrivals
from ticklake.sources.arrivals import ARRIVAL_PARTITION_PREFIX
from ticklake.sources.files import AtomicMarker, Location
from ticklake.sources.rewrites import JOURNAL
from ticklake.sources.symbol_folders import require_no_sink_log
from ticklake.streaming.progress import get_file_progress
from ticklake.streaming.runner import POLL_INTERVAL

# Starts a stream given a source path, a checkpoint and a trigger interval (None to process available data and stop).
StreamStarter = Callable[[str, str, str | None], StreamingQuery]

STATE, OTHERS = "by-arrival", "others"
WATCH_SECONDS = 10


@dataclass(frozen=True)
class _Outline:
    """A listing of the table root. ``others`` is a digest that changes when non-partition files may have arrived."""

    periods: list[str]
    others: str | None

    @classmethod
    def of(cls, table: Location) -> "_Outline":
        names = table.data_names()
        non_partition_names = [
            name for name in names if not name.startswith(ARRIVAL_PARTITION_PREFIX)
        ]
        digest_input = "/".join(
            [
                f"{arrivals.now():%F}",
                *non_partition_names,
                *(table / JOURNAL).data_names(),
            ]
        )
        digest = (
            hashlib.sha256(digest_input.encode()).hexdigest()
            if non_partition_names
            else None
        )
        return cls(
            [name for name in names if name.startswith(ARRIVAL_PARTITION_PREFIX)],
            digest,
        )


def follow_table(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    start: StreamStarter,
    every: str | None = POLL_INTERVAL,
    by_arrival: bool = False,
    recheck: bool = False,
) -> None:
    """Process each file once using streams created by ``start``, until stopped or, if ``every`` is None, caught up.

    A new checkpoint uses one stream per arrival partition if the table has such partitions or ``by_arrival`` is set,
    and otherwise a single stream over the whole table. The mode is permanent, since switching would reprocess every
    file. ``recheck`` also picks up files added late to completed partitions or other directories. It lists the table
    once and restarts a completed partition's stream only if that partition has unread files.
    """
    table = Location(spark, path)
    state = Location(spark, checkpoint) / STATE
    if (Location(spark, checkpoint) / "metadata").exists():
        if by_arrival:
            raise ValueError(
                f"{checkpoint} belongs to a stream over the whole table and cannot go by arrival"
            )
    elif by_arrival or arrivals.list_arrival_partitions(spark, path):
        require_no_sink_log(spark, path)
        state.make_folder()
    if not state.exists():
        start(path, checkpoint, every).awaitTermination()
        return

    while True:
        listing = _Outline.of(table)
        _catch_up(table, listing, state, start, recheck)
        if every is None or not _stream_latest_partition(
            table, listing, state, start, every
        ):
            return
        recheck = False


def backlog(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Summarise the ``follow_table`` backlog: one row per arrival ``period``, with a null period for all other files.

    Each row has ``files``, ``unread_files``, ``unread_bytes`` and the ``oldest_unread`` modification time.
    ``is_stranded`` flags a completed partition with unread files, which only a recheck would process.
    """
    is_unread = ~col("is_read")
    high_water_mark = AtomicMarker(Location(spark, checkpoint) / STATE / "passed").get()
    partition_stats = (
        get_file_progress(spark, path, checkpoint)
        .groupBy("period")
        .agg(
            count(lit(1)).alias("files"),
            count_if(is_unread).alias("unread_files"),
            F.sum(when(is_unread, col("bytes")).otherwise(0)).alias("unread_bytes"),
            timestamp_micros(F.min(when(is_unread, col("modified")))).alias(
                "oldest_unread"
            ),
        )
    )
    is_completed = coalesce(col("period") <= high_water_mark, lit(False))
    return partition_stats.withColumn(
        "is_stranded", is_completed & (col("unread_files") > 0)
    )


def _catch_up(
    table: Location,
    listing: _Outline,
    state: Location,
    start: StreamStarter,
    recheck: bool,
) -> None:
    digest_marker = AtomicMarker(state / "swept")
    completed_marker = AtomicMarker(state / "passed")
    if listing.others and (recheck or listing.others != digest_marker.get()):
        _start_partition_stream(table, OTHERS, state, start).awaitTermination()
        digest_marker.set(listing.others)
    high_water_mark = completed_marker.get()
    unread_partitions = _find_unread_partitions(table, state) if recheck else set()
    for partition in listing.periods:
        if partition > high_water_mark or partition in unread_partitions:
            _start_partition_stream(table, partition, state, start).awaitTermination()
        if high_water_mark < partition < listing.periods[-1]:
            completed_marker.set(partition)


def _start_partition_stream(
    table: Location,
    name: str,
    state: Location,
    start: StreamStarter,
    every: str | None = None,
) -> StreamingQuery:
    """Finish the previous stream's uncommitted batch, if any, then stream a partition or the non-partition files."""
    active_stream_marker = AtomicMarker(state / "turn")
    if (previous_name := active_stream_marker.get()) and previous_name != name:
        source, checkpoint = _get_source_and_checkpoint(table, previous_name, state)
        if _get_last_batch_id(checkpoint / "offsets") > _get_last_batch_id(
            checkpoint / "commits"
        ):
            start(source.path, checkpoint.path, None).awaitTermination()
    active_stream_marker.set(name)
    source, checkpoint = _get_source_and_checkpoint(table, name, state)
    return start(source.path, checkpoint.path, every)


def _get_source_and_checkpoint(
    table: Location, name: str, state: Location
) -> tuple[Location, Location]:
    """Return the source and checkpoint locations of the named stream."""
    return (
        (table / _build_non_partition_glob(), state / OTHERS)
        if name == OTHERS
        else (table / name, state / "periods" / name)
    )


def _get_last_batch_id(log_dir: Location) -> int:
    return max(
        (int(name) for name in log_dir.data_names() if name.isdigit()), default=-1
    )


def _find_unread_partitions(table: Location, state: Location) -> set[str | None]:
    unread_files = get_file_progress(table.spark, table.path, state.path).filter(
        ~col("is_read")
    )
    return {row.period for row in unread_files.select("period").distinct().collect()}


def _stream_latest_partition(
    table: Location,
    listing: _Outline,
    state: Location,
    start: StreamStarter,
    every: str,
) -> bool:
    """Stream the latest partition until the listing changes. Return False if the query was stopped externally."""
    if not listing.periods:
        time.sleep(WATCH_SECONDS)
        return True
    query = _start_partition_stream(table, listing.periods[-1], state, start, every)
    try:
        while not query.awaitTermination(WATCH_SECONDS):
            if _Outline.of(table) != listing:
                return True
        return False
    finally:
        query.stop()


def _build_non_partition_glob() -> str:
    """Build a glob matching non-hidden names that do not start with the arrival partition prefix."""
    mismatch_patterns = [
        f"{ARRIVAL_PARTITION_PREFIX[:i]}[!{char}{'' if i else '_.'}]*"
        for i, char in enumerate(ARRIVAL_PARTITION_PREFIX)
    ]
    partial_prefixes = [
        ARRIVAL_PARTITION_PREFIX[:i] for i in range(1, len(ARRIVAL_PARTITION_PREFIX))
    ]
    return "{" + ",".join([*mismatch_patterns, *partial_prefixes]) + "}"
