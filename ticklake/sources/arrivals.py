"""Arrival-time partitioning for bronze and silver, so new files can be found without listing old ones.

Such a table has an ``arrival=<UTC hour>`` partition for every hour in which it was written to, with the usual symbol
partitions nested inside. Writes go only to the latest arrival partition, and a table has one writer at a time.
A partition is therefore complete once a later one exists, regardless of clock skew.

A delivery is an atomically published directory of one write's files. Its name serves as the idempotency key.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ticklake.sources.files import Location
from ticklake.sources.symbol_folders import require_no_sink_log

ARRIVAL_PARTITION_PREFIX = "arrival="


def format_arrival_partition(timestamp: datetime) -> str:
    """Return the name of the hourly arrival partition for a UTC timestamp."""
    return f"{ARRIVAL_PARTITION_PREFIX}{timestamp:%Y-%m-%dT%H}"


def list_arrival_partitions(spark: SparkSession, path: str) -> list[str]:
    """The names of a table's arrival folders, oldest first; none if it is not filed by arrival."""
    return [
        name
        for name in Location(spark, path).data_names()
        if name.startswith(ARRIVAL_PARTITION_PREFIX)
    ]


def ensure_arrival_partition(spark: SparkSession, path: str) -> Location:
    """Get or create the current arrival partition. All later writes to the table are then partitioned by arrival."""
    require_no_sink_log(spark, path)
    partition_dir = Location(spark, path) / max(
        [format_arrival_partition(now()), *list_arrival_partitions(spark, path)]
    )
    partition_dir.make_folder()
    return partition_dir


def resolve_append_path(spark: SparkSession, path: str) -> str:
    """Where an append to the table goes: the current period, or the table itself if it is not filed by arrival."""
    return (
        ensure_arrival_partition(spark, path).path
        if list_arrival_partitions(spark, path)
        else path
    )


def write_batch_idempotently(
    spark: SparkSession,
    path: str,
    name: str,
    write: Callable[[str], None],
    may_be_repeat: bool,
) -> str:
    """Call ``write`` with a staging path, publish its output as the delivery ``name`` and return the final path.

    If ``may_be_repeat`` is set, the write is skipped when that delivery already exists in any arrival partition.
    """
    table = Location(spark, path)
    dir_name = f"delivery={name}"
    for partition in (
        reversed(list_arrival_partitions(spark, path)) if may_be_repeat else ()
    ):
        if (table / partition / dir_name).exists():
            return (table / partition / dir_name).path
    require_no_sink_log(spark, path)
    staging_dir = table.pending()
    write(staging_dir.path)
    delivery_dir = ensure_arrival_partition(spark, path) / dir_name
    staging_dir.move_to(delivery_dir)
    return delivery_dir.path


def now() -> datetime:
    return datetime.now(UTC)
