"""Scratch directories under the cluster's shared checkpoint directory.

Intermediate results are materialized there as tables, so they survive executor loss.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from ticklake.session import is_local
from ticklake.sources.files import Location, for_each_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticklake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. Data written there is not cleaned up automatically."""
    return f"{get_scratch_root(spark).rstrip('/')}/ticklake/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it recursively on exit."""
    scratch_dir = Location(spark, new_scratch_path(spark, label))
    scratch_dir.make_folder()

    def delete_recursively(local_path: str) -> None:
        """Delete a local tree concurrently, as Hadoop deletes symbol partitions serially. Hadoop removes any leftovers."""
        with suppress(OSError):
            if os.path.islink(local_path) or not os.path.isdir(local_path):
                return os.unlink(local_path)
            for_each_concurrently(
                os.listdir(local_path),
                lambda name: delete_recursively(f"{local_path}/{name}"),
            )
            os.rmdir(local_path)

    try:
        yield scratch_dir.path
    finally:
        fs, hadoop_path = scratch_dir.resolve()
        if fs.getUri().getScheme() == "file":
            delete_recursively(fs.makeQualified(hadoop_path).toUri().getPath())
        fs.delete(hadoop_path, True)


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that is deleted recursively when the application exits."""
    scratch_dir = Location(spark, new_scratch_path(spark, label))
    scratch_dir.make_folder()
    fs, hadoop_path = scratch_dir.resolve()
    fs.deleteOnExit(hadoop_path)
    return scratch_dir.path


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new table and read it back, truncating the lineage.

    Without a ``path``, the table goes to a scratch directory that is deleted when the application exits.
    """
    if path is None:
        path = new_scratch_path(rows.sparkSession, "table")
        rows.write.parquet(path)
        fs, hadoop_path = Location(rows.sparkSession, path).resolve()
        fs.deleteOnExit(hadoop_path)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
