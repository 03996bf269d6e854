"""Shared read and append helpers that override Spark defaults which could drop or duplicate rows."""

import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ticklake.session import batched_listing
from ticklake.sources.files import Location

# The session may be configured to skip unreadable files, which would silently drop rows.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def get_no_checksum_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return Hadoop options that disable checksum sidecar files for writes to a local or mounted disk.

    With a file per symbol, checksums double the files to create, move and list. Other storage has no sidecars,
    and a file system implementation already configured on the session is not overridden.
    """
    fs, _ = Location(spark, path).resolve()
    if fs.getUri().getScheme() != "file" or fs.getConf().get("fs.file.impl"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def stored_parquet(
    spark: SparkSession,
    path: str,
    columns: StructType,
    folders: Collection[str] | None = None,
    **options: str
) -> DataFrame:
    """Read a Parquet table, or only the given ``folders`` without listing the others.

    A missing or empty directory yields an empty DataFrame; an unreadable file raises an error.
    """
    table = Location(spark, path)
    existing_names = table.data_names() if folders is None else table.present(folders)
    if not existing_names:
        return spark.createDataFrame([], columns).limit(0)
    reader = spark.read.schema(columns).options(**STRICT_READ_OPTIONS, **options)
    with batched_listing(spark):
        if folders is None:
            return reader.parquet(path)
        return reader.option("basePath", path).parquet(
            *[(table / name).path for name in existing_names]
        )


def create_file_stream_reader(
    spark: SparkSession,
    columns: StructType | None,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataStreamReader:
    """Create a streaming reader that processes each file under a directory once, oldest first.

    Micro-batches are limited to ``max_files`` files or, if that is not set, ``max_bytes`` bytes; a larger file
    gets its own batch.

    ``maxFileAge`` is raised because by default Spark silently skips files that are a week older than the
    newest, such as a late backfill.
    """
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d", **STRICT_READ_OPTIONS
    )
    if columns is not None:
        reader = reader.schema(columns)
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def write_parquet_if_absent(df: DataFrame, parent_dir: Location, name: str) -> None:
    """Atomically write ``df`` as Parquet to ``parent_dir / name``, unless that path already exists."""
    if not (parent_dir / name).exists():
        staging_dir = parent_dir.pending()
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(parent_dir / name)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that does not commit leftover files from failed writes.

    Hadoop commits all finished tasks it finds in the job attempt directory, which all writes share by
    default. A killed application's files would then be committed along with those of its rerun, so
    each write gets its own attempt directory. No ``_SUCCESS`` marker is written, so an empty
    partitioned write changes no files.
    """
    options = {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1)),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    return df.write.mode("append").options(**options)
