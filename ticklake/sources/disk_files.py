"""Partitioned appends to a local or mounted file system, without spawning a subprocess per file.

Without its native library, Hadoop runs ``chmod`` for every file and directory it creates on such a file system.
With one partition per symbol, that takes several times as long as the rest of the write. Here Spark still shuffles
and sorts the rows, but the tasks write the files directly, following Spark's file naming convention.

Each task attempt writes to its own hidden staging directory. Successful attempts are committed to the table
only after all tasks have succeeded, so retried tasks and failed jobs leave no duplicate or partial output.
"""

import errno
import os
import shutil
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from ticklake.functions.names import named
from ticklake.sources.files import Location, for_each_concurrently

RAW_LOCAL_FS_CLASS = "org.apache.hadoop.fs.RawLocalFileSystem"
# Characters that Spark does not escape in partition paths, and its partition name for an empty value.
UNESCAPED = " !$&()+,;<>@`|}"
EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Types that round-trip unchanged from Arrow's Parquet writer to Spark's reader.
ARROW_TYPES = (
    NumericType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    VariantType,
)
ARROW_CODECS = ("snappy", "gzip", "zstd")
ROW_GROUP_BYTES = 32 * 1024 * 1024
# Arrow issues dozens of small writes per file, each a system call unless the output is buffered.
BUFFER_BYTES = 64 * 1024
# Below this row count, dictionary encoding saves no space and doubles the number of pages to write and read.
DICTIONARY_ENCODING_MIN_ROWS = 256
# The footer key that holds a file's Spark schema. Without it, a variant would be read as a struct.
SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"

FileWriter = Callable[[str, Iterator[pa.RecordBatch]], None]


def starts_processes(spark: SparkSession, path: str) -> bool:
    """Return whether Hadoop would run ``chmod`` for each new file at ``path``. A custom file system is never bypassed."""
    fs, _ = Location(spark, path).resolve()
    is_local_fs = fs.getUri().getScheme() == "file" and fs.getConf().get(
        "fs.file.impl"
    ) in (None, RAW_LOCAL_FS_CLASS)
    has_native_library = (
        spark._jvm.org.apache.hadoop.util.NativeCodeLoader.isNativeCodeLoaded()
    )
    return is_local_fs and os.name == "posix" and not has_native_library


def append_json_files(
    rows: DataFrame, partition_column: str, path: str, options: Mapping[str, str]
) -> None:
    """Append ``rows`` as JSON Lines, partitioned by ``partition_column``, whose values must be printable ASCII."""

    def write_file(file_path: str, batches: Iterator[pa.RecordBatch]) -> None:
        with open(file_path, "xb") as sink:
            for batch in batches:
                sink.writelines(batch["line"].to_pylist())

    json_record = to_json(
        struct(*[named(name) for name in rows.columns if name != partition_column]),
        dict(options),
    )
    lines_df = rows.sortWithinPartitions(partition_column).select(
        partition_column, concat(json_record, lit("\n")).cast("binary").alias("line")
    )
    _append_partitioned(
        lines_df,
        partition_column,
        path,
        ".json",
        int(options.get("maxRecordsPerFile", 0)),
        write_file,
    )


def supports_arrow_write(rows: DataFrame) -> bool:
    """Return whether ``append_parquet_files`` supports this schema and the session's compression codec."""
    return _get_parquet_codec(rows.sparkSession) in ARROW_CODECS and all(
        _is_arrow_type(field.dataType) for field in rows.schema
    )


def append_parquet_files(rows: DataFrame, partition_column: str, path: str) -> None:
    """Append ``rows`` as Parquet, partitioned by ``partition_column``, whose values must be printable ASCII."""
    codec = _get_parquet_codec(rows.sparkSession)
    max_rows = int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    column_names = rows.columns
    footer_metadata = {
        SPARK_SCHEMA_METADATA_KEY: rows.drop(partition_column).schema.json()
    }

    def fill_required_fields(array: pa.Array) -> pa.Array:
        """Fill the two required fields of null variants. Spark leaves them null, which Arrow's writer rejects."""
        arrow_type = array.type
        if pa.types.is_struct(arrow_type):
            children = [
                fill_required_fields(array.field(index))
                for index in range(arrow_type.num_fields)
            ]
            fill_flags = [
                child.null_count and not field.nullable
                for child, field in zip(children, arrow_type)
            ]
            children = [
                child.fill_null(b"") if needs_fill else child
                for child, needs_fill in zip(children, fill_flags)
            ]
            return pa.StructArray.from_arrays(
                children, fields=list(arrow_type), mask=array.is_null()
            )
        if pa.types.is_list(arrow_type):
            list_buffers = array.buffers()[:2]
            elements = [fill_required_fields(array.values)]
            return pa.Array.from_buffers(
                arrow_type,
                len(array),
                list_buffers,
                array.null_count,
                array.offset,
                elements,
            )
        return array

    def prepare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [fill_required_fields(array) for array in batch.columns], column_names
        )

    def write_file(file_path: str, batches: Iterator[pa.RecordBatch]) -> None:
        first_batches = list(islice(batches, 2))
        row_group = []
        buffered_bytes = 0
        use_dictionary = (
            len(first_batches) > 1
            or first_batches[0].num_rows >= DICTIONARY_ENCODING_MIN_ROWS
        )
        options = {
            "compression": codec,
            "use_dictionary": use_dictionary,
            "store_schema": False,
        }
        with pa.BufferedOutputStream(pa.OSFile(file_path, "wb"), BUFFER_BYTES) as sink:
            with pq.ParquetWriter(sink, first_batches[0].schema, **options) as writer:
                for batch in chain(first_batches, batches):
                    if buffered_bytes >= ROW_GROUP_BYTES:
                        writer.write_table(pa.Table.from_batches(row_group))
                        row_group, buffered_bytes = [], 0
                    row_group.append(batch)
                    buffered_bytes += batch.nbytes
                writer.write_table(pa.Table.from_batches(row_group))
                writer.add_key_value_metadata(footer_metadata)

    # Use positional names, because ``mapInArrow`` would parse a dot in a column name as struct field access.
    renamed_df = rows.sortWithinPartitions(partition_column).toDF(
        *[f"_{index}" for index in range(len(column_names))]
    )
    _append_partitioned(
        renamed_df,
        partition_column,
        path,
        f".{codec}.parquet",
        max_rows,
        write_file,
        prepare_batch,
    )


def _get_parquet_codec(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.parquet.compression.codec").lower()


def _is_arrow_type(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        has_unique_names = len(set(kind.names)) == len(kind.fields) > 0
        return has_unique_names and all(
            field.nullable and _is_arrow_type(field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        return _is_arrow_type(kind.elementType)
    return kind == StringType() or isinstance(kind, ARROW_TYPES)


def _append_partitioned(
    rows: DataFrame,
    partition_column: str,
    path: str,
    suffix: str,
    max_rows: int,
    write: FileWriter,
    prepare_batch: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> None:
    """Write ``rows`` to files of at most ``max_rows`` rows; 0 means no limit.

    Each Spark partition must already be sorted by ``partition_column``.
    """
    fs, hadoop_path = Location(rows.sparkSession, path).resolve()
    table_dir = fs.makeQualified(hadoop_path).toUri().getPath()
    umask = (
        rows.sparkSession._jvm.org.apache.hadoop.fs.permission.FsPermission.getUMask(
            fs.getConf()
        ).toShort()
    )
    staging_dir = f"{table_dir}/_writing-{uuid.uuid4().hex}"
    rows_per_file = max_rows if max_rows > 0 else sys.maxsize

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        previous_value, row_count = None, 0
        for batch in map(prepare_batch, batches) if prepare_batch else batches:
            runs = pc.run_end_encode(batch[partition_column])
            data_batch = batch.drop_columns([partition_column])
            start = 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if value != previous_value:
                    previous_value, row_count = value, 0
                while start < end:
                    file_index, rows_in_file = divmod(row_count, rows_per_file)
                    length = min(end - start, rows_per_file - rows_in_file)
                    yield (value, file_index), data_batch.slice(start, length)
                    start = start + length
                    row_count = row_count + length

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4()}"
        os.mkdir(f"{staging_dir}/{attempt}")
        for (value, file_index), file_chunks in groupby(
            split_by_file(batches), lambda chunk: chunk[0]
        ):
            partition_dir = f"{staging_dir}/{attempt}/{partition_column}={quote(value, UNESCAPED) or EMPTY_VALUE}"
            if not file_index:
                os.mkdir(partition_dir)
                os.chmod(partition_dir, 0o777 & ~umask)
            file_path = f"{partition_dir}/{attempt}.c{file_index:03d}{suffix}"
            write(file_path, (batch for _, batch in file_chunks))
            os.chmod(file_path, 0o666 & ~umask)
        yield pa.RecordBatch.from_pydict({"attempt": [attempt]})

    os.makedirs(staging_dir)
    try:
        attempts = [
            row.attempt
            for row in rows.mapInArrow(write_partition, "attempt string").collect()
        ]
        for_each_concurrently(
            attempts,
            lambda attempt: _commit_attempt(f"{staging_dir}/{attempt}", table_dir),
        )
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
    rows.sparkSession.catalog.refreshByPath(path)


def _commit_attempt(attempt: str, table: str) -> None:
    """Move a task attempt's partition directories into the table, or just their files if the partition exists."""
    for partition in os.listdir(attempt):
        try:
            os.rename(f"{attempt}/{partition}", f"{table}/{partition}")
        except OSError as error:
            if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                raise
            for file_name in os.listdir(f"{attempt}/{partition}"):
                os.rename(
                    f"{attempt}/{partition}/{file_name}",
                    f"{table}/{partition}/{file_name}",
                )
