"""Read Parquet files with unknown schema drift in their numeric types and column order.

Spark applies one schema to all files in a scan, and fails on a 64-bit integer where it expects a double. Here
each file is read with its own schema. Small files, of which there may be millions, are parsed inside the tasks.
Large files are relatively few, so they are grouped by the schema in their footers and scanned with normal splits.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ticklake.functions.names import named
from ticklake.schemas import INSTANT, LONG, schema
from ticklake.session import get_parallelism
from ticklake.sources.access import STRICT_READ_OPTIONS
from ticklake.sources.files import Location
from ticklake.sources.inventory import read_binary_files

# A hash of the source file's path plus the row index, and the file's modification time.
ROW_METADATA_SCHEMA = schema(_row_number=LONG, _written=INSTANT)
WHOLE_FILE_BYTES = 128 * 1024 * 1024
MAX_FOOTER_READERS = 64

SchemaCheck = Callable[[str, pa.Schema], None]


def read_with_schema_drift(
    spark: SparkSession,
    path: str,
    target_schema: StructType,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all rows under ``path`` as ``target_schema``, matched by name, followed by ``ROW_METADATA_SCHEMA``.

    Columns missing from a file are null. Nothing is skipped or dropped silently: unreadable files,
    columns outside ``target_schema`` and failed casts all raise an error. So does a string column
    stored as another type, because its string representation would be ambiguous.
    """
    if not Location(spark, path).data_names():
        return spark.createDataFrame(
            [], schema(target_schema, ROW_METADATA_SCHEMA)
        ).limit(0)
    # Spark lists zero-byte files but never reads them.
    parquet_files_df = read_binary_files(spark, path, pathGlobFilter="*.parquet")
    if (
        empty_count := len(parquet_files_df._jdf.inputFiles())
        - parquet_files_df.count()
    ):
        raise ValueError(
            f"{empty_count} Parquet files below {path} are unreadable: they have no bytes"
        )

    files_df = read_binary_files(spark, path)
    is_large = col("length") > whole_file_bytes
    check_schema = _build_schema_check(target_schema)
    large_paths = [
        row.path for row in files_df.where(is_large).select("path").collect()
    ]
    dfs = [
        _read_whole_files(files_df.where(~is_large), target_schema, check_schema),
        *_read_grouped_by_schema(spark, large_paths, target_schema, check_schema),
    ]
    return reduce(DataFrame.unionByName, dfs)


def _build_schema_check(target_schema: StructType) -> SchemaCheck:
    expected_types = {
        field.name.lower(): field.type for field in to_arrow_schema(target_schema)
    }

    def check_schema(path: str, file_schema: pa.Schema) -> None:
        for field in file_schema:
            if field.name.lower() not in expected_types:
                raise ValueError(f"{path} has the undeclared column {field.name!r}")
            is_string = field.type in (pa.string(), pa.large_string(), pa.null())
            if expected_types[field.name.lower()] == pa.string() and not is_string:
                raise ValueError(
                    f"{path} holds the text column {field.name!r} as {field.type}"
                )

    return check_schema


def _read_whole_files(
    files_df: DataFrame, target_schema: StructType, check_schema: SchemaCheck
) -> DataFrame:
    arrow_schema = to_arrow_schema(target_schema)
    output_schema = schema(target_schema, ROW_METADATA_SCHEMA)
    column_names = output_schema.names

    def read_file(
        path: str, content: pa.Buffer, row_number: int, modified_at: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        parquet_file = pq.ParquetFile(
            pa.BufferReader(content), coerce_int96_timestamp_unit="us"
        )
        check_schema(path, parquet_file.schema_arrow)
        for batch in parquet_file.iter_batches(use_threads=False):
            columns_by_name, nulls = dict(
                zip(map(str.lower, batch.column_names), batch.columns)
            ), pa.nulls(batch.num_rows)
            # A safe cast would reject every integer beyond 2**53, even one that a double represents exactly.
            data_columns = [
                columns_by_name.get(field.name.lower(), nulls).cast(
                    field.type, safe=field.type != pa.float64()
                )
                for field in arrow_schema
            ]
            metadata_columns = np.arange(
                row_number, row_number + batch.num_rows
            ), pa.repeat(modified_at, batch.num_rows)
            yield pa.record_batch([*data_columns, *metadata_columns], column_names)
            row_number += batch.num_rows

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content, row_number, modified_at in (
            file_row for batch in batches for file_row in zip(*batch.columns)
        ):
            try:
                yield from read_file(
                    path.as_py(), content.as_buffer(), row_number.as_py(), modified_at
                )
            except (pa.ArrowException, OSError) as error:
                raise ValueError(f"{path} is unreadable: {error}") from error

    return files_df.select(
        "path", "content", _base_row_number().alias("number"), "modificationTime"
    ).mapInArrow(read_partition, output_schema)


def _read_grouped_by_schema(
    spark: SparkSession,
    paths: list[str],
    target_schema: StructType,
    check_schema: SchemaCheck,
) -> list[DataFrame]:
    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(min(get_parallelism(spark), MAX_FOOTER_READERS)) as pool:
        for path, file_schema in zip(
            paths, pool.map(lambda path: spark.read.parquet(path).schema, paths)
        ):
            check_schema(path, to_arrow_schema(file_schema))
            paths_by_schema[file_schema].append(path)
    metadata_columns = _base_row_number() + col("_metadata.row_index"), col(
        "_metadata.file_modification_time"
    )
    return [
        spark.read.schema(file_schema)
        .options(**STRICT_READ_OPTIONS)
        .parquet(*group_paths)
        .select(
            *[_cast_or_fail(field, file_schema) for field in target_schema],
            *metadata_columns,
        )
        .toDF(*schema(target_schema, ROW_METADATA_SCHEMA).names)
        for file_schema, group_paths in paths_by_schema.items()
    ]


def _cast_or_fail(field: StructField, file_schema: StructType) -> Column:
    if field.name.lower() not in map(str.lower, file_schema.names):
        return lit(None).cast(field.dataType)
    value = named(field.name)
    cast_error = raise_error(
        f"A value of {field.name} is no {field.dataType.simpleString()}"
    )
    return when(value.isNotNull(), coalesce(value.try_cast(field.dataType), cast_error))


def _base_row_number() -> Column:
    return shiftright(xxhash64("_metadata.file_path"), 1)
