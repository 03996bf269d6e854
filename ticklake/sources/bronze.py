"""Bronze layer: all ingested ticks, unvalidated, stored as JSON Lines and partitioned by symbol.

External tools may add files with only the tick fields. For these, the arrival time is the file's modification time
and the sequence number is a hash of the file path plus the line position. This keeps identical polls distinct,
preserves line order, and gives the same sequence numbers in every batch or streaming read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ticklake.functions.names import named
from ticklake.functions.reuse import evaluate_once
from ticklake.functions.strict_json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    extract_undeclared_fields,
)
from ticklake.operators.windows import with_preceding_aggregates
from ticklake.schemas import (
    ARRIVAL_SCHEMA,
    BRONZE_SCHEMA,
    MESSAGE_ID_SCHEMA,
    EMPTY_SCHEMA,
    TICK_SCHEMA,
    UNDECLARED_FIELDS_SCHEMA,
    schema,
)
from ticklake.session import batched_listing, settings
from ticklake.sources.access import (
    STRICT_READ_OPTIONS,
    create_append_writer,
    create_file_stream_reader,
    get_no_checksum_options,
)
from ticklake.sources.arrivals import (
    write_batch_idempotently,
    list_arrival_partitions,
    resolve_append_path,
)
from ticklake.sources.disk_files import append_json_files, starts_processes
from ticklake.sources.symbol_folders import (
    SYMBOL_PARTITION_COLUMN,
    rebalance_by_symbol,
    folder_write,
    require_no_sink_log,
)

# Spark's default format truncates arrival times to milliseconds. Streams read whole files, so files are kept small.
WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "maxRecordsPerFile": "50000",
}
FILE_OPTIONS = {"recursiveFileLookup": "true", **STRICT_READ_OPTIONS}
JSON_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}

# Matches files written by this module. Their ticks already have sequence numbers, so lines need no numbering.
LANDED_FILE_PATTERN = rf"/{SYMBOL_PARTITION_COLUMN}=[^/]*/part-[^/]*\z"
# Matches a non-blank line, excluding leading whitespace and byte-order marks.
LINE_PATTERN = r"[^\s\ufeff][^\r\n]*"
WHOLE_FILE_BYTES = 32 * 1024 * 1024


def read_bronze(
    spark: SparkSession,
    path: str,
    extra_fields: StructType = EMPTY_SCHEMA,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Read all ticks under ``path``, regardless of directory layout. A malformed line yields null tick fields.

    Each line is parsed once. ``keep_undeclared`` adds ``undeclared``, a map of the fields not in the schema.
    """
    read_schema = _build_stored_schema(extra_fields, keep_undeclared)
    is_landed = col("_metadata.file_path").rlike(LANDED_FILE_PATTERN)
    with batched_listing(spark):
        raw_ticks = (
            spark.read.schema(read_schema)
            .options(**FILE_OPTIONS, **JSON_OPTIONS)
            .json(path)
        )
        fallback_seq = xxhash64("_metadata.file_path", *TICK_SCHEMA.names)
        # Filter by path only if needed: the driver re-evaluates the filter for every file on each action.
        has_external_files = not raw_ticks.filter(~is_landed).isEmpty()
        landed_ticks = raw_ticks.filter(is_landed) if has_external_files else raw_ticks
        ticks = _fill_arrival_columns(
            landed_ticks, fallback_seq, col("_metadata.file_modification_time")
        )
        if has_external_files:
            ticks = ticks.unionByName(
                _parse_lines(
                    _read_numbered_lines(spark, path, ~is_landed),
                    read_schema,
                    keep_undeclared,
                )
            )
    return _backfill_extra_fields(ticks, extra_fields, keep_undeclared)


def read_bronze_stream(
    spark: SparkSession,
    path: str,
    extra_fields: StructType = EMPTY_SCHEMA,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the ticks of each bronze file once, limiting micro-batches to ``max_files`` or ``max_bytes``.

    A stream can number lines only by reading whole files, so each file must fit in a task's memory.
    Use the batch job to clean larger dumps.
    """
    files = create_file_stream_reader(spark, None, max_files, max_bytes).text(
        path, wholetext=True
    )
    ticks = _parse_lines(
        _explode_file_lines(files), _build_stored_schema(extra_fields, False), False
    )
    return _backfill_extra_fields(ticks, extra_fields, False)


def bronze_sink(ticks: DataFrame, path: str) -> None:
    """Append a batch of ticks, which must have the arrival columns."""
    if missing := set(ARRIVAL_SCHEMA.names).difference(ticks.columns):
        raise ValueError(f"Landed ticks need the columns {sorted(missing)}")
    spark = ticks.sparkSession
    require_no_sink_log(spark, path)
    with settings(spark, ALLOW_DUPLICATE_KEYS_CONF), folder_write(ticks):
        rebalanced = rebalance_by_symbol(ticks)
        output_path = resolve_append_path(spark, path)
        if starts_processes(spark, path):
            append_json_files(
                rebalanced, SYMBOL_PARTITION_COLUMN, output_path, WRITE_OPTIONS
            )
        else:
            writer = create_append_writer(rebalanced).options(
                **WRITE_OPTIONS, **get_no_checksum_options(spark, path)
            )
            writer.partitionBy(SYMBOL_PARTITION_COLUMN).json(output_path)


def write_bronze_batch(
    ticks: DataFrame, path: str, name: str, may_be_repeat: bool
) -> str:
    """Atomically write a batch of ticks with ``name`` as its idempotency key, and return the output directory."""
    return write_batch_idempotently(
        ticks.sparkSession,
        path,
        name,
        lambda staging_path: bronze_sink(ticks, staging_path),
        may_be_repeat,
    )


def create_bronze_stream_writer(ticks: DataFrame, path: str) -> DataStreamWriter:
    """Create a streaming writer that appends ticks exactly once using Spark's file sink."""
    if list_arrival_partitions(ticks.sparkSession, path):
        raise ValueError(
            f"{path} is filed by arrival; the log of a streaming file sink would hide those files"
        )
    writer = (
        rebalance_by_symbol(ticks).writeStream.format("json").options(**WRITE_OPTIONS)
    )
    return writer.partitionBy(SYMBOL_PARTITION_COLUMN).option("path", path)


def _build_stored_schema(extra_fields: StructType, keep_undeclared: bool) -> StructType:
    return schema(
        BRONZE_SCHEMA,
        extra_fields,
        (
            UNDECLARED_FIELDS_SCHEMA
            if keep_undeclared or extra_fields.names
            else EMPTY_SCHEMA
        ),
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, is_wanted: Column
) -> DataFrame:
    """Read numbered lines from files matching ``is_wanted``. Only files too large to read whole need a shuffle."""
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    whole_files, text_lines = (
        spark.read.options(**FILE_OPTIONS).text(path, wholetext=wholetext)
        for wholetext in (True, False)
    )
    small_file_lines = _explode_file_lines(whole_files.filter(is_wanted & ~is_large))
    large_file_lines = text_lines.filter(
        is_wanted & is_large & col("value").rlike(LINE_PATTERN)
    )
    if large_file_lines.isEmpty():
        return small_file_lines
    block_start = col("_metadata.file_block_start").alias("start")
    lines = large_file_lines.select(
        *_file_metadata_columns(),
        col("value").alias("line"),
        block_start,
        monotonically_increasing_id().alias("turn"),
    )
    numbered_lines = with_preceding_aggregates(
        lines, ["file"], ["turn"], col("start"), position=(F.sum, lit(1))
    )
    return small_file_lines.unionByName(
        numbered_lines.drop("start", "turn").fillna({"position": 0})
    )


def _explode_file_lines(files: DataFrame) -> DataFrame:
    lines = regexp_extract_all("value", lit(LINE_PATTERN), 0)
    return files.select(
        *_file_metadata_columns(), posexplode(lines).alias("position", "line")
    )


def _file_metadata_columns() -> list[Column]:
    return [
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("written"),
    ]


def _parse_lines(
    lines: DataFrame, columns: StructType, keep_undeclared: bool
) -> DataFrame:
    """Parse numbered lines into ticks. Undeclared fields are top-level unless ingestion moved them to ``undeclared``."""
    tick = from_json("line", columns, JSON_OPTIONS)
    ticks = lines.select(
        struct(*lines.columns).alias("_line"), evaluate_once(tick).alias("tick")
    )
    ticks = ticks.select("_line", "tick.*")
    if keep_undeclared:
        has_undeclared_map = (
            col("ingest_seq").isNotNull() & col("undeclared").isNotNull()
        )
        declared_names = [
            name
            for name in schema(columns, MESSAGE_ID_SCHEMA).names
            if name != "undeclared"
        ]
        extracted_fields = extract_undeclared_fields(col("_line.line"), declared_names)
        ticks = ticks.withColumn(
            "undeclared",
            when(has_undeclared_map, col("undeclared")).otherwise(extracted_fields),
        )
    fallback_seq = shiftright("_line.file", 1) + col("_line.position")
    return _fill_arrival_columns(ticks, fallback_seq, col("_line.written")).drop(
        "_line"
    )


def _fill_arrival_columns(
    ticks: DataFrame, fallback_seq: Column, fallback_ts: Column
) -> DataFrame:
    return ticks.withColumns(
        {
            name: coalesce(name, value)
            for name, value in zip(ARRIVAL_SCHEMA.names, (fallback_seq, fallback_ts))
        }
    )


def _backfill_extra_fields(
    ticks: DataFrame, extra_fields: StructType, keep_undeclared: bool
) -> DataFrame:
    """Backfill fields declared after a tick was ingested from its ``undeclared`` map."""
    if extra_fields.names:
        parsed_fields = from_json(to_json("undeclared"), extra_fields, JSON_OPTIONS)
        ticks = ticks.withColumns(
            {
                name: coalesce(named(name), parsed_fields[name])
                for name in extra_fields.names
            }
        )
    return ticks if keep_undeclared else ticks.drop("undeclared")
