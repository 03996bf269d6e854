"""Report which of a table's files have been processed by its stream.

A checkpoint records the files discovered by the source, the end offset of each batch, and which batches are
committed. Spark reads these logs as rows and joins them with the table's file listing. This is read-only, so it
can run concurrently with the stream.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    from_json,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
)

from ticklake.operators.balancing import lookup
from ticklake.session import batched_listing
from ticklake.sources.arrivals import ARRIVAL_PARTITION_PREFIX
from ticklake.sources.files import Location
from ticklake.sources.inventory import build_file_inventory

# Path pattern and JSON entry schema for the checkpoint logs of a stream with a single file source.
LOG_FILE_PATTERN = r"^(.*)/(commits|offsets|sources/0)/(\d+)(?:\.compact)?$"
LOG_ENTRY_SCHEMA = "path string, batchId long, logOffset long"


def get_file_progress(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Return one row per table file with its ``bytes``, ``modified``, arrival ``period`` (if any) and ``is_read``.

    Includes all streams checkpointed at or under ``checkpoint``. Files in an uncommitted batch are unread, as
    are all files if the checkpoint does not exist. Returns no rows for a missing table.
    """
    fs, root = Location(spark, path).resolve()
    relative_path = substr(
        "file", lit(len(fs.makeQualified(root).toUri().getRawPath()) + 1)
    )
    period = nullif(
        regexp_extract(relative_path, f"^/?({ARRIVAL_PARTITION_PREFIX}[^/]*)/", 1),
        lit(""),
    )
    files = (
        build_file_inventory(spark, path)
        .withColumn("file", _extract_uri_path("file"))
        .withColumn("period", period)
    )
    processed_files = _get_processed_files(spark, checkpoint).withColumn(
        "is_read", lit(True)
    )
    return files.join(processed_files, "file", "left").fillna({"is_read": False})


def _get_processed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    if not Location(spark, checkpoint).exists():
        return spark.createDataFrame([], "file string").limit(0)
    # Ignore missing files because a running stream purges superseded logs.
    reader = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter="[0-9]*", ignoreMissingFiles="true"
    )
    log_file = col("_metadata.file_path")
    stream, log_type, batch_id = (
        regexp_extract(log_file, LOG_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    with batched_listing(spark):
        lines = reader.text(checkpoint).filter(log_file.rlike(LOG_FILE_PATTERN))
    entry = from_json("value", LOG_ENTRY_SCHEMA)

    batches = lines.filter(log_type != "sources/0").groupBy(
        stream.alias("stream"), batch_id
    )
    batch_offsets = batches.agg(
        F.max(entry.logOffset).alias("reach"),
        bool_or(log_type == "commits").alias("is_done"),
    )
    committed_offsets = (
        batch_offsets.filter("is_done")
        .groupBy("stream")
        .agg(F.max("reach").alias("reach"))
    )
    source_files = lines.filter(log_type == "sources/0").select(
        stream.alias("stream"), entry.alias("entry")
    )
    source_files = lookup(
        source_files.select("stream", "entry.*"),
        committed_offsets,
        "stream",
        "inner",
        spread_by=["path"],
    )
    return (
        source_files.filter(col("batchId") <= col("reach"))
        .select(_extract_uri_path("path").alias("file"))
        .distinct()
    )


def _extract_uri_path(uri_column: str) -> Column:
    """Strip a URI's scheme and authority, which file listings and checkpoints format differently."""
    return regexp_replace(uri_column, "^[^/]*(//[^/]*)?", "")
