"""Readers for stored quote API responses. The poller only needs to write them to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from ticklake.schemas import RESPONSE_SCHEMA, WATCHLIST_SCHEMA
from ticklake.sources.access import create_file_stream_reader
from ticklake.sources.files import Location

RESPONSE_FORMATS = ("parquet", "text")


def read_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read responses from Parquet, or from ``text`` files that each contain one raw response body.

    For raw bodies, ``fetched_at`` is the file's modification time and ``response_id`` is a hash of its path.
    A stream processes its backlog in micro-batches of at most ``max_files`` files or ``max_bytes`` bytes.
    """
    if file_format not in RESPONSE_FORMATS:
        raise ValueError(
            f"Responses are stored as one of {RESPONSE_FORMATS}, not {file_format!r}"
        )
    reader = spark.read.option("recursiveFileLookup", "true")
    if streaming:
        reader = create_file_stream_reader(spark, None, max_files, max_bytes)
    if file_format == "parquet":
        return reader.schema(RESPONSE_SCHEMA).parquet(path)
    return reader.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(None)
        .cast(RESPONSE_SCHEMA["requested_ids"].dataType)
        .alias("requested_ids"),
        lit(None).cast(RESPONSE_SCHEMA["http_status"].dataType).alias("http_status"),
        col("value").alias("body"),
    )


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Return ``text`` if any file in ``path`` has a non-Parquet extension such as ``.json``, otherwise ``parquet``."""
    file_names = [name for name in Location(spark, path).data_names() if "." in name]
    return (
        "parquet" if all(name.endswith(".parquet") for name in file_names) else "text"
    )


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read the table of API ids whose quotes are published."""
    return spark.read.schema(WATCHLIST_SCHEMA).parquet(path)
