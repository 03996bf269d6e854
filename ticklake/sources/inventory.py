"""File listings as DataFrames, so that Spark can compare them without collecting them to the driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, unix_micros

from ticklake.schemas import LONG, TEXT, schema
from ticklake.session import batched_listing
from ticklake.sources.access import STRICT_READ_OPTIONS
from ticklake.sources.files import Location

# ``modified`` is in microseconds since the Unix epoch.
INVENTORY_SCHEMA = schema(file=TEXT, bytes=LONG, modified=LONG)


def read_binary_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a directory recursively in ``binaryFile`` format. Files are opened only if their ``content`` is used."""
    with batched_listing(spark):
        return (
            spark.read.format("binaryFile")
            .options(recursiveFileLookup="true", **STRICT_READ_OPTIONS, **options)
            .load(path)
        )


def build_file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot of the files that Spark would read under ``path``; empty if the path does not exist."""
    if not Location(spark, path).data_names():
        return spark.createDataFrame([], INVENTORY_SCHEMA).limit(0)
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_size",
        unix_micros("_metadata.file_modification_time"),
    )
    return (
        read_binary_files(spark, path)
        .select(*metadata_columns)
        .toDF(*INVENTORY_SCHEMA.names)
    )


def compare_inventories(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Flag each file in either inventory with ``was_there`` and ``is_there``. A modified file has a row per version."""
    combined_df = before_df.withColumn("is_later", lit(False)).unionByName(
        after_df.withColumn("is_later", lit(True))
    )
    return combined_df.groupBy(*INVENTORY_SCHEMA.names).agg(
        bool_or(~col("is_later")).alias("was_there"),
        bool_or("is_later").alias("is_there"),
    )
