"""Read the feed's seven tables by name, from an export or a live lake.

An export is a directory with one ``<table>.parquet`` file or directory per table.
Any other directory is treated as a lake with the standard layout.
"""

from pyspark.sql import DataFrame, SparkSession

from ticklake.schemas import (
    BRONZE_TICK_SCHEMA,
    DIM_SCHEMA,
    FACT_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    SILVER_TICK_SCHEMA,
    WATCHLIST_SCHEMA,
)
from ticklake.sources.bronze import read_bronze
from ticklake.sources.files import Location
from ticklake.sources.gold import DIM_TABLE, FACT_TABLE, Gold
from ticklake.sources.lake import Lake
from ticklake.sources.responses import (
    read_responses,
    detect_file_format,
    read_watchlist,
)
from ticklake.sources.silver import read_silver
from ticklake.sources.topic import FolderTopic

RESPONSES = "api_responses"
WATCHED = "watchlist"
MESSAGES = "topic_messages"
BRONZE_TICKS = "bronze_ticks"
SILVER_TICKS = "silver_ticks"
COINS = DIM_TABLE
FACTS = FACT_TABLE

EXPORT_SCHEMAS = {
    RESPONSES: RESPONSE_SCHEMA,
    WATCHED: WATCHLIST_SCHEMA,
    MESSAGES: MESSAGE_SCHEMA,
    BRONZE_TICKS: BRONZE_TICK_SCHEMA,
    SILVER_TICKS: SILVER_TICK_SCHEMA,
    COINS: DIM_SCHEMA,
    FACTS: FACT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the export or lake at ``data_dir``. Ticks from a lake also include ``msg_partition``."""
    export_location = Location(spark, str(data_dir)) / f"{table_name}.parquet"
    if export_location.exists():
        return spark.read.schema(EXPORT_SCHEMAS[table_name]).parquet(
            export_location.path
        )
    lake = Lake(str(data_dir))
    if not any(
        Location(spark, path).exists()
        for path in (lake.responses, lake.bronze, lake.silver, lake.gold)
    ):
        raise FileNotFoundError(
            f"{data_dir} is no lake and has no {table_name}.parquet"
        )
    readers = {
        RESPONSES: lambda: read_responses(
            spark, lake.responses, detect_file_format(spark, lake.responses)
        ),
        WATCHED: lambda: read_watchlist(spark, lake.watchlist),
        MESSAGES: lambda: FolderTopic(lake.topic)
        .log(spark)
        .select(*MESSAGE_SCHEMA.names),
        BRONZE_TICKS: lambda: read_bronze(spark, lake.bronze).select(
            *BRONZE_TICK_SCHEMA.names, "msg_partition"
        ),
        SILVER_TICKS: lambda: read_silver(spark, lake.silver),
        COINS: lambda: Gold(spark, lake.gold).coins(),
        FACTS: lambda: Gold(spark, lake.gold).facts(),
    }
    return readers[table_name]()
