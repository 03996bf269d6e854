"""Gold layer: the coin dimension and the fact table, stored as plain Parquet.

Facts are partitioned by the date prefix of their timestamp string. The fact id hashes that string, so
a new fact can only share an id with existing facts in the same day partition, and a load reads only
the affected partitions, however long the history. Facts without a date go to the ``undated`` partition,
which every load reads. So do imported facts whose id does not match the hash of their content.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from ticklake.functions.keys import UNDATED, fact_id, quote_day
from ticklake.operators.balancing import balanced_write_conf
from ticklake.schemas import DIM_SCHEMA, FACT_SCHEMA, TEXT, schema
from ticklake.sources.access import create_append_writer, stored_parquet
from ticklake.sources.files import Location
from ticklake.sources.rewrites import (
    finish_rewrite,
    require_no_pending_rewrite,
    rewrite_table,
)
from ticklake.sources.scratch import cached

DIM_TABLE = "dim_coin"
FACT_TABLE = "fact_market_metrics"
DAY_COLUMN = "quote_day"


def read_gold_or_empty(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read a gold table. Only a missing or empty directory counts as empty; unreadable files raise an error.

    Treating a read error as an empty table would make the next load insert duplicates of everything.
    """
    require_no_pending_rewrite(spark, path)
    return stored_parquet(spark, path, table_schema, partitions)


def fact_partition_column() -> Column:
    """Return the expression that assigns a fact to its day partition."""
    has_valid_id = col("fact_id") == fact_id("coin_id", "timestamp")
    return when(has_valid_id, quote_day("timestamp")).otherwise(UNDATED)


@dataclass(frozen=True)
class Gold:
    """The two gold tables under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    @property
    def dim_path(self) -> str:
        return (Location(self.spark, self.root) / DIM_TABLE).path

    @property
    def fact_path(self) -> str:
        return (Location(self.spark, self.root) / FACT_TABLE).path

    def coins(self) -> DataFrame:
        return read_gold_or_empty(self.spark, self.dim_path, DIM_SCHEMA)

    def facts(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all facts, or only the partitions for ``days``."""
        table_schema = schema(FACT_SCHEMA, **{DAY_COLUMN: TEXT})
        return read_gold_or_empty(
            self.spark, self.fact_path, table_schema, _get_day_partitions(days)
        ).drop(DAY_COLUMN)

    def fact_files(self) -> set[str]:
        """Return the fact table's file names. No two writes use the same name."""
        return {file_path.rpartition("/")[2] for file_path in self.facts().inputFiles()}

    def facts_since(self, known_files: Collection[str]) -> DataFrame:
        """Read the facts written since ``fact_files`` returned ``known_files``, without opening older files."""
        new_files = sorted(self.fact_files().difference(known_files))
        return (
            self.facts().filter(col("_metadata.file_name").isin(new_files))
            if new_files
            else self.facts(days=())
        )

    def is_filed_by_day(self) -> bool:
        """Return whether all facts are in day partitions. A table written by another tool may use another layout."""
        return all(
            name.startswith(f"{DAY_COLUMN}=")
            for name in Location(self.spark, self.fact_path).data_names()
        )

    def open_for_writing(self) -> None:
        """Complete any interrupted rewrite and check that the fact table is partitioned by day."""
        finish_rewrite(self.spark, self.fact_path)
        if not self.is_filed_by_day():
            raise ValueError(
                f"{self.fact_path} has files outside day folders; run partition-facts on it once"
            )

    def append_coins(self, coins: DataFrame) -> int:
        """Append dimension rows and return the row count. Empty input writes nothing."""
        with cached(coins.select(*DIM_SCHEMA.names)) as dim_df:
            row_count = dim_df.count()
            if row_count:
                create_append_writer(dim_df.hint("rebalance")).parquet(self.dim_path)
        return row_count

    def append_facts(self, facts: DataFrame) -> int:
        """Append facts and return the row count. Empty input writes no data files."""
        return write_facts(facts, self.fact_path)

    def replace_facts(
        self, facts: DataFrame, days: Collection[str] | None = None
    ) -> None:
        """Overwrite the partitions for ``days``, or the whole table, with ``facts``."""
        rewrite_table(
            self.spark,
            self.fact_path,
            lambda path: write_facts(facts, path),
            _get_day_partitions(days),
        )


def write_facts(facts: DataFrame, path: str) -> int:
    """Append facts to their day partitions, sorted by coin so that single-coin queries can skip row groups.

    The row count is observed during the write, so the input is computed once and never cached.
    """
    observation = Observation()
    partitioned_df = (
        facts.select(*FACT_SCHEMA.names)
        .withColumn(DAY_COLUMN, fact_partition_column())
        .hint("rebalance", DAY_COLUMN)
    )
    sorted_df = partitioned_df.observe(
        observation, count(lit(1)).alias("rows")
    ).sortWithinPartitions(DAY_COLUMN, "coin_id")
    with balanced_write_conf(facts):
        create_append_writer(sorted_df).partitionBy(DAY_COLUMN).parquet(path)
    return observation.get.get("rows", 0)


def _get_day_partitions(days: Collection[str] | None) -> set[str] | None:
    return None if days is None else {f"{DAY_COLUMN}={day}" for day in days}
