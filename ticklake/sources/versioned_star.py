"""A second star schema, keyed by the quote API's coin id, with SCD Type 2 history of each coin's name and ticker.

Gold identifies coins by ticker alone, so it merges coins that share a ticker and splits a coin whose ticker changes.
Here the dimension has a partition of current versions, overwritten whenever one changes, and an append-only
partition of closed versions. Facts are partitioned by day, as in gold.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when

from ticklake.functions.keys import quote_day
from ticklake.operators.balancing import balanced_write_conf, lookup
from ticklake.schemas import COIN_VERSION_SCHEMA, MEASURES, VERSIONED_FACT_SCHEMA
from ticklake.sources.access import create_append_writer
from ticklake.sources.files import Location
from ticklake.sources.gold import DAY_COLUMN, read_gold_or_empty
from ticklake.sources.rewrites import rewrite_table

VERSION_TABLE = "dim_coin_version"
QUOTE_TABLE = "fact_coin_quote"
CURRENT_PARTITION = "status=current"


@dataclass(frozen=True)
class VersionedStar:
    """The dimension and fact tables under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    @property
    def version_path(self) -> str:
        return (Location(self.spark, self.root) / VERSION_TABLE).path

    @property
    def fact_path(self) -> str:
        return (Location(self.spark, self.root) / QUOTE_TABLE).path

    def versions(self, only_current: bool = False) -> DataFrame:
        versions = read_gold_or_empty(
            self.spark,
            self.version_path,
            COIN_VERSION_SCHEMA,
            [CURRENT_PARTITION] if only_current else None,
        )
        return versions.select(*COIN_VERSION_SCHEMA.names)

    def facts(self, days: Collection[str] | None = None) -> DataFrame:
        partitions = None if days is None else [f"{DAY_COLUMN}={day}" for day in days]
        return read_gold_or_empty(
            self.spark, self.fact_path, VERSIONED_FACT_SCHEMA, partitions
        ).select(*VERSIONED_FACT_SCHEMA.names)

    def joined(self) -> DataFrame:
        """Join each fact to the dimension version it references, as currently stored."""
        dim_columns = ["version", "coin_name", "symbol", "valid_from", "valid_to"]
        versions = self.versions().select("version_id", *dim_columns)
        facts = lookup(
            self.facts(), versions, "version_id", "left", spread_by=["quote_id"]
        )
        return facts.select("api_id", "timestamp", *MEASURES, *dim_columns)

    def replace_current(self, versions: DataFrame) -> None:
        """Atomically replace the current versions with ``versions``, appending expired ones to the closed partition."""
        status = when(col("valid_to").isNull(), "current").otherwise("closed")
        output_df = versions.select(
            *COIN_VERSION_SCHEMA.names, status.alias("status")
        ).hint("rebalance", "status")
        rewrite_table(
            self.spark,
            self.version_path,
            output_df.write.partitionBy("status").parquet,
            [CURRENT_PARTITION],
            extend=True,
        )

    def append_facts(self, facts: DataFrame) -> int:
        """Append facts and return the row count. Empty input writes no files."""
        observation = Observation()
        output_df = facts.select(
            *VERSIONED_FACT_SCHEMA.names, quote_day("timestamp").alias(DAY_COLUMN)
        )
        observed_df = output_df.hint("rebalance", DAY_COLUMN).observe(
            observation, count(lit(1)).alias("rows")
        )
        with balanced_write_conf(facts):
            writer = create_append_writer(
                observed_df.sortWithinPartitions(DAY_COLUMN, "api_id")
            )
            writer.partitionBy(DAY_COLUMN).parquet(self.fact_path)
        return observation.get.get("rows", 0)
