"""The warehouse: copies of both gold tables that SQL users query by name."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.sources.files import Location

DEFAULT_DATABASE = "market"
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Warehouse:
    """A database in the session catalog whose external tables are stored under ``root``."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    def qualified(self, table_name: str) -> str:
        """Validate the identifiers and return the quoted, database-qualified table name."""
        for identifier in (self.database, table_name):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(f"{identifier!r} is not a plain SQL name")
        return f"`{self.database}`.`{table_name}`"

    def table_path(self, table_name: str) -> str:
        """Return the table's data directory."""
        return (Location(self.spark, self.root) / table_name).path

    def register(
        self, table_name: str, schema: StructType, path: str | None = None
    ) -> None:
        """Create the table if it does not exist, set its location and refresh Spark's cached file listing."""
        qualified_name = self.qualified(table_name)
        path = path or self.table_path(table_name)
        Location(self.spark, path).make_folder()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_literal(self.root)}"
        )
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_literal(path)}"
            )
        else:
            self.spark.catalog.createTable(
                qualified_name, path, "parquet", schema, recursiveFileLookup="true"
            )
        self.spark.catalog.refreshTable(qualified_name)

    def table(self, table_name: str) -> DataFrame:
        return self.spark.table(self.qualified(table_name))

    def preview(
        self, table_name: str, num_rows: int = PREVIEW_ROWS, order_by: str | None = None
    ) -> DataFrame:
        """Return up to ``num_rows`` rows to spot-check a load. Rows are arbitrary unless ``order_by`` is set."""
        df = self.spark.sql(f"SELECT * FROM {self.qualified(table_name)}")
        return (df.orderBy(order_by) if order_by else df).limit(num_rows)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
