"""Helpers for data-derived column names, which may contain dots or backticks or collide with helper columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so ``F.col`` does not treat dots as struct field access."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Prefix ``candidate`` with underscores until it matches no column in ``dfs`` (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate
