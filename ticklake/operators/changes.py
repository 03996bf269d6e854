"""Change data capture (CDC): diff two snapshots of a keyed table and apply change logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from ticklake.operators.dedupe import last_per

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row per changed ``key`` with its ``change`` type: old values for deletes, new values otherwise.

    Comparison is null-safe, and NaN equals NaN. Keys must be unique on each side, which rules out hot keys.
    """
    old_df = before.select(struct(*after.columns).alias("old"))
    new_df = after.select(struct(*after.columns).alias("new"))
    joined_df = old_df.join(new_df, col("old")[key].eqNullSafe(col("new")[key]), "full")
    change_type = (
        when(col("old").isNull(), INSERT)
        .when(col("new").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    diff_df = joined_df.filter(~col("old").eqNullSafe(col("new")))
    changes = diff_df.select(
        change_type.alias("change"), coalesce("new", "old").alias("row")
    )
    return changes.select(
        f"row.{key}",
        "change",
        *[f"row.{name}" for name in after.columns if name != key],
    )


def apply_changes(
    df: DataFrame, changes: DataFrame, key: str, order_col: str = "load_number"
) -> DataFrame:
    """Apply a ``diff_rows`` change log to ``df``, using the latest change per key by ``order_col``."""
    upserts = last_per(changes, [key], [order_col]).filter(col("change") != DELETE)
    return (
        df.join(changes, key, "left_anti")
        .select(*df.columns)
        .unionByName(upserts.select(*df.columns))
    )
