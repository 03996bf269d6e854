"""Build the star schema from silver: one dimension row per symbol, one fact per symbol and source time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from ticklake.functions.clock import format_run_timestamp
from ticklake.functions.keys import fact_id
from ticklake.operators.balancing import lookup
from ticklake.operators.dedupe import arrival_order_columns, first_per, last_per
from ticklake.schemas import DIM_SCHEMA, FACT_SCHEMA, MEASURES

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Sort columns for deduplicating silver rows; defaults to ``arrival_order_columns``.
OrderColumns = Sequence[str] | None


def with_natural_key(rows: DataFrame) -> DataFrame:
    """Set ``coin_id`` to the symbol. With a natural key, facts need no dimension lookup."""
    return rows.withColumn("coin_id", col("symbol"))


def with_fact_id(silver: DataFrame) -> DataFrame:
    """Add a ``fact_id`` derived from each silver row's symbol and timestamp."""
    return silver.withColumn("fact_id", fact_id("symbol", "timestamp"))


def deduplicate_dim(silver: DataFrame, order: OrderColumns = None) -> DataFrame:
    """Return the coin attributes from the first row of each symbol."""
    order = order or arrival_order_columns(silver)
    return first_per(
        silver.select("symbol", "coin_name", "source", "currency", *order),
        ["symbol"],
        order,
    )


def deduplicate_facts(
    silver: DataFrame, keep_last: bool = False, order: OrderColumns = None
) -> DataFrame:
    """Deduplicate repeated polls of a quote, keeping the first row per ``fact_id``, or the last if ``keep_last``."""
    order = list(dict.fromkeys([*(order or ()), *arrival_order_columns(silver)]))
    quotes = with_fact_id(silver.select("symbol", "timestamp", *MEASURES, *order))
    return (last_per if keep_last else first_per)(quotes, ["fact_id"], order)


def project_dim(rows: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Project rows to the coin dimension schema, setting ``created_at`` to the run timestamp."""
    return (
        with_natural_key(rows)
        .withColumn("created_at", format_run_timestamp(run_ts))
        .select(*DIM_SCHEMA.names)
    )


def project_facts(rows: DataFrame) -> DataFrame:
    """Project rows with a ``fact_id`` to the fact schema, keeping the cleaning run's ``processed_at``."""
    return with_natural_key(rows).select(*FACT_SCHEMA.names)


def build_candidate_facts(silver: DataFrame, order: OrderColumns = None) -> DataFrame:
    """Build deduplicated facts from silver, including any that are already stored."""
    return project_facts(deduplicate_facts(silver, order=order))


def new_dim_rows(
    silver: DataFrame,
    coins: DataFrame,
    run_ts: datetime | None = None,
    order: OrderColumns = None,
) -> DataFrame:
    """Build dimension rows for the silver symbols missing from ``coins``.

    Existing symbols are filtered out before deduplication, which usually leaves nothing to sort.
    """
    unmatched = lookup(
        silver, coins.select("symbol"), "symbol", "left_anti", spread_by=["ingest_seq"]
    )
    return project_dim(deduplicate_dim(unmatched, order), run_ts)


def new_fact_rows(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the candidates whose ``fact_id`` is not in ``facts``, regardless of age."""
    return candidates.join(facts.select("fact_id"), "fact_id", "left_anti")


def merge_dim(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union dimension rows by column name, keeping the existing row when a symbol is in both inputs."""
    return existing.unionByName(
        incoming.join(existing.select("symbol"), "symbol", "left_anti")
    )


def lookup_coin_ids(silver: DataFrame, coins: DataFrame) -> DataFrame:
    """Keep the silver rows whose symbol is in the dimension, and add their ``coin_id``."""
    return with_natural_key(
        lookup(
            silver,
            coins.select("symbol"),
            "symbol",
            "left_semi",
            spread_by=["ingest_seq"],
        )
    )


def with_coin_attributes(
    facts: DataFrame, coins: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join dimension ``attributes`` onto facts, leaving nulls for unmatched coins."""
    return lookup(
        facts,
        coins.select("coin_id", *attributes),
        "coin_id",
        "left",
        spread_by=["fact_id"],
    )


def measures_equal(left: str, right: str) -> Column:
    """Check whether two named structs or table aliases have equal measures; null equals null and NaN equals NaN."""
    all_equal = lit(True)
    for measure in MEASURES:
        all_equal &= col(f"{left}.{measure}").eqNullSafe(col(f"{right}.{measure}"))
    return all_equal


def compute_fact_upserts(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the fact rows to insert or update, based on the latest silver arrival per ``fact_id``.

    An update takes the measures and ``processed_at`` from silver and keeps the other stored columns.
    """
    latest = project_facts(deduplicate_facts(silver, keep_last=True))
    joined = latest.alias("new").join(
        facts.alias("old"), col("new.fact_id") == col("old.fact_id"), "left"
    )
    is_new = col("old.fact_id").isNull()
    key_columns = [
        when(is_new, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        for name in ("coin_id", "timestamp")
    ]
    return joined.filter(is_new | ~measures_equal("new", "old")).select(
        "new.fact_id",
        *key_columns,
        *[f"new.{name}" for name in (*MEASURES, "processed_at")],
        when(is_new, INSERTED).otherwise(UPDATED).alias("action"),
    )


def compute_load_counts(
    silver: DataFrame, coins: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row of input, existing and new row counts for a gold load. Only the key columns are read."""
    rows_by_metric = {
        "silver_rows": silver,
        "existing_dim_rows": coins,
        "existing_fact_rows": facts,
        "new_dim_rows": silver.select("symbol")
        .distinct()
        .join(coins, "symbol", "left_anti"),
        "new_fact_rows": new_fact_rows(
            with_fact_id(silver).select("fact_id").distinct(), facts
        ),
    }
    counts = [
        rows.agg(count(lit(1))).scalar().alias(name)
        for name, rows in rows_by_metric.items()
    ]
    return silver.sparkSession.range(0, 1, 1, 1).select(*counts)
