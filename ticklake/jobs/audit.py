"""Audited cleaning and gold load: each job's reported counts alongside the observed changes to its target."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.flow import bronze_to_gold
from ticklake.schemas import LONG, TEXT, schema
from ticklake.sources.files import Location
from ticklake.sources.gold import DIM_TABLE, FACT_TABLE, Gold
from ticklake.sources.inventory import compare_inventories, build_file_inventory
from ticklake.sources.scratch import materialize
from ticklake.sources.silver import read_silver

AUDIT_SCHEMA = schema(
    target=TEXT,
    rows_read=LONG,
    rows_skipped=LONG,
    rows_added=LONG,
    rows_after=LONG,
    files_changed=LONG,
)


@dataclass(frozen=True)
class FolderState:
    """Snapshot of the data files under a directory, plus a count of its hidden or empty files."""

    files: DataFrame
    other_files: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "FolderState":
        inventory_df = materialize(build_file_inventory(spark, path))
        return cls(
            inventory_df, Location(spark, path).file_count() - inventory_df.count()
        )

    def changes_since(self, previous: "FolderState") -> int:
        """Count the files created, modified or deleted since the ``previous`` snapshot."""
        changed_df = compare_inventories(previous.files, self.files).filter(
            "was_there != is_there"
        )
        return changed_df.select("file").distinct().count() + abs(
            self.other_files - previous.other_files
        )


def audited_bronze_to_gold(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Run ``bronze_to_gold`` and return one audit row each for silver, the dimension table and the fact table.

    The read, skipped and added counts come from the job reports; gold skips rows it already contains. The final
    row counts and changed file counts are measured on the targets themselves, so the audit can confirm that a
    batch with no valid ticks left all three unchanged.
    """
    gold = Gold(spark, gold_path)
    paths = {
        "silver": silver_path,
        DIM_TABLE: gold.dim_path,
        FACT_TABLE: gold.fact_path,
    }
    initial_states = {
        target: FolderState.of(spark, path) for target, path in paths.items()
    }
    cleaning_report, load_report = bronze_to_gold(
        spark, bronze_path, silver_path, gold_path, run_ts
    )
    results = {
        "silver": (
            cleaning_report.loaded + cleaning_report.skipped,
            cleaning_report.loaded,
            read_silver(spark, silver_path),
        ),
        DIM_TABLE: (load_report.silver_rows, load_report.new_dim_rows, gold.coins()),
        FACT_TABLE: (load_report.silver_rows, load_report.new_fact_rows, gold.facts()),
    }
    audit_rows = []
    for target, (rows_read, rows_added, target_df) in results.items():
        files_changed = FolderState.of(spark, paths[target]).changes_since(
            initial_states[target]
        )
        audit_rows.append(
            (
                target,
                rows_read,
                rows_read - rows_added,
                rows_added,
                target_df.count(),
                files_changed,
            )
        )
    return spark.createDataFrame(audit_rows, AUDIT_SCHEMA)
