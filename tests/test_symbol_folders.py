"""Tests for the overhead of partitioning by symbol: files per write and tasks per scan. All ticks are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import broadcast, col, concat, lit, when

from tests.rows import cleaned, make_df, tick
from ticklake.jobs import cleaning
from ticklake.operators import balancing
from ticklake.schemas import BRONZE_TICK_SCHEMA, SILVER_TICK_SCHEMA
from ticklake.session import settings
from ticklake.sources.bronze import read_bronze, bronze_sink
from ticklake.sources.silver import silver_sink

LAYERS = [
    (bronze_sink, tick, BRONZE_TICK_SCHEMA),
    (silver_sink, cleaned, SILVER_TICK_SCHEMA),
]


@pytest.mark.parametrize(("sink", "row", "columns"), LAYERS, ids=["bronze", "silver"])
def test_large_write_creates_one_file_per_small_partition_and_splits_skewed_partition(
    spark, tmp_path, monkeypatch, sink, row, columns
):
    monkeypatch.setattr(balancing, "SPLIT_BYTES", 0)
    symbol = when(col("id") % 3 == 0, "BUSY").otherwise(
        concat(lit("S"), col("id") % 100)
    )
    keys_df = spark.range(0, 60_000, 1, 8).select(
        col("id").alias("ingest_seq"), symbol.alias("symbol")
    )
    ticks_df = keys_df.crossJoin(
        broadcast(make_df(spark, [row(0)], columns).drop("ingest_seq", "symbol"))
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        sink(ticks_df, str(tmp_path))
    file_counts = Counter(path.parent.name for path in tmp_path.rglob("part-*"))
    assert file_counts.pop("symbol_key=busy") > 1
    assert len(file_counts) == 100 and set(file_counts.values()) == {1}
    assert not list(tmp_path.rglob("*.crc"))


def test_cleaning_packs_small_files_into_few_partitions(spark, tmp_path, monkeypatch):
    bronze_path = str(tmp_path / "bronze")
    partition_counts = []
    original_append = cleaning.append_cleaned
    bronze_sink(
        make_df(spark, [tick(n, f"S{n}") for n in range(200)], BRONZE_TICK_SCHEMA),
        bronze_path,
    )

    def spy_append(ticks, *args, **kwargs):
        partition_counts.append(ticks.rdd.getNumPartitions())
        return original_append(ticks, *args, **kwargs)

    monkeypatch.setattr(cleaning, "append_cleaned", spy_append)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.minPartitionNum": 4,
        },
    ):
        assert (
            cleaning.bronze_to_silver(
                spark, bronze_path, str(tmp_path / "silver")
            ).loaded
            == 200
        )
    assert partition_counts[0] <= 5


def test_scan_of_only_landed_files_skips_path_regex(spark, tmp_path):
    bronze_sink(
        make_df(spark, [tick(1), tick(2, "BBB")], BRONZE_TICK_SCHEMA), str(tmp_path)
    )
    ticks_df = read_bronze(spark, str(tmp_path))
    assert (
        ticks_df.count() == 2
        and "RLIKE" not in ticks_df._jdf.queryExecution().optimizedPlan().toString()
    )
