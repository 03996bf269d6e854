"""Tests for streaming from a table partitioned by symbol. All ticks are synthetic."""

from tests.rows import make_df, tick
from ticklake.jobs import flow
from ticklake.schemas import BRONZE_TICK_SCHEMA
from ticklake.session import settings
from ticklake.sources.bronze import bronze_sink
from ticklake.streaming import layers


def test_micro_batch_packs_small_files_into_few_partitions(
    spark, tmp_path, monkeypatch
):
    bronze_path = str(tmp_path / "bronze")
    partition_counts = []
    original_append = layers.append_cleaned
    bronze_sink(
        make_df(spark, [tick(n, f"S{n}") for n in range(100)], BRONZE_TICK_SCHEMA),
        bronze_path,
    )

    def spy_append(ticks, *args, **kwargs):
        partition_counts.append(ticks.rdd.getNumPartitions())
        return original_append(ticks, *args, **kwargs)

    monkeypatch.setattr(layers, "append_cleaned", spy_append)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.minPartitionNum": 4,
        },
    ):
        flow.run_cleaning_stream(
            spark,
            bronze_path,
            str(tmp_path / "silver"),
            str(tmp_path / "checkpoint"),
            None,
        )
    assert len(partition_counts) == 1 and partition_counts[0] <= 5
