"""Tests for silver files that tasks write directly to local disk. All ticks are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.many_symbols import SYMBOLS, no_process_per_symbol
from tests.rows import cleaned, make_df
from ticklake.schemas import SILVER_TICK_SCHEMA
from ticklake.session import settings
from ticklake.sources import disk_files, silver

EXTRA_COLUMNS = {
    "flag": "ingest_seq % 2 = 0",
    "small": "cast(ingest_seq AS tinyint)",
    "odd": "array(double('nan'), double('inf'), -0.0D)[cast(ingest_seq % 3 AS int)]",
    "exact": "cast(ingest_seq AS decimal(30, 4)) / 8",
    "raw": "unhex('ff00')",
    "broken": "cast(unhex('ff') AS string)",
    "day": "date'1500-02-03'",
    "early": "timestamp'1500-02-03 04:05:06.000007'",
    "a.b c": "from_json('{\"x y\": [1, null], \"z\": {}}', '`x y` array<long>, z struct<n: long>')",
    "mixed": "parse_json(array('1', '\"a\"', 'null', '{\"k\": [1.5]}')[cast(ingest_seq % 4 AS int)])",
    "list": "array(named_struct('v', if(ingest_seq % 2 = 0, parse_json('[1]'), null)), null)",
}
SPARK_FALLBACK_COLUMNS = {"map": "map('a', 1)", "required": "named_struct('a', 1)"}


def test_append_does_not_spawn_subprocess_per_symbol(spark, tmp_path):
    df = make_df(
        spark,
        [cleaned(seq, symbol) for seq, symbol in enumerate(SYMBOLS)],
        SILVER_TICK_SCHEMA,
    )
    with no_process_per_symbol(spark):
        silver.silver_sink(df, str(tmp_path))
    assert len(list(tmp_path.glob("symbol_key=*/part-*.snappy.parquet"))) == len(
        SYMBOLS
    )


@pytest.mark.parametrize(
    "further", [EXTRA_COLUMNS, SPARK_FALLBACK_COLUMNS], ids=["by arrow", "by spark"]
)
def test_rows_and_schema_match_spark_writer(spark, tmp_path, monkeypatch, further):
    df = make_df(
        spark,
        [cleaned(seq, ["", "0042", "AAA"][seq % 3]) for seq in range(30)],
        SILVER_TICK_SCHEMA,
    )
    df = df.withColumns(
        {
            name: when(col("ingest_seq") % 5 > 0, F.expr(expr))
            for name, expr in further.items()
        }
    )
    assert disk_files.supports_arrow_write(df) == (further is EXTRA_COLUMNS)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        silver.silver_sink(df, f"{tmp_path}/own")
    monkeypatch.setattr(silver, "starts_processes", lambda *_: False)
    silver.silver_sink(df, f"{tmp_path}/usual")
    actual_df, expected_df = (
        spark.read.option("mergeSchema", "true").parquet(f"{tmp_path}/{name}")
        for name in ("own", "usual")
    )
    assert actual_df.schema == expected_df.schema
    assert (
        sorted(actual_df.toJSON().collect()) == sorted(expected_df.toJSON().collect())
        and actual_df.count() == 30
    )


def test_large_file_has_multiple_row_groups_and_uses_session_codec(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(disk_files, "ROW_GROUP_BYTES", 1000)
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with settings(spark, conf_overrides):
        disk_files.append_parquet_files(
            spark.range(0, 500, 1, 1).withColumn("key", lit("a")), "key", str(tmp_path)
        )
    [parquet_file] = map(pq.ParquetFile, tmp_path.glob("key=a/*"))
    assert (
        parquet_file.num_row_groups == 3
        and parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    )
    assert sorted(parquet_file.read()["id"].to_pylist()) == list(range(500))
