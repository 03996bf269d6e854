"""Tests for bronze files that tasks write directly to local disk. All ticks and messages are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.many_symbols import SYMBOLS, no_process_per_symbol
from tests.rows import get_file_mtimes, make_df, make_message, make_payload, tick
from ticklake.operators.ingest import landed_ticks
from ticklake.schemas import BRONZE_TICK_SCHEMA, MESSAGE_SCHEMA
from ticklake.session import settings
from ticklake.sources import bronze
from ticklake.sources.disk_files import append_json_files


def read_lines_by_folder(
    table_dir: Path,
) -> dict[tuple[str, int], list[tuple[int, list[bytes]]]]:
    def read_mode_and_lines(file: Path) -> tuple[int, list[bytes]]:
        return file.stat().st_mode, sorted(file.read_bytes().splitlines(keepends=True))

    return {
        (folder.name, folder.stat().st_mode): sorted(
            map(read_mode_and_lines, folder.iterdir())
        )
        for folder in table_dir.iterdir()
    }


def test_bronze_write_does_not_spawn_a_process_per_symbol(spark, tmp_path):
    ticks_df = make_df(
        spark,
        [tick(seq, symbol) for seq, symbol in enumerate(SYMBOLS)],
        BRONZE_TICK_SCHEMA,
    )
    with no_process_per_symbol(spark):
        bronze.write_bronze_batch(ticks_df, str(tmp_path), "first", may_be_repeat=False)
    assert len(
        list(tmp_path.glob("arrival=*/delivery=first/symbol_key=*/part-*.json"))
    ) == len(SYMBOLS)


def test_partitions_contents_and_permissions_match_spark_writer(
    spark, tmp_path, monkeypatch
):
    symbols = [
        *(f"a{chr(code)}" for code in range(128)),
        "",
        None,
        "..",
        "ß😀",
        "x" * 300,
    ]
    payloads = [
        make_payload(symbol, venue={"fees": [1, None, "é\n"]}) for symbol in symbols
    ]
    ticks_df = landed_ticks(
        make_df(
            spark,
            [make_message(*entry) for entry in enumerate([*payloads, b"\xff{", None])],
            MESSAGE_SCHEMA,
        )
    )
    direct_writer_dir = tmp_path / "own 100%"
    spark_writer_dir = tmp_path / "usual"
    for _ in range(2):
        bronze.bronze_sink(ticks_df, f"file://{direct_writer_dir}")
    monkeypatch.setattr(bronze, "starts_processes", lambda *_: False)
    for _ in range(2):
        bronze.bronze_sink(ticks_df, str(spark_writer_dir))
    assert read_lines_by_folder(direct_writer_dir) == read_lines_by_folder(
        spark_writer_dir
    )


def test_max_records_per_file_applies_across_arrow_batches(spark, tmp_path):
    df = spark.range(0, 50, 1, 1).withColumn(
        "key", when(col("id") % 2 == 0, "a").otherwise("b")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        append_json_files(df, "key", str(tmp_path), {"maxRecordsPerFile": "10"})
    assert [
        len(file.read_text().splitlines()) for file in sorted(tmp_path.glob("*/*"))
    ] == [10, 10, 5] * 2
    assert sorted(spark.read.json(str(tmp_path)).collect()) == df.collect()


def test_task_failure_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(0, 40, 1, 4).withColumn(
        "key", when(col("id") < 39, "a").otherwise(raise_error("stop"))
    )
    append_json_files(
        spark.range(1).withColumn("key", lit("a")), "key", str(tmp_path), {}
    )
    mtimes_before = get_file_mtimes(tmp_path / "key=a")
    with pytest.raises(PySparkException, match="stop"):
        append_json_files(failing_df, "key", str(tmp_path), {})
    assert (
        get_file_mtimes(tmp_path / "key=a") == mtimes_before
        and spark.read.json(str(tmp_path)).count() == 1
    )
