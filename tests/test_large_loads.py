"""Test that load cost scales with the backlog and is spread across cores. All ticks and files are synthetic."""

import os
import re
import threading
from pathlib import Path

import pyarrow.parquet as pq
from tests.many_symbols import SYMBOLS
from tests.rows import (
    NOON,
    make_arrow_table,
    cleaned,
    make_coin,
    make_fact,
    make_df,
    make_fact_id,
    tick,
)
from ticklake.jobs import gold_load
from ticklake.plans import loads
from ticklake.schemas import FACT_SCHEMA, SILVER_TICK_SCHEMA
from ticklake.sources.gold import Gold
from ticklake.sources.scratch import temporary_folder
from ticklake.sources.silver import silver_sink


def test_facts_since_returns_no_rows_for_empty_or_unchanged_gold(spark, tmp_path):
    gold = Gold(spark, str(tmp_path))
    assert gold.facts_since(gold.fact_files()).count() == 0
    gold.append_facts(make_df(spark, [make_fact("OLD", NOON)], FACT_SCHEMA))
    assert [
        gold.facts_since(known_files).count()
        for known_files in (set(), gold.fact_files())
    ] == [1, 0]


def test_hot_symbol_is_split_across_silver_staging_files(spark, tmp_path, monkeypatch):
    silver_sink(
        make_df(spark, [cleaned(seq) for seq in range(30)], SILVER_TICK_SCHEMA),
        f"{tmp_path}/silver",
    )

    def count_rows_per_file(silver_df, *_, **kwargs):
        return [
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in silver_df.inputFiles()
        ]

    monkeypatch.setattr(gold_load, "CACHED_BYTES", 0)
    monkeypatch.setattr(gold_load, "COPY_FILE_ROWS", 10, raising=False)
    monkeypatch.setattr(gold_load, "load_gold", count_rows_per_file)
    assert gold_load.silver_to_gold(
        spark, f"{tmp_path}/silver", f"{tmp_path}/gold"
    ) == [10, 10, 10]


def test_only_hot_symbol_files_use_dictionary_encoding(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ticklake.sources.silver.starts_processes", lambda *_: True)
    rows = [cleaned(seq, "BUSY" if seq else "QUIET") for seq in range(1_000)]
    silver_sink(make_df(spark, rows, SILVER_TICK_SCHEMA), str(tmp_path))
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in sorted(tmp_path.glob("*/*.parquet"))
    ]
    assert [
        (group.num_rows, group.column(3).has_dictionary_page) for group in row_groups
    ] == [(999, True), (1, False)]


def test_temporary_folder_is_deleted_in_parallel_without_following_symlinks(
    spark, tmp_path, monkeypatch
):
    threads, original_rmdir = set(), os.rmdir

    def spy_rmdir(path, **kwargs):
        threads.add(threading.current_thread())
        original_rmdir(path, **kwargs)

    (tmp_path / "kept").touch()
    monkeypatch.setattr(os, "rmdir", spy_rmdir)
    with temporary_folder(spark, "test") as temp_uri:
        temp_dir = Path(re.sub("^file:", "", temp_uri))
        for symbol in SYMBOLS:
            (temp_dir / symbol).mkdir()
            (temp_dir / symbol / "file").touch()
        (temp_dir / "link").symlink_to(tmp_path)
    assert not temp_dir.exists() and (tmp_path / "kept").exists()
    assert threads - {threading.current_thread()}
