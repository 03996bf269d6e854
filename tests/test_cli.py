import json

import pytest

from tests.comparing import assert_rows_equal
from tests.rows import make_df, make_message, make_payload, make_quote
from ticklake.cli import main
from ticklake.plans.replay import generate_scratch_database_name
from ticklake.schemas import MESSAGE_SCHEMA
from ticklake.sources.gold import Gold


def test_commands_process_raw_responses_end_to_end(spark, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path)]
    (tmp_path / "responses").mkdir()
    body = [
        make_quote("a", "x-1", 2),
        make_quote("a", "x-1", 3),
        make_quote("b", "y", 0),
    ]
    (tmp_path / "responses" / "poll.json").write_text(json.dumps(body))

    main(["publish", *lake_args, "--format", "text", "--ids", "a", "b", "--once"])
    main(["land", *lake_args, "--once"])
    main(["bronze-to-gold", *lake_args, "--run-time", "2026-05-05T00:00:00"])
    assert_rows_equal(
        Gold(spark, f"{tmp_path}/gold")
        .facts()
        .select("coin_id", "price", "processed_at"),
        [("X1", 2.0, "2026-05-05T00:00:00.000000Z")],
    )

    main(
        [
            "query",
            "--name",
            "snapshot_scan",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/coins",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/coins").select("position", "api_id"),
        enumerate("aab"),
    )

    for command in ("quarantine", "merge-corrections", "update-names"):
        main([command, *lake_args])
    main(["load-warehouse", *lake_args, "--database", generate_scratch_database_name()])
    assert "|  3.0|" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == spark.read.parquet(f"{tmp_path}/names").count()
        == 1
    )

    main(["watch", *lake_args, "--report", "latest-quotes", "--once"])
    main(
        [
            "show-live",
            *lake_args,
            "--report",
            "latest-quotes",
            "--output",
            f"{tmp_path}/latest",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/latest").select("symbol", "price"),
        [("X1", 2.0)],
    )


def test_lineage_recover_archive_and_backfill_commands(spark, tmp_path, capsys):
    lake_args = ["--lake", f"{tmp_path}/lake"]
    messages_df = make_df(
        spark,
        [make_message(0, make_payload()), make_message(1, make_payload("B", "2.5"))],
        MESSAGE_SCHEMA,
    )
    messages_df.write.parquet(f"{tmp_path}/lake/topic")
    main(["load-traced", *lake_args])
    main(["show-lineage", *lake_args])
    assert "|skipped|" in capsys.readouterr().out
    main(["recover", *lake_args])
    main(
        [
            "archive",
            *lake_args,
            "--run-time",
            "2026-04-28T00:00:00",
            "--keep-hours",
            "1",
        ]
    )
    assert not list(tmp_path.glob("lake/silver/symbol_key=*"))
    main(
        [
            "backfill",
            *lake_args,
            "--first-day",
            "2026-04-27",
            "--last-day",
            "2026-04-27",
        ]
    )
    main(
        [
            "load-warehouse",
            *lake_args,
            "--log-changes",
            "--database",
            generate_scratch_database_name(),
        ]
    )
    main(["show-changes", *lake_args, "--output", f"{tmp_path}/changes"])
    changes_df = spark.read.parquet(f"{tmp_path}/changes").select(
        "change", "coin_id", "price"
    )
    assert_rows_equal(changes_df, [("insert", "AAA", 1.0), ("insert", "B", 2.5)])


def test_clean_command_accepts_currency_and_extra_fields(spark, tmp_path):
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze" / "tick.json").write_text(
        json.dumps(make_payload(venue="desk"))
    )
    main(
        [
            "clean",
            "--lake",
            str(tmp_path),
            "--currency",
            "EUR",
            "--extra-fields",
            "venue string",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/silver").select("currency", "venue"),
        [("EUR", "desk")],
    )


def test_query_command_accepts_parameters_and_writes_output(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "query",
            "--name",
            "benchmark_beta",
            "--data",
            awkward_dir,
            "--set",
            "benchmark=W1",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").filter("coin_id = 'TWIN'").select("beta"),
        [(1.0,)],
    )


def test_queries_command_lists_descriptions(capsys):
    main(["queries"])
    assert "Hourly open, high, low and close" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["clean", "--bronze", "somewhere"], "--silver or --lake"),
        (["query", "--name", "nothing", "--data", "somewhere"], "no query"),
        (
            ["query", "--name", "feed_gaps", "--data", "somewhere", "--set", "a=1"],
            "no parameter",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(arguments)
