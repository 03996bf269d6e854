"""Command-line interface: ``python -m ticklake <command>``.

Each path can be set explicitly or derived from ``--lake``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.jobs import (
    audit,
    cleaning,
    flow,
    gold_load,
    lineage,
    maintenance,
    recovery,
    retention,
    takeover,
)
from ticklake.jobs.warehouse_load import TABLE_SCHEMAS, read_change_log, sync_warehouse
from ticklake.jobs.watching import watch_bronze
from ticklake.operators.cleaning import CURRENCY, SOURCE
from ticklake.plans.catalog import get_named_queries
from ticklake.quality.silver import build_name_history
from ticklake.schemas import EMPTY_SCHEMA
from ticklake.session import build_session, many_small_files
from ticklake.sources.bronze import read_bronze
from ticklake.sources.gold import DIM_TABLE, FACT_TABLE, Gold
from ticklake.sources.lake import Lake
from ticklake.sources.responses import RESPONSE_FORMATS, read_responses, read_watchlist
from ticklake.sources.silver import read_silver, read_symbol_partition
from ticklake.sources.topic import (
    BATCH_BYTES,
    BATCH_MESSAGES,
    TOPIC_NAME,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from ticklake.sources.versioned_star import VersionedStar
from ticklake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from ticklake.streaming import following, ingest, layers, monitors, prices
from ticklake.streaming.runner import POLL_INTERVAL, ensure_source_dir

Args = argparse.Namespace

# Path options. Each defaults to the directory of the same name under ``--lake``.
LOCATIONS = (
    *(
        "responses",
        "watchlist",
        "topic",
        "bronze",
        "silver",
        "gold",
        "warehouse",
        "quarantine",
        "live",
        "names",
    ),
    *("lineage", "archive", "outcomes", "dead-letters", "versioned"),
)

BRONZE_REPORTS = {
    "latest-quotes": prices.latest_quote_stream,
    "price-jumps": prices.price_jump_stream,
    "quality-alerts": monitors.quality_alert_stream,
    "feed-sessions": monitors.feed_session_stream,
    "new-listings": monitors.new_listing_stream,
}
LIVE_TABLES = {
    "candles": prices.candle_table,
    "latest-quotes": prices.latest_quote_table,
    "price-jumps": prices.jump_table,
    "quality-alerts": monitors.quality_table,
    "feed-sessions": monitors.session_table,
    "new-listings": monitors.listing_table,
}
# The layer that each stream reads.
STREAM_SOURCE_LAYERS = {
    "clean": "bronze",
    "load": "silver",
    **dict.fromkeys(BRONZE_REPORTS, "bronze"),
}

OPTIONS = {
    **{
        name: {"help": f"location of {name} (default: <lake>/{name})"}
        for name in LOCATIONS
    },
    "checkpoint": {
        "help": "the stream's checkpoint (default: below <lake>/checkpoints)"
    },
    "every": {
        "default": POLL_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "once": {"action": "store_true", "help": "handle what has arrived, then stop"},
    "max-files": {"type": int, "help": "take at most this many files per batch"},
    "max-bytes": {
        "type": int,
        "help": "take at most this many bytes of files per batch",
    },
    "max-messages": {
        "type": int,
        "default": BATCH_MESSAGES,
        "help": "Kafka messages per batch (default: %(default)s)",
    },
    "drop-resent": {
        "action": "store_true",
        "help": "land a tick that was sent twice only once; files by arrival",
    },
    "by-arrival": {
        "action": "store_true",
        "help": "use folders per arrival hour, and never list old ones again",
    },
    "recheck": {
        "action": "store_true",
        "help": "look for unread files in completed arrival hours too",
    },
    "stage": {
        "choices": STREAM_SOURCE_LAYERS,
        "required": True,
        "help": "cleaning, loading, or a live report on bronze",
    },
    "receipt": {
        "action": "store_true",
        "help": "show the rows and changed files of each target afterwards",
    },
    "log-changes": {
        "action": "store_true",
        "help": "from now on, log every changed row in <table>_changes",
    },
    "table": {
        "choices": TABLE_SCHEMAS,
        "default": FACT_TABLE,
        "help": "(default: %(default)s)",
    },
    "after-load": {
        "type": int,
        "default": 0,
        "help": "leave out the loads up to this number",
    },
    "keep-hours": {
        "type": float,
        "default": 168,
        "help": "how long ticks stay in silver (default: %(default)s)",
    },
    "old-lake": {
        "required": True,
        "help": "folder with the silver and gold of the other pipeline",
    },
    "new-lake": {"required": True, "help": "folder of the lake to be made"},
    "ids": {"nargs": "+", "help": "API ids to publish, instead of a watchlist table"},
    "format": {
        "choices": RESPONSE_FORMATS,
        "default": RESPONSE_FORMATS[0],
        "help": "how responses are stored (default: %(default)s)",
    },
    "kafka": {
        "metavar": "SERVERS",
        "help": "use a Kafka topic instead of the topic folder",
    },
    "kafka-topic": {"default": TOPIC_NAME, "help": "its name (default: %(default)s)"},
    "kafka-start": {
        "default": KafkaTopic.start,
        "help": "where a first run starts to read (default: %(default)s)",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time that rows are stamped with (default: now)",
    },
    "extra-fields": {
        "metavar": "DDL",
        "help": "more tick fields to keep, such as 'venue string, is_stale boolean'",
    },
    "infer-fields": {
        "action": "store_true",
        "help": "also keep the fields that were not declared",
    },
    "currency": {
        "default": CURRENCY,
        "help": "currency label of the cleaned rows (default: %(default)s)",
    },
    "source": {
        "default": SOURCE,
        "help": "source label of the cleaned rows (default: %(default)s)",
    },
    "database": {
        "default": DEFAULT_DATABASE,
        "help": "database of the SQL tables (default: %(default)s)",
    },
    "first-day": {"type": date.fromisoformat, "required": True},
    "last-day": {"type": date.fromisoformat, "required": True},
    "symbol": {"required": True},
    "report": {"choices": LIVE_TABLES, "required": True},
    "name": {"required": True, "help": "a name that the queries command lists"},
    "data": {
        "required": True,
        "help": "a lake, or a folder with one <table>.parquet per table",
    },
    "set": {
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
        "help": "a parameter of the query",
    },
    "output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
CLEANING_OPTIONS = ("extra-fields", "currency", "source")
BATCH_OPTIONS = ("max-files", "max-bytes")
STREAM_OPTIONS = ("checkpoint", "every", "once", *BATCH_OPTIONS)
ARRIVAL_OPTIONS = ("by-arrival", "recheck")
TOPIC_OPTIONS = ("topic", "kafka", "kafka-topic", "max-messages")


def publish(spark: SparkSession, args: Args) -> None:
    """Publish a tick for each watchlist coin in each stored API response."""
    responses = _read_response_stream(spark, args, args.max_bytes or BATCH_BYTES)
    query = ingest.start_snapshot_stream(
        responses,
        _load_watchlist(spark, args),
        _open_topic(spark, args),
        *_get_checkpoint_and_trigger(args, "publish"),
    )
    query.awaitTermination()


def land(spark: SparkSession, args: Args) -> None:
    """Ingest all topic messages into bronze."""
    topic = _open_topic(spark, args)
    bronze_path = _resolve_path(args, "bronze")
    start_stream = (
        ingest.bronze_stream_once if args.drop_resent else ingest.bronze_stream
    )
    start_stream(
        spark,
        topic,
        bronze_path,
        *_get_checkpoint_and_trigger(args, "land"),
        _parse_extra_fields(args),
    ).awaitTermination()


def clean(spark: SparkSession, args: Args) -> None:
    """Clean all bronze data and append it to silver."""
    bronze_path = _resolve_path(args, "bronze")
    silver_path = _resolve_path(args, "silver")
    cleaning.bronze_to_silver(
        spark,
        bronze_path,
        silver_path,
        args.run_time,
        infer_fields=args.infer_fields,
        **_get_cleaning_options(args),
    )


def clean_on_arrival(spark: SparkSession, args: Args) -> None:
    """Incrementally clean new bronze files into silver, processing each file once."""
    bronze_path = _resolve_path(args, "bronze")
    silver_path = _resolve_path(args, "silver")
    flow.run_cleaning_stream(
        spark,
        bronze_path,
        silver_path,
        *_get_checkpoint_and_trigger(args, "clean"),
        **_get_source_options(args),
        **_get_cleaning_options(args),
    )


def load_gold(spark: SparkSession, args: Args) -> None:
    """Scan all silver data and load new coins and facts into gold."""
    gold_load.silver_to_gold(
        spark, _resolve_path(args, "silver"), _resolve_path(args, "gold"), args.run_time
    )


def load_coins(spark: SparkSession, args: Args) -> None:
    """Load new coins from silver into the gold dimension, without loading facts."""
    gold_load.load_dim_coin(
        _read_silver(spark, args), _open_gold(spark, args), args.run_time
    )


def load_on_arrival(spark: SparkSession, args: Args) -> None:
    """Incrementally load new silver files into gold."""
    flow.load_arrivals(
        spark,
        _resolve_path(args, "silver"),
        _resolve_path(args, "gold"),
        *_get_checkpoint_and_trigger(args, "load"),
        **_get_source_options(args),
    )


def show_backlog(spark: SparkSession, args: Args) -> None:
    """Show a stream's unread files per arrival hour, and which files it would miss."""
    backlog_df = following.backlog(
        spark,
        _resolve_path(args, STREAM_SOURCE_LAYERS[args.stage]),
        _resolve_checkpoint(args, args.stage),
    )
    _write_or_show(backlog_df.orderBy("unread_files", "period", ascending=False), args)


def bronze_to_gold(spark: SparkSession, args: Args) -> None:
    """Clean a bronze backlog, then load gold."""
    paths = (
        _resolve_path(args, "bronze"),
        _resolve_path(args, "silver"),
        _resolve_path(args, "gold"),
    )
    if args.receipt:
        audit.audited_bronze_to_gold(spark, *paths, args.run_time).show()
    else:
        flow.bronze_to_gold(spark, *paths, args.run_time)


def load_traced(spark: SparkSession, args: Args) -> None:
    """Load new messages from the topic directory into gold and record their lineage."""
    targets = (
        _resolve_path(args, "bronze"),
        _resolve_path(args, "silver"),
        _open_gold(spark, args),
        _resolve_path(args, "lineage"),
    )
    lineage.load_with_lineage(
        FolderTopic(_resolve_path(args, "topic")).log(spark), *targets, args.run_time
    )


def show_lineage(spark: SparkSession, args: Args) -> None:
    """Show the lineage of each message."""
    _write_or_show(
        lineage.lineage_table(spark, _resolve_path(args, "lineage")).read(), args
    )


def recover(spark: SparkSession, args: Args) -> None:
    """Repair skipped messages from the topic directory and load the quotes missing from gold."""
    targets = (
        _resolve_path(args, "silver"),
        _open_gold(spark, args),
        _resolve_path(args, "outcomes"),
        _resolve_path(args, "dead-letters"),
    )
    recovery.recover_skipped(
        FolderTopic(_resolve_path(args, "topic")).log(spark), *targets, args.run_time
    )


def load_versioned(spark: SparkSession, args: Args) -> None:
    """Stream responses into the star schema keyed by API coin ID, with name and ticker history."""
    responses = _read_response_stream(spark, args, args.max_bytes)
    layers.start_versioned_star_stream(
        responses,
        _resolve_path(args, "versioned"),
        *_get_checkpoint_and_trigger(args, "versioned"),
    ).awaitTermination()


def show_versioned(spark: SparkSession, args: Args) -> None:
    """Show the facts of the versioned star schema, joined to their coin versions."""
    _write_or_show(
        VersionedStar(spark, _resolve_path(args, "versioned")).joined(), args
    )


def take_over(spark: SparkSession, args: Args) -> None:
    """Migrate another pipeline's silver and gold layers by copying them into a new lake."""
    takeover.migrate_lake(
        spark, Lake(args.old_lake), Lake(args.new_lake), _parse_extra_fields(args)
    )


def load_warehouse(spark: SparkSession, args: Args) -> None:
    """Sync the warehouse tables with gold and show five rows of each."""
    warehouse = Warehouse(spark, _resolve_path(args, "warehouse"), args.database)
    sync_warehouse(_open_gold(spark, args), warehouse, args.log_changes)
    _preview_tables(warehouse)


def show_changes(spark: SparkSession, args: Args) -> None:
    """Show the change log (inserts, updates and deletes) of a warehouse table."""
    _write_or_show(
        read_change_log(
            Warehouse(spark, _resolve_path(args, "warehouse")),
            args.table,
            args.after_load,
        ),
        args,
    )


def run_all(spark: SparkSession, args: Args) -> None:
    """Run the full pipeline on new responses and show five rows of each warehouse table."""
    if not args.lake:
        raise SystemExit("Give --lake")
    watchlist = _load_watchlist(spark, args)
    topic = _open_topic(spark, args)
    _preview_tables(
        flow.run_end_to_end(
            spark,
            Lake(args.lake),
            watchlist,
            topic,
            args.database,
            args.format,
            args.by_arrival,
        )
    )


def quarantine(spark: SparkSession, args: Args) -> None:
    """Quarantine the bronze ticks rejected by cleaning, with their rejection reasons."""
    cleaning.quarantine(
        read_bronze(spark, _resolve_path(args, "bronze")),
        _resolve_path(args, "quarantine"),
    )


def compact(spark: SparkSession, args: Args) -> None:
    """Deduplicate silver to one row per message and compact each symbol's files."""
    maintenance.compact_silver(spark, _resolve_path(args, "silver"))


def archive(spark: SparkSession, args: Args) -> None:
    """Move old silver ticks to the archive if they are stored unchanged in gold."""
    paths = (
        _resolve_path(args, "silver"),
        _resolve_path(args, "gold"),
        _resolve_path(args, "archive"),
    )
    retention.archive_old_ticks(
        spark, *paths, args.run_time, timedelta(hours=args.keep_hours)
    )


def compact_gold(spark: SparkSession, args: Args) -> None:
    """Compact small files in the day partitions written by multiple loads."""
    maintenance.compact_gold(_open_gold(spark, args))


def backfill(spark: SparkSession, args: Args) -> None:
    """Rebuild a date range of the fact table from silver and its archive."""
    maintenance.backfill_days(
        _read_silver_with_archive(spark, args),
        _open_gold(spark, args),
        args.first_day,
        args.last_day,
        args.run_time,
    )


def merge_corrections(spark: SparkSession, args: Args) -> None:
    """Replace stored facts with the latest version of each quote in silver."""
    maintenance.merge_corrections(
        _read_silver(spark, args), _open_gold(spark, args), args.run_time
    )


def partition_facts(spark: SparkSession, args: Args) -> None:
    """Partition an unpartitioned fact table by day."""
    maintenance.partition_facts_by_day(_open_gold(spark, args))


def update_names(spark: SparkSession, args: Args) -> None:
    """Rebuild the per-symbol name history table."""
    maintenance.publish_table(
        build_name_history(_read_silver_with_archive(spark, args)),
        _resolve_path(args, "names"),
    )


def show_symbol(spark: SparkSession, args: Args) -> None:
    """Show the silver rows for one symbol."""
    _write_or_show(
        read_symbol_partition(spark, _resolve_path(args, "silver"), args.symbol), args
    )


def watch(spark: SparkSession, args: Args) -> None:
    """Run the stream that updates a live report."""
    sink_args = (
        _resolve_path(args, "live"),
        *_get_checkpoint_and_trigger(args, args.report),
    )
    if args.report == "candles":
        if args.by_arrival or args.recheck:
            raise SystemExit(
                "Candles are made from the topic, which is not filed by arrival"
            )
        prices.candle_stream(
            _open_topic(spark, args).source(spark), *sink_args
        ).awaitTermination()
        return
    start_report = BRONZE_REPORTS[args.report]
    if args.report == "new-listings":
        start_report = partial(start_report, coins=_open_gold(spark, args).coins())
    watch_bronze(
        spark,
        start_report,
        _resolve_path(args, "bronze"),
        *sink_args,
        **_get_source_options(args),
    )


def show_live(spark: SparkSession, args: Args) -> None:
    """Show the current contents of a live report."""
    _write_or_show(
        LIVE_TABLES[args.report](_resolve_path(args, "live")).read(spark), args
    )


def query(spark: SparkSession, args: Args) -> None:
    """Run a named query."""
    query_fn = get_named_queries().get(args.name)
    if query_fn is None:
        raise SystemExit(
            f"There is no query {args.name!r}; the queries command lists them"
        )
    _write_or_show(
        query_fn(spark, args.data, **_parse_parameters(query_fn, args.set)), args
    )


def queries(_: Args) -> None:
    """List the named queries."""
    for name, query_fn in get_named_queries().items():
        print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")


COMMANDS = {
    publish: (
        "responses",
        "format",
        "watchlist",
        "ids",
        *TOPIC_OPTIONS,
        *STREAM_OPTIONS,
    ),
    land: (
        *TOPIC_OPTIONS,
        "kafka-start",
        "bronze",
        "extra-fields",
        "drop-resent",
        *STREAM_OPTIONS,
    ),
    clean: ("bronze", "silver", "run-time", "infer-fields", *CLEANING_OPTIONS),
    clean_on_arrival: (
        "bronze",
        "silver",
        *CLEANING_OPTIONS,
        *STREAM_OPTIONS,
        *ARRIVAL_OPTIONS,
    ),
    load_gold: ("silver", "gold", "run-time"),
    load_coins: ("silver", "gold", "run-time"),
    load_on_arrival: ("silver", "gold", *STREAM_OPTIONS, *ARRIVAL_OPTIONS),
    show_backlog: ("stage", "bronze", "silver", "checkpoint", "output"),
    bronze_to_gold: ("bronze", "silver", "gold", "run-time", "receipt"),
    load_traced: ("topic", "bronze", "silver", "gold", "lineage", "run-time"),
    show_lineage: ("lineage", "output"),
    recover: ("topic", "silver", "gold", "outcomes", "dead-letters", "run-time"),
    load_versioned: ("responses", "format", "versioned", *STREAM_OPTIONS),
    show_versioned: ("versioned", "output"),
    take_over: ("old-lake", "new-lake", "extra-fields"),
    load_warehouse: ("gold", "warehouse", "database", "log-changes"),
    show_changes: ("warehouse", "table", "after-load", "output"),
    run_all: (
        "format",
        "watchlist",
        "ids",
        *TOPIC_OPTIONS,
        *BATCH_OPTIONS,
        "database",
        "by-arrival",
    ),
    quarantine: ("bronze", "quarantine"),
    compact: ("silver",),
    archive: ("silver", "gold", "archive", "keep-hours", "run-time"),
    compact_gold: ("gold",),
    backfill: ("silver", "archive", "gold", "first-day", "last-day", "run-time"),
    merge_corrections: ("silver", "gold", "run-time"),
    partition_facts: ("gold",),
    update_names: ("silver", "archive", "names"),
    show_symbol: ("silver", "symbol", "output"),
    watch: (
        "report",
        "live",
        "bronze",
        "gold",
        *TOPIC_OPTIONS,
        "kafka-start",
        *STREAM_OPTIONS,
        *ARRIVAL_OPTIONS,
    ),
    show_live: ("report", "live", "output"),
    query: ("name", "data", "set", "output"),
    queries: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    if args.command is queries:
        queries(args)
    else:
        spark = SparkSession.getActiveSession() or build_session(args.master)
        with many_small_files(spark):
            args.command(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticklake", description="A lakehouse for coin quotes on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8] (default: as spark-submit sets it)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        if set(options) & set(LOCATIONS):
            subparser.add_argument(
                "--lake", help="folder of a lake in the standard layout"
            )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _resolve_path(args: Args, location: str) -> str:
    explicit_path = getattr(args, location.replace("-", "_"))
    if not (explicit_path or args.lake):
        raise SystemExit(f"Give --{location} or --lake")
    return explicit_path or Lake(args.lake).path(location)


def _resolve_checkpoint(args: Args, stream_name: str) -> str:
    if not (args.checkpoint or args.lake):
        raise SystemExit("Give --checkpoint or --lake")
    return args.checkpoint or Lake(args.lake).checkpoint(stream_name)


def _get_checkpoint_and_trigger(args: Args, stream_name: str) -> tuple[str, str | None]:
    return _resolve_checkpoint(args, stream_name), None if args.once else args.every


def _parse_extra_fields(args: Args) -> StructType:
    return StructType.fromDDL(args.extra_fields) if args.extra_fields else EMPTY_SCHEMA


def _get_cleaning_options(args: Args) -> dict[str, object]:
    return {
        "extra_fields": _parse_extra_fields(args),
        "currency": args.currency,
        "source": args.source,
    }


def _open_topic(spark: SparkSession, args: Args) -> Topic:
    if args.kafka:
        starting_offsets = getattr(args, "kafka_start", KafkaTopic.start)
        return KafkaTopic(
            args.kafka, args.kafka_topic, starting_offsets, args.max_messages
        )
    return FolderTopic(
        ensure_source_dir(spark, _resolve_path(args, "topic")),
        args.max_files,
        args.max_bytes or BATCH_BYTES,
    )


def _read_response_stream(
    spark: SparkSession, args: Args, max_bytes: int | None
) -> DataFrame:
    source_dir = ensure_source_dir(spark, _resolve_path(args, "responses"))
    return read_responses(
        spark,
        source_dir,
        args.format,
        streaming=True,
        max_files=args.max_files,
        max_bytes=max_bytes,
    )


def _get_source_options(args: Args) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in ("by_arrival", "recheck", "max_files", "max_bytes")
    }


def _load_watchlist(spark: SparkSession, args: Args) -> DataFrame | list[str]:
    return args.ids or read_watchlist(spark, _resolve_path(args, "watchlist"))


def _read_silver(spark: SparkSession, args: Args) -> DataFrame:
    return read_silver(spark, _resolve_path(args, "silver"))


def _read_silver_with_archive(spark: SparkSession, args: Args) -> DataFrame:
    """Union silver with its archive, for jobs that would otherwise lose archived rows."""
    if not (args.archive or args.lake):
        return _read_silver(spark, args)
    return _read_silver(spark, args).unionByName(
        retention.archive_scan(spark, _resolve_path(args, "archive"))
    )


def _open_gold(spark: SparkSession, args: Args) -> Gold:
    return Gold(spark, _resolve_path(args, "gold"))


def _parse_parameters(
    query_fn: Callable[..., DataFrame], assignments: list[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings, converting each value to the type of the parameter's default."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query_fn).parameters.items())[2:]
    }
    params = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"{query_fn.__name__} has no parameter {name!r}; it takes {list(defaults) or 'none'}"
            )
        param_type = type(defaults[name])
        params[name] = (
            param_type.fromisoformat(raw_value)
            if issubclass(param_type, date)
            else param_type(raw_value)
        )
    return params


def _write_or_show(df: DataFrame, args: Args) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _preview_tables(warehouse: Warehouse) -> None:
    for table in (DIM_TABLE, FACT_TABLE):
        warehouse.preview(table).show(truncate=40)
