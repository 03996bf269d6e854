"""Crash-safe partition overwrites for plain Parquet tables.

Spark's overwrite modes delete the old files before the new ones are in place. Here a rewrite is staged
in the journal entry ``<table>/_rewrites/<number>/``, which Spark's readers ignore:

1. The new rows are written to ``new/``, leaving the table unchanged.
2. ``old/`` is created atomically, with an empty directory for each name to replace. This is the commit point.
3. The replaced files are moved into ``old/`` and the new ones into the table.

If step 3 is interrupted, the next writer rolls it forward. Nothing is deleted: ``old/`` serves as a
backup until the storage lifecycle rules expire it. The next rewrite archives the entry in
``_rewrites/_earlier/``, so readers list only one entry however old the table is. Concurrent writers
are not supported.
"""

from collections.abc import Callable, Collection
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from ticklake.sources.files import Location, for_each_concurrently

JOURNAL, ARCHIVE = "_rewrites", "_earlier"
# Checksums, markers and temporary directories that Spark's writers leave next to the data files.
WRITER_ARTIFACT_PREFIXES = (".", "_SUCCESS", "_temporary")


class RewriteInProgressError(RuntimeError):
    """Raised when a table has a committed rewrite that has not been fully applied."""


def rewrite_table(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    partitions: Collection[str] | None = None,
    extend: bool = False,
) -> None:
    """Overwrite ``partitions``, or the whole table, with the output of ``write``, which receives a staging path.

    With ``extend``, ``write`` may also append to retained partitions. Directories with a leading underscore are
    moved in too, so metadata is committed together with the data.
    """
    finish_rewrite(spark, path)
    table = Location(spark, path)
    replaced_names = (
        table.data_names() if partitions is None else table.present(partitions)
    )
    entry = _create_journal_entry(table)
    write((entry / "new").path)

    retained_names = set(table.data_names()) - set(replaced_names)
    if not extend and (
        conflicts := retained_names.intersection((entry / "new").data_names())
    ):
        raise ValueError(
            f"The rewrite of {path} has rows for folders that it does not replace: {sorted(conflicts)}"
        )
    (entry / "plan").make_folder()
    for_each_concurrently(
        replaced_names,
        lambda name: (entry / "plan" / quote(name, safe="=")).make_folder(),
    )
    (entry / "plan").move_to(entry / "old")
    finish_rewrite(spark, path)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Roll the table's latest rewrite forward if it was committed but not fully applied."""
    table = Location(spark, path)
    entry = _find_unfinished_entry(table)
    if entry is None:
        return

    def move_to_backup(name: str) -> None:
        backup = entry / "old" / name / name
        if not backup.exists():
            (table / unquote(name)).move_to(backup)

    for_each_concurrently((entry / "old").names(), move_to_backup)
    _move_data_files(entry / "new", table)
    (entry / "done").make_folder()


def require_no_pending_rewrite(spark: SparkSession, path: str) -> None:
    """Raise if the table's partitions are being swapped, to prevent an inconsistent read."""
    if _find_unfinished_entry(Location(spark, path)) is not None:
        raise RewriteInProgressError(
            f"{path} is being rewritten; wait for that job, or run it again if it stopped"
        )


def _move_data_files(source: Location, target: Location) -> None:
    existing_names = set(target.names())

    def move_or_merge(name: str) -> None:
        if name in existing_names:
            _move_data_files(source / name, target / name)
        else:
            (source / name).move_to(target / name)

    for_each_concurrently(
        [
            name
            for name in source.names()
            if not name.startswith(WRITER_ARTIFACT_PREFIXES)
        ],
        move_or_merge,
    )


def _create_journal_entry(table: Location) -> Location:
    previous_numbers = _list_journal_numbers(table)
    entry = _get_journal_entry(table, max(previous_numbers, default=0) + 1)
    entry.make_folder()
    for entry_number in previous_numbers:
        (table / JOURNAL / ARCHIVE).make_folder()
        _get_journal_entry(table, entry_number).move_to(
            table / JOURNAL / ARCHIVE / f"{entry_number:06d}"
        )
    return entry


def _list_journal_numbers(table: Location) -> list[int]:
    return sorted(map(int, (table / JOURNAL).data_names()))


def _get_journal_entry(table: Location, entry_number: int) -> Location:
    return table / JOURNAL / f"{entry_number:06d}"


def _find_unfinished_entry(table: Location) -> Location | None:
    entry_numbers = _list_journal_numbers(table)
    if not entry_numbers:
        return None
    entry = _get_journal_entry(table, entry_numbers[-1])
    return entry if (entry / "old").exists() and not (entry / "done").exists() else None
