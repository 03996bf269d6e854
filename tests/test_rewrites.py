"""Tests for swapping many partition directories in a single rewrite."""

import threading
from itertools import count
from pathlib import Path

import pytest

from tests.restarts import Stop
from ticklake.sources.files import Location
from ticklake.sources.rewrites import finish_rewrite, rewrite_table

NUM_FOLDERS = 200


def fill(table_path: str | Path, file_name: str) -> None:
    for key in range(NUM_FOLDERS):
        Path(table_path, f"key={key}").mkdir(parents=True)
        Path(table_path, f"key={key}", file_name).touch()


@pytest.mark.parametrize("stop_at", [NUM_FOLDERS // 2, NUM_FOLDERS + NUM_FOLDERS // 2])
def test_partitions_move_in_parallel_and_survive_crash(spark, tmp_path, stop_at):
    fill(tmp_path, "before")
    move_counter = count()
    thread_ids = set()
    original_move = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        thread_ids.add(threading.get_ident())
        if next(move_counter) == stop_at:
            raise Stop
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_to", move_or_crash)
        rewrite_table(spark, str(tmp_path), lambda target: fill(target, "after"))
    finish_rewrite(spark, str(tmp_path))
    assert len(thread_ids) > 1
    assert [file.name for file in tmp_path.glob("key=*/*")] == ["after"] * NUM_FOLDERS
    assert len(list(tmp_path.glob("_rewrites/*/old/*/*/before"))) == NUM_FOLDERS
