"""Fault injection helpers that crash jobs mid-run and simulate the checkpoint state left by a crash."""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest

from ticklake.sources.files import Location


class Stop(Exception):
    pass


def stop(*_: object, **__: object) -> None:
    raise Stop


def crash_before_each_rename(
    job: Callable[[], object], target_pattern: str = ""
) -> Iterator[str]:
    """Rerun a job until it completes, crashing it once before each rename whose target matches ``target_pattern``.

    Every job step is committed by a rename. Yields the rename target after each crash.
    """
    crashed_steps = set()
    original_move = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        step = re.sub(r"/\d{6}\b", "", target.path)
        if (
            re.search(target_pattern, step)
            and step not in crashed_steps
            and "_earlier" not in step
        ):
            crashed_steps.add(step)
            raise Stop(step)
        original_move(source, target)

    while True:
        try:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Location, "move_to", move_or_crash)
                job()
            return
        except Stop as exc:
            yield str(exc)


def uncommit_last_batch(checkpoint: str | Path) -> None:
    """Delete the latest commit file to simulate a crash after the last batch was written but before it committed."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
