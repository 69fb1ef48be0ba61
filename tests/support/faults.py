"""Helpers for injecting faults into a job and detecting which files it has rewritten."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


@contextmanager
def stopped_at(owner, name, call=1, after=False):
    """Inject a failure before (or after) the given call to ``owner.name`` and expect the job to raise it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, inject_fault)
        yield


def list_parquet_files(directory):
    """Return the set of Parquet files under a directory.

    Spark never reuses a file name, so a rewrite changes the set.
    """
    return set(Path(directory).rglob("*.parquet"))
