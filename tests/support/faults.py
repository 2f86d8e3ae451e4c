"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallyhouse.sources.tables import CommitLog


@contextmanager
def crash_when_publishing(table, after=False):
    """Fail once the files of ``table`` are written: just before the commit, or just after it if ``after`` is set."""
    original_add = CommitLog.add

    def add_with_failure(commit_log, version, entry):
        if f"/{table}/" not in f"{commit_log.folder}/":
            return original_add(commit_log, version, entry)
        if after:
            original_add(commit_log, version, entry)
        raise OSError("made-up crash")

    with patch.object(CommitLog, "add", add_with_failure), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield
