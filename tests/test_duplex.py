"""Tests for input read-ahead while the output is blocked."""

import time
from types import SimpleNamespace

import pytest

from tallyhouse.duplex import MAX_BACKLOG_BYTES, with_read_ahead


@pytest.mark.parametrize(("batches", "left_unread"), [(100, 95), (3, 0)])
def test_reads_ahead_up_to_backlog_limit_while_output_is_blocked(batches, left_unread):
    source = iter(
        [
            SimpleNamespace(number=number, nbytes=MAX_BACKLOG_BYTES // 4)
            for number in range(batches)
        ]
    )
    results = with_read_ahead(
        lambda inputs: (batch.number for batch in inputs), patience=0.001
    )(source)
    assert next(results) == 0
    time.sleep(1)
    assert source.__length_hint__() == left_unread
    assert list(results) == list(range(1, batches))
