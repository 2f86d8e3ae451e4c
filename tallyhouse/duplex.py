"""Read-ahead buffering that prevents deadlocks in Python transforms whose output is about as large as their input.

Spark sends input to a Python worker and reads its output over a single socket. On some Linux kernels, a worker whose
receive buffer has overflowed stops receiving ACKs. If it is writing a large result at that point, it never reads again
and the task hangs. The worker must therefore keep reading while a write is blocked.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transform = Callable[[Iterator], Iterator]

MAX_BACKLOG_BYTES = 48 << 20
"""Read-ahead limit, chosen to exceed the socket receive buffer size."""


def _size(batch: pa.RecordBatch | pa.Array | tuple[pa.Array, ...]) -> int:
    return sum(map(_size, batch)) if isinstance(batch, tuple) else batch.nbytes


def with_read_ahead(transform: Transform, patience: float = 1.0) -> Transform:
    """Wrap a batch transform to prefetch one input batch every ``patience`` seconds while its output is blocked."""

    def run(batches: Iterator) -> Iterator:
        batches, backlog = iter(batches), deque()

        def iter_inputs() -> Iterator:
            while (
                batch := backlog.popleft() if backlog else next(batches, None)
            ) is not None:
                yield batch

        def prefetch_until(consumed: Event) -> None:
            while sum(map(_size, backlog)) < MAX_BACKLOG_BYTES and not consumed.wait(
                patience
            ):
                if (batch := next(batches, None)) is None:
                    return
                backlog.append(batch)

        with ThreadPoolExecutor(1) as pool:
            for result in transform(iter_inputs()):
                consumed = Event()
                prefetch_future = pool.submit(prefetch_until, consumed)
                try:
                    yield result
                finally:
                    consumed.set()
                prefetch_future.result()
        # Release memory because the worker outlives its task and may sit idle while other workers are busy.
        pa.default_memory_pool().release_unused()

    return run


def read_ahead_udf(return_type: str) -> Callable[[Transform], Callable[..., Column]]:
    """Create an iterator-style ``arrow_udf`` using :func:`with_read_ahead`. Multi-column batches arrive as tuples."""

    def decorate(transform: Transform) -> Callable[..., Column]:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return with_read_ahead(transform)(batches)

        run.__name__ = transform.__name__
        return F.arrow_udf(run, return_type)

    return decorate
