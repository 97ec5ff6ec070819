"""Memory of Python workers, which outlive their tasks and share an executor with the JVM."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_unused() -> None:
    """Give memory that Arrow and the C library keep for later back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def releasing(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``function`` for ``mapInArrow``, with unused memory released after each batch of texts and at the end.

    Otherwise every worker would hold on to the most that any of its tasks
    needed, and the steps of a long job would add up.
    """
    def one_by_one(batches: Batches) -> Batches:
        for batch in batches:
            yield batch
            del batch
            release_unused()

    @wraps(function)
    def run(batches: Batches) -> Batches:
        try:
            yield from function(one_by_one(batches))
        finally:
            release_unused()

    return run
