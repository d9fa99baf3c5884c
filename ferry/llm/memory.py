"""Memory of Python workers between tasks."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def release() -> None:
    """Hand memory that is no longer used back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in the GNU C library
        trim(0)


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same task, which hands its memory back to the system when it ends.

    Spark keeps workers for later tasks, and their allocators keep what they once took. On an
    executor whose memory is shared with Spark itself, that is lost to all later stages.
    """

    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            release()

    return run
