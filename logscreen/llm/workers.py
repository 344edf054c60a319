"""Memory of Python workers."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(rows):
    """A function for ``mapInArrow`` that gives freed memory back to the system when its task ends.

    Workers outlive their tasks, and allocators keep freed memory for later use.
    Without this, the highest use of any task so far counts against the executor.
    """
    def run(batches):
        try:
            yield from rows(batches)
        finally:
            release_memory()
    return run
