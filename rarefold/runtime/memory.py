"""Reduce the memory footprint of Python processes between tasks."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa

_C_LIBRARY = ctypes.CDLL(None) if sys.platform == "linux" else None


def return_free_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the OS.

    Spark reuses Python workers, and an executor has more workers than cores. Without this, each
    worker would retain the peak memory of its largest task.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):
        _C_LIBRARY.malloc_trim(0)
