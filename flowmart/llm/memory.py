"""Memory of Python workers: they outlive a task and serve other operators next."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release(remembered: dict) -> None:
    """Empty what a task remembered and hand back the memory that it no longer uses."""
    remembered.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc keeps freed memory and has this
    if trim:
        trim(0)
