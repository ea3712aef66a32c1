"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import pyarrow as pa


def release_memory() -> None:
    """Give back to the system what ended work has left unused, so that idle workers don't hold it beside later steps."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # also that of numpy and Python, which share the system's allocator
