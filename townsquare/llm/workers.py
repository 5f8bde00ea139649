"""Care for the Python workers that run parts of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def giving_back(task: Task) -> Task:
    """``task`` for ``mapInArrow``, after which its worker returns the memory that Arrow has set aside.

    A worker waits for other tasks then, and would hold that memory beside the workers of later stages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run
