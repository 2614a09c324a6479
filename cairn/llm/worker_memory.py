"""Memory that Spark's long-lived processes would otherwise keep from stage to stage.

Spark reuses its Python workers. What a finished task frees stays with their
allocators, so the peaks of different stages add up in an executor.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def release_memory() -> None:
    """Return freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of glibc only
    if trim is not None:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The same work on the batches of a task, with its memory released at the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()
    return run


def small_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python in batches of at most ``BATCH_BYTES``; each waits in both processes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
