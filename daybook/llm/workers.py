"""What Python workers share: values that they build once, and batches in pieces that keep them small."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_AT_ONCE = 500


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that neither the worker nor the executor holds much that is made from them.

    A worker outlives its tasks, so memory that is free after the last row goes back to the system.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
        del batch
    pa.default_memory_pool().release_unused()


def once_per_worker(spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """A function for use inside tasks that returns make()'s value, made at a worker's first call.

    What make refers to is broadcast, so it must be of bounded size.
    """
    held = spark.sparkContext.broadcast({"make": cloudpickle.dumps(make)})

    def value() -> T:
        if "value" not in held.value:
            held.value["value"] = cloudpickle.loads(held.value["make"])()
        return held.value["value"]

    return value
