"""Small helpers for passing arrays and models to tasks."""

from __future__ import annotations

import ctypes
import json
import platform
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from tillhouse.scratch import store
from tillhouse.session import overriding

# Approximate bytes of text that a Python worker processes per batch.
BATCH_BYTES = 2 * 2**20


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, even where its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, limiting the Arrow batches sent to Python to `BATCH_BYTES`.

    Spark's default batches are 32 times larger, and both the JVM and reused Python workers retain
    several times the memory of their largest batch long after the job ends.
    """
    with overriding(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    ):
        return store(df)


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `BATCH_BYTES` of `column` each, to bound memory use."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*offsets, len(batch)]):
            yield batch.slice(start, end - start)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Return freed memory to the OS so reused workers don't retain their peak in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
