"""Helpers for running vectorised functions over texts in size-limited batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Processing a batch takes roughly 20 times its size in memory.
BATCH_BYTES = 4 << 20

# Spark's default Arrow batch limit is 64 MB, and both the JVM and the Python worker hold off-heap copies of a batch.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = BATCH_BYTES

Columns = Mapping[str, Any]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean `values` within each run delimited by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _batch_boundaries(values: pa.Array, batch_bytes: int) -> list[int]:
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    batch_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // batch_bytes
    return [*np.flatnonzero(run_start_mask(batch_ids)), len(values)]


def make_batch_udf(
    batch_fn: Callable[..., Columns], schema: str, weight: int = 1
) -> Callable[..., Column]:
    """Wrap `batch_fn` in an Arrow UDF that returns a struct with the given `schema`.

    `batch_fn` receives Arrow arrays and returns one array per field. Its first argument is limited to about
    `BATCH_BYTES / weight` bytes plus one value, so use a higher `weight` for functions that need more memory
    per input byte. Each task has its own copy of `batch_fn`.

    As a side effect, this sets the session's Arrow batch limit to `BATCH_BYTES` unless it is already set. The
    setting must persist after this call because Spark only reads it when the column is evaluated.
    """
    conf = SparkSession.active().conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for start, end in pairwise(
                _batch_boundaries(arguments[0], BATCH_BYTES // weight)
            ):
                result = batch_fn(*(argument[start:end] for argument in arguments))
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)
