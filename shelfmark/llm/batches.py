"""Helpers for applying Python functions to the rows of a partition with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

_UNPACK_BATCH_ROWS = 256


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each partition to ``func`` as an iterator of tuples, and return the tuples it yields as a DataFrame.

    Rows are transferred as Arrow batches. An output batch is flushed once its estimated size reaches ``BATCH_BYTES``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffered_bytes += sum(map(_estimate_bytes, row))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values. Lists without nulls become NumPy arrays."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _UNPACK_BATCH_ROWS):
            yield from zip(
                *map(_unpack_column, batch.slice(offset, _UNPACK_BATCH_ROWS).columns)
            )


def _unpack_column(column: pa.Array) -> Iterable:
    is_dense_list = pa.types.is_list(column.type) and not column.values.null_count
    return (
        column.to_numpy(zero_copy_only=False) if is_dense_list else column.to_pylist()
    )


def _estimate_bytes(value: object) -> int:
    if isinstance(value, (bytes, str)):
        return len(value)
    return 8 * len(value) if isinstance(value, (list, np.ndarray)) else 32
