"""Convert between Arrow batches and Python values inside a task, with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20
ROW_OVERHEAD_BYTES = 128
ROWS_PER_CHUNK = 256


def batch_by_size[T](
    items: Iterable[T], size_func: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into batches of about ``BATCH_BYTES``. Items are never split."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_func(item) + ROW_OVERHEAD_BYTES
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def iter_texts(column: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of a binary column, treating nulls as empty bytes."""
    return (value.as_py() or b"" for value in column)


def _binary_size(row: tuple) -> int:
    return sum(len(value) for value in row if isinstance(value, bytes))


def map_rows[R: NamedTuple](
    df: DataFrame,
    row_type: type[R],
    func: Callable[[Iterator[R]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, selecting the columns named by ``row_type``."""
    output_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, ROWS_PER_CHUNK)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_CHUNK)
        )
        rows = (
            row
            for chunk in chunks
            for row in map(row_type, *[column.to_pylist() for column in chunk.columns])
        )
        for output_rows in batch_by_size(func(rows), _binary_size):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, output_type))

    return df.select(*row_type._fields).mapInArrow(process_partition, schema)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` values, or an empty array if the input is too short."""
    num_ngrams = max(len(values) - length + 1, 0)
    hashes = np.full(num_ngrams, length, np.uint64)
    for offset in range(length):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + num_ngrams]
    return splitmix64_mix(hashes)
