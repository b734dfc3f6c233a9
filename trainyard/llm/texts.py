"""Helpers for passing full texts and complete groups of rows to Python tasks in bounded batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from trainyard.tasks import merge_schemas, map_batches

PORTION_BYTES = 1 << 20

_WORD_END = re.compile(rb"(?<=\S)\s")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(column(name).cast("binary"), lit(b""))


def map_values(
    df: DataFrame,
    value: Column,
    map_fn: Callable[..., tuple],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``map_fn`` to each value and return the ``keep`` columns followed by its output fields.

    An output field replaces a ``keep`` column with the same name.
    """
    result_schema = merge_schemas(schema)
    result_names = {name.lower() for name in result_schema.names}
    passthrough_df = df.select(
        *(column(name) for name in keep if name.lower() not in result_names)
    )
    arrow_types = to_arrow_schema(result_schema).types

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            *passthrough, values = batch.columns
            results = zip(*map(map_fn, _to_python_values(values)))
            arrays = [
                *passthrough,
                *(pa.array(field, dtype) for field, dtype in zip(results, arrow_types)),
            ]
            yield pa.record_batch(
                arrays, names=[*batch.schema.names[:-1], *result_schema.names]
            )

    passthrough_cols = [
        column(name).alias(f"kept_{index}")
        for index, name in enumerate(passthrough_df.columns)
    ]
    input_df = df.select(*passthrough_cols, value.alias("value"))
    return map_batches(
        input_df, apply_to_batches, merge_schemas(passthrough_df.schema, result_schema)
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the last column holds about ``PORTION_BYTES``, or a single value."""
    for batch in filter(len, batches):
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(mark_group_starts(ends // PORTION_BYTES))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def split_at_word_boundaries(
    text: bytes, chunk_size: int = PORTION_BYTES
) -> Iterator[bytes]:
    """Split text at word boundaries into chunks of about ``chunk_size`` bytes, dropping nothing."""
    start = 0
    while boundary := _WORD_END.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def mark_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first element and wherever any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def map_group_blocks(
    df: DataFrame,
    key: str,
    map_fn: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``map_fn`` to blocks of about ``block_rows`` rows without splitting a ``key`` group.

    Millions of small groups need only one vectorised call per block. The caller is responsible for
    bounding group sizes.
    """

    def apply_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) > block_rows:
                keys = buffer[key].to_numpy()
                split_index = np.searchsorted(keys, keys[block_rows - 1], "right")
                if split_index == len(buffer):
                    break
                yield map_fn(buffer.slice(0, split_index))
                buffer = buffer.slice(split_index)
        if buffer:
            yield map_fn(buffer)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_blocks, schema
    )


def _to_python_values(values: pa.Array) -> list:
    if pa.types.is_list(values.type):
        return [value.values for value in values]
    return values.to_pylist()
