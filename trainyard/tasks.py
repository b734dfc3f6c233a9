"""Helpers for running Python in Spark tasks: code distribution, partitioning and batch sizing."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from trainyard import stores
from trainyard.scratch import create_scratch_folder

Item = TypeVar("Item")
Result = TypeVar("Result")
Row = dict[str, Any]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]
RowFunction = Callable[[Iterator[Row]], Iterable[Row]]

MAX_TASKS = 200_000
FILES_PER_READ_TASK = 10_000
BYTES_PER_READ_TASK = 1 << 30
REQUESTS_PER_TASK = 8

_INPUT_SLICE_BYTES = 1 << 20
_OUTPUT_BATCH_ROWS = 4096
_OUTPUT_BATCH_BYTES = 16 << 20

_shipped_applications: set[str] = set()
_shipping_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str, barrier: bool = False
) -> DataFrame:
    """Run ``mapInArrow`` with this package and the session's store config available in tasks."""
    ship_library(df.sparkSession)
    store_config = stores.load_store_config(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        stores.apply_store_config(store_config)
        return func(batches)

    return df.mapInArrow(process_partition, schema, barrier)


def map_rows(df: DataFrame, func: RowFunction, schema: StructType | str) -> DataFrame:
    """Stream each partition's rows through ``func`` as dictionaries, for per-file processing.

    Results are emitted in Arrow batches of bounded size, even if they hold whole files or tensors.
    Keys that are not in the schema are dropped, and missing keys become null.
    """
    spark_schema = merge_schemas(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    large_columns = [
        field.name
        for field in spark_schema
        if isinstance(field.dataType, (BinaryType, ArrayType))
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_rows(func(iter_rows(batches)), large_columns):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    """Yield the rows of Arrow batches as dictionaries, copying one slice of a batch at a time."""
    for batch in batches:
        column_names = batch.schema.names
        rows_per_slice = max(
            1, batch.num_rows * _INPUT_SLICE_BYTES // max(1, batch.nbytes)
        )
        for offset in range(0, batch.num_rows, rows_per_slice):
            for values in zip(
                *map(_to_python_values, batch.slice(offset, rows_per_slice).columns)
            ):
                yield dict(zip(column_names, values))


def map_concurrently(
    func: Callable[[Item], Result],
    items: Iterable[Item],
    is_remote: Callable[[Item], bool],
) -> Iterator[Result]:
    """Apply ``func`` to each item, running remote requests concurrently and preserving order.

    A task that processes small files on an object store would otherwise spend nearly all of its
    time waiting on I/O. Local requests gain nothing from threads, so they run inline until the
    first remote item.
    """
    in_flight: deque[Future[Result]] = deque()
    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        for item in items:
            if not in_flight and not is_remote(item):
                yield func(item)
                continue
            in_flight.append(pool.submit(func, item))
            if len(in_flight) == REQUESTS_PER_TASK:
                yield in_flight.popleft().result()
        yield from (future.result() for future in in_flight)


def merge_schemas(*schemas: StructType | str) -> StructType:
    """Concatenate schemas, each a ``StructType`` or a DDL string, into one nullable schema."""
    structs = [StructType.fromDDL(s) if isinstance(s, str) else s for s in schemas if s]
    return StructType([field for struct in structs for field in struct]).toNullable()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Row], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that can be read without launching Spark tasks."""
    spark_schema = merge_schemas(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def compute_task_count(
    spark: SparkSession, num_items: int, *min_task_counts: float
) -> int:
    """Return a task count that covers the default parallelism and all ``min_task_counts``.

    The result is capped at ``num_items`` and ``MAX_TASKS``, and is always at least 1.
    """
    target_tasks = math.ceil(
        max([spark.sparkContext.defaultParallelism, *min_task_counts])
    )
    return max(1, min(target_tasks, num_items, MAX_TASKS))


def get_barrier_slots(spark: SparkSession) -> int:
    """Return the task limit for a barrier stage, or 0 under dynamic allocation (unsupported)."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    jvm_sc = spark._jsc.sc()
    return jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores for costly per-row work; leave a large one as is."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_round_robin(
    df: DataFrame, group_index: Column, num_partitions: int
) -> DataFrame:
    """Assign rows to partitions round-robin by ``group_index`` to avoid hash partitioning skew."""
    return df.repartitionById(
        num_partitions, pmod(group_index, lit(num_partitions)).cast("int")
    )


def compute_read_task_count(manifest_df: DataFrame) -> int:
    """Return the number of tasks to use for reading the files in a manifest.

    Tasks are long-running and evenly sized, so the count is rounded up to a multiple of the core
    count. One more task than there are cores would leave the other cores idle for half of the job.
    """
    num_files, total_bytes = manifest_df.agg(count("*"), F.sum("size_bytes")).first()
    min_tasks = max(
        num_files / FILES_PER_READ_TASK, (total_bytes or 0) / BYTES_PER_READ_TASK
    )
    num_cores = manifest_df.sparkSession.sparkContext.defaultParallelism
    return compute_task_count(
        manifest_df.sparkSession,
        num_files,
        math.ceil(min_tasks / num_cores) * num_cores,
    )


def repartition_by_file_size(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest based on the size of the referenced files rather than of its rows."""
    return manifest_df.repartition(compute_read_task_count(manifest_df))


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_applications:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        folder = create_scratch_folder(spark, __package__)
        zip_location = folder / f"{folder.name}.zip"
        zip_location.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_location.path if zip_location.is_local else zip_location.uri)
        _shipped_applications.add(sc.applicationId)


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, via NumPy when lossless since it is several times faster."""
    is_int_or_bool = pa.types.is_integer(column.type) or pa.types.is_boolean(
        column.type
    )
    if (is_int_or_bool and not column.null_count) or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _chunk_rows(
    rows: Iterable[Row], large_columns: Sequence[str]
) -> Iterator[list[Row]]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        for value in map(row.get, large_columns):
            chunk_bytes += (
                value.nbytes if isinstance(value, np.ndarray) else len(value or ())
            )
        if len(chunk) >= _OUTPUT_BATCH_ROWS or chunk_bytes >= _OUTPUT_BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
