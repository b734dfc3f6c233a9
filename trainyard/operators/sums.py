"""Distributed sums of dense arrays, such as gradients, across all tasks of a job."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, BarrierTaskContext
from pyspark.sql import DataFrame

from trainyard.scratch import ScratchFolder
from trainyard.tasks import map_batches

# Number of partial sums reduced by a single process.
FAN_IN = 64

_MAX_POLL_INTERVAL_SECONDS = 0.05


def sum_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: Sequence[int],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition of ``df`` and sum all resulting arrays.

    Each task emits one partial sum. With many tasks, a tree reduction ensures that no process
    receives much more than ``FAN_IN`` partial sums.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [sum(partition_fn(batches), np.zeros(shape)).tobytes()]}
        )

    def deserialize_array(row: Sequence[bytes]) -> np.ndarray:
        return np.frombuffer(row[0]).reshape(shape)

    partial_sums_df = map_batches(df, compute_partial_sum, "total binary")
    if partial_sums_df.rdd.getNumPartitions() > FAN_IN:
        return tree_sum(partial_sums_df.rdd.map(deserialize_array))
    return sum(map(deserialize_array, partial_sums_df.collect()), np.zeros(shape))


def tree_sum(arrays: RDD) -> np.ndarray:
    """Sum an RDD with one array per partition, using tree reduction above ``FAN_IN`` partitions."""
    num_partitions = arrays.getNumPartitions()
    if num_partitions > FAN_IN:
        return arrays.treeReduce(np.add, math.ceil(math.log(num_partitions, FAN_IN)))
    return sum(arrays.collect())


class BarrierAllReduce:
    """Per-task handle for repeated all-reduce sums across the tasks of a barrier stage.

    Spark's ``allGather`` takes a second per call, so it is only used to agree on a subfolder for
    this stage attempt, through which the arrays are exchanged. Every task sums in the same order,
    so results are bitwise identical. Above ``FAN_IN`` tasks, the reduction is hierarchical.
    """

    def __init__(self, folder: ScratchFolder, num_tasks: int):
        self._folder = folder
        self._tasks = num_tasks
        self._task = 0
        self._turn = 0
        self._written: list[ScratchFolder] = []
        if num_tasks > 1:
            context = BarrierTaskContext.get()
            self._task = context.partitionId()
            self._folder = folder / min(context.allGather(uuid.uuid4().hex))

    def add(self, values: np.ndarray) -> np.ndarray:
        """Contribute this task's 1-D array, wait for all other tasks, and return the sum."""
        previous_files, self._written, stride = self._written, [], 1
        while stride < self._tasks:
            group_start = self._task - self._task % (stride * FAN_IN)
            task_ids = range(
                group_start, min(group_start + stride * FAN_IN, self._tasks), stride
            )
            files = {
                task: self._folder / f"{self._turn}-{stride}-{task}"
                for task in task_ids
            }
            if output_file := files.get(self._task):
                output_file.write_bytes(np.asarray(values, np.float64).tobytes())
                self._written.append(output_file)
            self._wait_for({file.name for file in files.values()})
            values = sum(np.frombuffer(file.read_bytes()) for file in files.values())
            stride *= FAN_IN
        # All tasks have contributed to this round, so none is still reading the previous round.
        for filesystem, path in (file.resolve() for file in previous_files):
            filesystem.delete_file(path)
        self._turn += 1
        return values

    def _wait_for(self, file_names: set[str]) -> None:
        # A network file system may cache negative file lookups, so poll the directory listing.
        start_time = time.monotonic()
        while not file_names.issubset(name for name, _ in self._folder.children()):
            time.sleep(
                min((time.monotonic() - start_time) / 16, _MAX_POLL_INTERVAL_SECONDS)
            )
