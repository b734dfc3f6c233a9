import threading
import tracemalloc

import pyarrow as pa
import pytest

from tests.builders import timestamp_at
from tests.support import collect_rows
from trainyard.tasks import (
    BYTES_PER_READ_TASK,
    FILES_PER_READ_TASK,
    REQUESTS_PER_TASK,
    create_local_dataframe,
    map_rows,
    map_concurrently,
    iter_rows,
    repartition_if_small,
    repartition_by_file_size,
    compute_task_count,
)


def test_map_rows_round_trips_values(spark):
    schema = (
        "big long, maybe long, flag boolean, name string, data binary, at timestamp"
    )
    rows = [
        {
            "big": 2**63 - 1,
            "maybe": 2**62 + 1,
            "flag": True,
            "name": "é",
            "data": b"",
            "at": timestamp_at(1),
        },
        {
            "big": -1,
            "maybe": None,
            "flag": None,
            "name": None,
            "data": None,
            "at": None,
        },
    ]
    assert (
        collect_rows(
            map_rows(
                create_local_dataframe(spark, rows, schema).coalesce(1), iter, schema
            )
        )
        == rows
    )


def test_task_count_uses_all_cores_and_is_capped_by_item_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert compute_task_count(spark, 10**6) == cores
    assert compute_task_count(spark, 10**6, 3, cores + 0.5) == cores + 1
    assert compute_task_count(spark, 1, 99) == compute_task_count(spark, 0) == 1


@pytest.mark.parametrize(
    ("files_per_task", "size"),
    [(FILES_PER_READ_TASK, 1), (8, BYTES_PER_READ_TASK // 8)],
)
def test_read_partition_count_is_multiple_of_core_count(spark, files_per_task, size):
    cores = spark.sparkContext.defaultParallelism
    files_df = spark.range(cores * files_per_task + 1).selectExpr(
        f"{size} AS size_bytes"
    )
    assert repartition_by_file_size(files_df).rdd.getNumPartitions() == 2 * cores


def test_only_small_tables_are_repartitioned_to_use_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(0, 1000, 1, cores + 1)
    assert repartition_if_small(large_df, "id") is large_df
    assert (
        repartition_if_small(spark.range(0, 1000, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )


def test_remote_requests_run_concurrently_with_ordered_results_and_bounded_prefetch():
    barrier = threading.Barrier(REQUESTS_PER_TASK, timeout=30)
    consumed = []

    def send_request(index):
        if index < REQUESTS_PER_TASK:
            barrier.wait()
        return -index

    items = (consumed.append(index) or index for index in range(50))
    for index, result in enumerate(
        map_concurrently(send_request, items, lambda _: True)
    ):
        assert result == -index
        assert len(consumed) <= index + REQUESTS_PER_TASK
    assert index == 49


def test_iter_rows_converts_large_arrow_batch_incrementally():
    batch = pa.record_batch({"index": range(1001), "pixels": [bytes(30_000)] * 1001})
    assert list(iter_rows([batch.slice(0, 0), batch.slice(5, 1)]))[0]["index"] == 5
    tracemalloc.start()
    try:
        assert [row["index"] for row in iter_rows([batch])] == [*range(1001)]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < batch.nbytes / 8
