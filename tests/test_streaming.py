"""Streaming tests that restart the query for each input batch and replay one completed batch."""

import itertools
import math
import random
from collections import Counter

import pytest

from tests import builders
from tests.builders import timestamp_at
from tests.support import (
    assert_matches_sql,
    column_by_key,
    make_tree,
    read_tree,
    read_table_rows,
    write_tables,
)
from trainyard.jobs.transfer import sync_files
from trainyard.plans.runs import EVALUATE_SQL
from trainyard.sources.archives import summarize_archives
from trainyard.sources.checkpoint import Checkpoint
from trainyard.sources.listing import list_files
from trainyard.sources.tables import SCHEMAS, load_table, read_table
from trainyard.streaming import files, ledgers, validation
from trainyard.streaming.base import (
    Schedule,
    read_parquet_stream,
    deduplicate_within_batches,
)


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batches(table, batches, start_query):
        input_dir = make_tree(tmp_path / "arrived", {})
        schedule = Schedule(tmp_path / "progress")
        for batch_id, rows in enumerate(batches):
            write_tables(tmp_path, **{table: rows})
            (tmp_path / f"{table}.parquet").rename(input_dir / f"{batch_id}.parquet")
            start_query(
                read_parquet_stream(spark, input_dir, SCHEMAS[table]), schedule
            ).awaitTermination()
            if batch_id == 1:
                # Simulate a crash between writing this batch and recording it in the commit log.
                for name in ("1", ".1.crc"):
                    (tmp_path / "progress/commits" / name).unlink()
        return write_tables(tmp_path, **{table: list(itertools.chain(*batches))})

    return run_batches


def make_shuffled_batches(tables, table_name):
    """Shuffle a table's rows into three batches. The last duplicates some rows from the first."""
    rows = [tuple(row.values()) for row in read_table_rows(tables, table_name)]
    random.Random(0).shuffle(rows)
    return [rows[0::3], rows[1::3], rows[2::3] + rows[:60:3]]


def test_keeps_latest_ledger_record_regardless_of_arrival_order(
    spark, small_tables, tmp_path, deliver
):
    table_path = tmp_path / "records"
    deliver(
        "copy_ledger",
        make_shuffled_batches(small_tables, "copy_ledger"),
        lambda stream, schedule: ledgers.stream_ledger_state(
            stream, table_path, schedule
        ),
    )
    actual_df = ledgers.get_records_table(spark, table_path).read()
    assert_matches_sql(actual_df, small_tables, ledgers.CURRENT_RECORDS_SQL)


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    input_dir = make_tree(tmp_path / "arrived", {})
    table_path = tmp_path / "records"
    stream = read_parquet_stream(spark, input_dir, SCHEMAS["copy_ledger"])
    query = ledgers.stream_ledger_state(
        stream, table_path, Schedule(tmp_path / "progress", "1 second")
    )
    try:
        for minute in (1, 2):
            write_tables(
                tmp_path, copy_ledger=[(1, "file", str(minute), timestamp_at(minute))]
            )
            (tmp_path / "copy_ledger.parquet").rename(input_dir / f"{minute}.parquet")
            # The first call may return after a trigger that listed the input before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            records_df = ledgers.get_records_table(spark, table_path).read()
            assert column_by_key(records_df, "full_path", "mtime_text") == {
                "file": str(minute)
            }
    finally:
        query.stop()


def test_hourly_progress_counts_each_record_once(
    spark, small_tables, tmp_path, deliver
):
    table_path = tmp_path / "hours"
    deliver(
        "copy_ledger",
        make_shuffled_batches(small_tables, "copy_ledger"),
        lambda stream, schedule: ledgers.stream_copy_progress(
            stream, table_path, schedule
        ),
    )
    actual_df = ledgers.get_progress_table(spark, table_path).read()
    assert_matches_sql(actual_df, small_tables, ledgers.HOURLY_PROGRESS_SQL)


def test_each_changed_file_is_queued_once(spark, small_tables, tmp_path, deliver):
    ledger_df = load_table(spark, small_tables, "copy_ledger")
    queue_path = tmp_path / "queue"
    deliver(
        "store_listing",
        make_shuffled_batches(small_tables, "store_listing"),
        lambda stream, schedule: ledgers.stream_changed_files(
            stream, ledger_df, queue_path, schedule
        ),
    )
    assert_matches_sql(
        read_table(spark, queue_path), small_tables, ledgers.CHANGE_QUEUE_SQL
    )


def test_later_score_replaces_earlier_score(spark, small_tables, tmp_path, deliver):
    batches = make_shuffled_batches(small_tables, "validation_outputs")
    for batch, record_id, first_logit in zip(
        batches, (-2, -1, -3), (1.0, math.nan, 2.0)
    ):
        batch.append(
            (record_id, 999, 0, 0, 1, 0, [first_logit] + [0.0] * 9, timestamp_at(0))
        )
    metrics_dir = tmp_path / "metrics"
    input_tables = deliver(
        "validation_outputs",
        batches,
        lambda stream, schedule: validation.stream_evaluate(
            stream, 10, metrics_dir, schedule
        ),
    )
    assert_matches_sql(
        validation.get_history_table(spark, metrics_dir).read(),
        input_tables,
        EVALUATE_SQL,
    )


def test_stream_sync_keeps_latest_write_per_file(spark, tmp_path, deliver):
    source = make_tree(
        tmp_path / "source", {"a": b"staged", "b": b"staged"}, mtime_ms=5
    )
    dest = tmp_path / "dest"
    checkpoint = tmp_path / "checkpoint"
    sync_files(spark, source, dest, checkpoint)
    deliver(
        "source_changes",
        [
            [
                (2, "a", False, b"tied", 5, timestamp_at(1)),
                (9, "b", True, None, 0, timestamp_at(9)),
            ],
            [
                (3, "a", False, b"last", 5, timestamp_at(1)),
                (4, "new/.c", False, None, 7, timestamp_at(2)),
            ],
            [
                (8, "a", False, b"late", 6, timestamp_at(0)),
                (2, "a", False, b"tied", 5, timestamp_at(1)),
            ],
        ],
        lambda stream, schedule: files.stream_sync_files(
            stream, dest, checkpoint, schedule
        ),
    )
    assert read_tree(dest) == {
        "a": b"last",
        "b": b"staged",
        "new/": None,
        "new/.c": b"",
    }
    mtimes = column_by_key(Checkpoint(spark, checkpoint).read(), "rel_path", "mtime_ms")
    assert mtimes == {"a": 5, "b": 5, "new/.c": 7}


def test_archives_are_extracted_on_arrival(spark, tmp_path, deliver):
    # The path traversal entry and the truncated archive are synthetic test data.
    tar_bytes = builders.make_tar(
        [(".a", b"123"), ("d/b", b""), ("../up", b"x")], "w:gz"
    )
    archives = {"cut": tar_bytes[:-9], "good": tar_bytes, "none": builders.make_zip([])}
    staging_dir = tmp_path / "staging"
    report_path = tmp_path / "report"
    input_tables = deliver(
        "dataset_archives",
        [[(name, content, timestamp_at(0))] for name, content in archives.items()],
        lambda stream, schedule: files.stream_extract_archives(
            stream, staging_dir, report_path, schedule
        ),
    )
    assert read_tree(staging_dir) == builders.with_parent_dirs(
        {"good/.a": b"123", "good/d/b": b""}
    )
    summary_df = summarize_archives(
        load_table(spark, input_tables, "dataset_archives"),
        read_table(spark, report_path),
        list_files(spark, staging_dir, files_only=True),
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("cut", False, 0, 0, 0),
        ("good", True, 2, 3, 1),
        ("none", True, 0, 0, 0),
    ]


def test_rows_are_deduplicated_within_each_task(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr("if(id % 1000 = 1, id, NULL) AS value")
    value_counts = Counter(
        row["value"] for row in deduplicate_within_batches(df).collect()
    )
    assert value_counts == {None: 2, 1: 1, 1001: 1, 2001: 1}
