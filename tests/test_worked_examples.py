"""Check table queries against hand-computed results."""

import math

from tests.builders import timestamp_at
from tests.support import approx_row, collect_rows, write_tables
from trainyard.plans import copies, runs

# The logits give a softmax probability of 1/2 to the predicted class and 1/18 to each other class.
HIT, MISS = math.log(2), math.log(18)


def output(record_id, run_id, epoch, worker, sample_id, label, predicted):
    logits = [math.log(9) * (index == predicted) for index in range(10)]
    return record_id, run_id, epoch, worker, sample_id, label, logits, timestamp_at(0)


OUTPUTS = [
    output(1, 1, 0, 0, 10, 3, 3),
    output(2, 1, 1, 0, 10, 3, 3),
    output(3, 1, 1, 0, 11, 3, 3),
    output(4, 1, 1, 1, 12, 5, 5),
    # The second worker rescores the first sample as padding and misclassifies it.
    output(5, 1, 1, 1, 10, 3, 4),
    output(5, 1, 1, 1, 10, 3, 4),
    # The only sample in the last epoch is superseded by an invalid row.
    output(6, 1, 2, 0, 10, 3, 3),
    output(7, 1, 2, 1, 10, None, 3),
    output(8, 2, 0, 0, 10, 3, 3),
    output(9, 2, 1, 0, 10, 3, 3),
]


def run(run_id, experiment_id, workers, epochs, status, start, end):
    return (
        run_id,
        experiment_id,
        "name",
        None,
        workers,
        32,
        32,
        epochs,
        status,
        timestamp_at(start),
        timestamp_at(end),
    )


RUNS = [
    run(1, 7, 1, 3, "FINISHED", 5, 11),
    run(2, 7, 1, 2, "FINISHED", 1, 7),
    run(3, 7, 4, 3, "FINISHED", 20, 23),
    run(4, 7, 1, 3, "FAILED", 0, 1),
    run(5, 8, 2, 1, "FINISHED", 0, 1),
    run(6, 8, 1, 1, "FINISHED", 2, 2),
]


def assert_rows(df, expected):
    actual = sorted(
        collect_rows(df), key=lambda row: [str(value) for value in row.values()]
    )
    assert actual == [
        approx_row(dict(zip(df.columns, row, strict=True))) for row in expected
    ]


def test_sync_backlog(spark, tmp_path):
    checkpoints = enumerate(["s3a://b/c", " ", None], 1)
    jobs = [
        (job_id, "s3a://b/s/", "s3a://b/d/", path, None, None)
        for job_id, path in checkpoints
    ]
    files = [("same", 1, 50), ("edited", 20, 50), ("new", 300, 50), ("new", 300, 50)]
    files += [("undated", 4000, None), ("folder/", 0, None)]
    records = [
        ("same", "49", 0),
        ("same", "50", 1),
        ("edited", "50", 0),
        ("edited", "51", 0),
    ]
    records += [("undated", "", 0), ("gone", "1", 0), ("gone", "2", 1)]
    tables = write_tables(
        tmp_path,
        copy_jobs=jobs,
        store_listing=[
            (job_id, *file, timestamp_at(0)) for job_id in (1, 2, 9) for file in files
        ],
        copy_ledger=[
            (job_id, *record, timestamp_at(minute))
            for job_id in (1, 2)
            for *record, minute in records
        ],
    )
    expected = [(1, 1, 2, 1, 4320, 1), (2, 4, 0, 0, 4321, 0), (3, 0, 0, 0, 0, 0)]
    assert_rows(copies.sync_backlog(spark, tables), expected)


def test_plan_delete(spark, tmp_path):
    small_files = [f"r/f{index:03d}" for index in range(500)]
    sizes = {
        "r/a/": 0,
        "r/a/b/c/": 0,
        "r/big": 102_400,
        **dict.fromkeys(small_files, 102_399),
    }
    listing = [(1, *entry, 0, timestamp_at(0)) for entry in sizes.items()] + [
        (2, "r/a/", 0, 0, timestamp_at(0))
    ] * 2
    expected = [(1, "r/a/", 3, 0), (1, "r/a/b/c/", 1, 0), (1, "r/big", 0, 1)]
    expected += [*((1, path, 0, 0) for path in small_files), (2, "r/a/", 1, 0)]
    assert_rows(
        copies.plan_delete(spark, write_tables(tmp_path, store_listing=listing)),
        expected,
    )


def test_worker_metrics(spark, tmp_path):
    expected = [
        (1, 0, 0, 1, HIT, 1.0, 1.0),
        (1, 1, 0, 2, HIT, 1.0, 2 / 3),
        (1, 1, 1, 2, (HIT + MISS) / 2, 0.5, 2 / 3),
        (1, 2, 0, 1, HIT, 1.0, None),
        (2, 0, 0, 1, HIT, 1.0, 1.0),
        (2, 1, 0, 1, HIT, 1.0, 1.0),
    ]
    assert_rows(
        runs.worker_metrics(spark, write_tables(tmp_path, validation_outputs=OUTPUTS)),
        expected,
    )


def test_confusion_counts(spark, tmp_path):
    counts_df = runs.confusion_counts(
        spark, write_tables(tmp_path, validation_outputs=OUTPUTS)
    )
    expected = [
        (1, 3, 3, 1, 1, 0.5),
        (1, 3, 4, 1, 1, 0.5),
        (1, 5, 5, 1, 1, 1.0),
        (2, 3, 3, 1, 1, 1.0),
    ]
    assert_rows(counts_df, expected)


def test_compare_runs(spark, tmp_path):
    tables = write_tables(tmp_path, validation_outputs=OUTPUTS, training_runs=RUNS[:3])
    expected = [
        (1, 7, "name", 1, (2 * HIT + MISS) / 3, 2 / 3, 0, 1.0, 1),
        (2, 7, "name", 1, HIT, 1.0, 0, 1.0, 2),
        (3, 7, "name", *[None] * 6),
    ]
    assert_rows(runs.compare_runs(spark, tables), expected)


def test_scaling_report(spark, tmp_path):
    expected = [
        (1, 7, 1, 120.0, 2, 1.5, 1.5),
        (2, 7, 1, 180.0, 2, 1.0, 1.0),
        (3, 7, 4, 60.0, 2, 3.0, 0.75),
        (5, 8, 2, 60.0, None, None, None),
    ]
    assert_rows(
        runs.scaling_report(spark, write_tables(tmp_path, training_runs=RUNS)), expected
    )
