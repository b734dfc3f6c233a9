"""Incrementally update validation metrics from a stream of worker scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct, try_divide
from pyspark.sql.streaming import StreamingQuery

from trainyard.operators import metrics
from trainyard.sources.keyed_table import KeyedTable
from trainyard.storage import Location, PathLike
from trainyard.streaming.base import Schedule

_EPOCH = list(metrics.EPOCH_KEYS)
_SAMPLE = list(metrics.SAMPLE_KEYS)
_HISTORY_SCHEMA = "run_id long, epoch int, samples long, skipped long, val_loss double, val_acc double"
_GRADE_SCHEMA = "run_id long, epoch int, sample_id long, record_id long, loss double, correct boolean"

# Losses are summed exactly, as digits in base 2^48. In a floating-point sum, retracting a very
# large loss would not recover the smaller losses already lost to rounding.
_LOSS_DIGIT_BASE = 2.0**48
_LOSS_DIGIT_SCALES = {
    f"loss_digit_{position}": _LOSS_DIGIT_BASE ** (position - 2)
    for position in range(5)
}
_COUNT_COLUMNS = ("samples", "skipped", "hits")
_SUMS_SCHEMA = ", ".join(
    [
        _HISTORY_SCHEMA,
        "hits long, grades_version long",
        *(f"{name} decimal(38)" for name in _LOSS_DIGIT_SCALES),
    ]
)


def get_history_table(spark: SparkSession, folder: PathLike) -> KeyedTable:
    """Return the table of metrics per run and epoch that ``stream_evaluate`` keeps in ``folder``."""
    return KeyedTable(spark, Location.of(folder) / "history", _HISTORY_SCHEMA, _EPOCH)


def stream_evaluate(
    outputs_df: DataFrame, num_classes: int, folder: PathLike, schedule: Schedule
) -> StreamingQuery:
    """Upsert the loss and accuracy of every run and epoch for which new scores arrive."""
    graded_df = metrics.grade(outputs_df, num_classes)
    return schedule.for_each_batch(
        graded_df, lambda batch_df: upsert_grades(batch_df, folder)
    )


def upsert_grades(graded_df: DataFrame, folder: PathLike) -> None:
    """Upsert the latest grades and apply the deltas (new minus old) to each affected epoch's sums.

    Sums are written first and record the grades table version they were computed from. If a batch
    is replayed after a failure between the two writes, that version prevents double counting.
    """
    spark = graded_df.sparkSession
    root = Location.of(folder)
    sums_table = KeyedTable(spark, root / "history", _SUMS_SCHEMA, _EPOCH)
    grades_table = KeyedTable(spark, root / "grades", _GRADE_SCHEMA, _SAMPLE)
    incoming_df = metrics.latest_grades(graded_df)
    grade = struct("record_id", "loss", "correct")
    existing_df = grades_table.read(wanted=incoming_df).select(
        *_SAMPLE, grade.alias("old")
    )
    changes_df = incoming_df.select(*_SAMPLE, grade.alias("new")).join(
        existing_df, _SAMPLE, "left"
    )
    changes_df = changes_df.filter(
        "old IS NULL OR new.record_id > old.record_id"
    ).persist()
    try:
        if not changes_df.isEmpty():
            previous_sums_df = sums_table.read(
                wanted=changes_df.select(_EPOCH).distinct()
            )
            sums_table.upsert(
                _apply_sum_deltas(
                    previous_sums_df, changes_df, grades_table.version()
                ).select(sums_table.schema.names)
            )
            grades_table.upsert(changes_df.select(*_SAMPLE, "new.*"))
    finally:
        changes_df.unpersist()


def _apply_sum_deltas(
    previous_sums_df: DataFrame, changes_df: DataFrame, grades_version: int
) -> DataFrame:
    new_terms = _get_sum_terms(col("new"))
    old_terms = _get_sum_terms(col("old"))
    deltas_df = changes_df.select(
        *_EPOCH,
        *((new_terms[name] - old_terms[name]).alias(name) for name in new_terms),
    )
    by_epoch = deltas_df.unionByName(
        previous_sums_df, allowMissingColumns=True
    ).groupBy(_EPOCH)
    already_applied = (
        F.max("grades_version").eqNullSafe(grades_version).alias("is_added")
    )
    total_loss = sum(
        col(name).cast("double") * scale for name, scale in _LOSS_DIGIT_SCALES.items()
    )
    result_columns = {
        "val_loss": try_divide(total_loss, "samples"),
        "val_acc": try_divide("hits", "samples"),
        "grades_version": lit(grades_version).cast("long"),
    }
    updated_sums_df = by_epoch.agg(
        already_applied, *(F.sum(name).alias(name) for name in new_terms)
    )
    return updated_sums_df.filter(~col("is_added")).withColumns(result_columns)


def _get_sum_terms(grade: Column) -> dict[str, Column]:
    """Return a grade's contribution to each sum. A null grade contributes zero."""
    correct = grade["correct"]
    loss = coalesce(grade["loss"], lit(0.0))
    flags = (
        correct.isNotNull(),
        grade.isNotNull() & correct.isNull(),
        correct.eqNullSafe(True),
    )
    counts = {name: flag.cast("long") for name, flag in zip(_COUNT_COLUMNS, flags)}
    return counts | {
        name: floor(loss / scale % _LOSS_DIGIT_BASE)
        for name, scale in _LOSS_DIGIT_SCALES.items()
    }
