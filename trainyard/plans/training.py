"""Queries that train linear heads on the table of feature vectors and return the saved results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trainyard.jobs import training
from trainyard.jobs.training import FeatureSet, Settings
from trainyard.operators.experiments import rank_saved_runs
from trainyard.plans.samples import WORKERS
from trainyard.scratch import create_scratch_folder
from trainyard.sources.runs import RunStore
from trainyard.sources.tables import (
    CLASS_COUNT,
    FEATURE_COUNT,
    SPLITS,
    load_distinct_samples,
    load_table,
)
from trainyard.tasks import create_local_dataframe

LONG_FULL_BATCH = Settings(epochs=15, batch_size=None)
SHORT_FULL_BATCH = Settings(epochs=3, batch_size=None)
# Worker count and batch size of each run in the sweep.
SWEEP = ((1, 32), (1, 64), (1, 128), (2, 64), (3, 64))

_SHAPE = (CLASS_COUNT, FEATURE_COUNT)
_EXPERIMENT = "batch-sizes"


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a new head with one full-batch update per epoch and return its history."""
    samples = load_distinct_samples(spark, tables_dir, *SPLITS)
    fit_result = training.fit_classifier(samples, *_SHAPE, LONG_FULL_BATCH)
    return fit_result.run.history_frame(spark).drop("steps")


def train_data_parallel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a head, averaging over one batch per worker each step, and return its saved history."""
    samples = load_distinct_samples(spark, tables_dir, *SPLITS)
    folder = create_scratch_folder(spark, "runs")
    training.fit_classifier(
        samples, *_SHAPE, Settings(workers=WORKERS), "data-parallel", folder
    )
    return (
        RunStore(spark, folder)
        .load("data-parallel")
        .history_frame(spark)
        .drop("train_loss")
    )


def _run_sweep(spark: SparkSession, tables_dir: str) -> RunStore:
    samples = load_distinct_samples(spark, tables_dir, *SPLITS)
    run_settings = [
        Settings(workers=workers, batch_size=batch_size)
        for workers, batch_size in SWEEP
    ]
    return training.sweep(
        samples,
        *_SHAPE,
        run_settings,
        create_scratch_folder(spark, "runs"),
        _EXPERIMENT,
    )


def batch_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a sweep over batch sizes and worker counts and return the saved histories."""
    histories = _run_sweep(spark, tables_dir).histories()
    param_columns = (
        col("params")[name].cast("int").alias(name)
        for name in ("workers", "batch_size")
    )
    return histories.select(*param_columns, "epoch", "steps", "val_loss", "val_acc")


def rank_sweep_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sweep and rank its runs by accuracy, reporting speedup and parallel efficiency."""
    ranked = rank_saved_runs(_run_sweep(spark, tables_dir).runs(), _EXPERIMENT)
    metric_columns = (
        "last_val_loss",
        "last_val_acc",
        "best_epoch",
        "best_val_acc",
        "place",
    )
    timing_columns = (
        "started_at",
        "ended_at",
        "seconds_per_epoch",
        "speedup",
        "efficiency",
    )
    return ranked.select(
        "workers", "batch_size", "epochs", *metric_columns, *timing_columns
    )


def fine_tune_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fine-tune each saved model's head and return baseline and per-epoch validation metrics."""
    samples = load_distinct_samples(spark, tables_dir, *SPLITS)
    models = load_table(spark, tables_dir, "saved_models")
    store = training.fine_tune_heads(
        samples, models, *_SHAPE, create_scratch_folder(spark, "runs")
    )
    return store.histories().select(
        col("params")["model_id"].cast("long").alias("model_id"),
        (col("epoch") + 1).alias("epochs_done"),
        "val_loss",
        "val_acc",
    )


def resume_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a training run after seven epochs, resume it and return the saved weights."""
    samples = load_distinct_samples(spark, tables_dir, *SPLITS)
    folder = create_scratch_folder(spark, "runs")
    training.fit_classifier(
        samples, *_SHAPE, LONG_FULL_BATCH, "resumed", folder, stop_after=7
    )
    training.fit_classifier(
        samples, *_SHAPE, LONG_FULL_BATCH, "resumed", folder, resume=True
    )
    weights = RunStore(spark, folder).load("resumed").head.weights
    rows = (
        {"class_id": k, "dim": j, "weight": weight}
        for (k, j), weight in np.ndenumerate(weights)
    )
    return create_local_dataframe(spark, rows, "class_id int, dim int, weight double")


def save_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and reload a run, returning its parameters, logged metrics and recomputed metrics.

    The run is saved twice to simulate a job retry. Saving is idempotent, so only one copy is stored.
    """
    store = RunStore(spark, create_scratch_folder(spark, "runs"))
    with FeatureSet(
        load_distinct_samples(spark, tables_dir, *SPLITS), *_SHAPE
    ) as feature_set:
        initial_run = training.new_run("saved", SHORT_FULL_BATCH, *_SHAPE)
        epochs = training.train_epochs(feature_set, initial_run, SHORT_FULL_BATCH)
        trained_run = training.record_epochs(
            initial_run, epochs, SHORT_FULL_BATCH, store=None
        )
        store.save(trained_run)
        store.save(trained_run)
        run = store.load(trained_run.name)
        ((_, val_metrics),) = feature_set.measure([run.head.weights])

    evaluations = [
        ("metric", record.epoch, record.val_loss, record.val_acc)
        for record in run.history
    ]
    evaluations.append(
        ("reloaded", run.history[-1].epoch, val_metrics.loss, val_metrics.accuracy)
    )
    params = [
        {"kind": "param", "name": name, "epoch": -1, "text_value": run.params[name]}
        for name in ("model", "epochs", "learning_rate")
    ]
    metrics = [
        {"kind": kind, "name": name, "epoch": epoch, "number_value": value}
        for kind, epoch, loss, accuracy in evaluations
        for name, value in (("val_loss", loss), ("val_acc", accuracy))
    ]
    schema = (
        "kind string, name string, epoch int, text_value string, number_value double"
    )
    return create_local_dataframe(spark, params + metrics, schema)
