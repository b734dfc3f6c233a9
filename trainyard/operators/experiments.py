"""Comparing the tracked runs of an experiment by quality and by speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from trainyard.operators.joins import join_lookup
from trainyard.operators.ranking import with_position
from trainyard.scratch import materialize


def compare_runs(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Add each run's last and best epoch, and its ``place`` in its experiment by best accuracy.

    ``history`` has ``val_loss`` and ``val_acc`` per ``run_id`` and ``epoch``. The earliest epoch
    and the smaller run id win ties. A run that was never measured keeps nulls and takes no place.
    """
    per_run = (
        history.filter(col("val_acc").isNotNull())
        .groupBy("run_id")
        .agg(
            F.max("epoch").alias("last_epoch"),
            max_by("val_loss", "epoch").alias("last_val_loss"),
            max_by("val_acc", "epoch").alias("last_val_acc"),
            min_by("epoch", struct(-col("val_acc"), "epoch")).alias("best_epoch"),
            F.max("val_acc").alias("best_val_acc"),
        )
    )
    best_first = [col("best_val_acc").desc_nulls_last(), "run_id"]
    ranked = with_position(
        runs.join(per_run, "run_id", "left"), best_first, ["experiment_id"]
    )
    place = when(col("best_val_acc").isNotNull(), col("pos") + 1).cast("int")
    return ranked.withColumn("place", place).drop("pos", "group_rows")


def scaling_report(runs: DataFrame) -> DataFrame:
    """Time per epoch of each finished run, against its experiment's first single-worker run.

    ``efficiency`` is the speed-up per worker; 1 means that more workers cost nothing.
    """
    seconds = (unix_micros("ended_at") - unix_micros("started_at")) / 1e6
    timed = runs.filter(
        (col("run_status") == "FINISHED")
        & (col("ended_at") > col("started_at"))
        & (col("workers") > 0)
        & (col("max_epochs") > 0)
    ).withColumn("seconds_per_epoch", seconds / col("max_epochs"))
    baselines = (
        timed.filter(col("workers") == 1)
        .groupBy("experiment_id")
        .agg(
            F.min(struct("started_at", "run_id", "seconds_per_epoch")).alias("baseline")
        )
    )
    speedup = col("baseline.seconds_per_epoch") / col("seconds_per_epoch")
    return join_lookup(timed, baselines, ["experiment_id"]).select(
        "run_id",
        "experiment_id",
        "workers",
        "seconds_per_epoch",
        col("baseline.run_id").alias("baseline_run_id"),
        speedup.alias("speedup"),
        (speedup / col("workers")).alias("efficiency"),
    )


def rank_saved_runs(saved: DataFrame, experiment: str) -> DataFrame:
    """Both reports for one experiment, from the rows of ``RunStore.runs`` alone.

    Equally accurate runs are placed by fewer ``workers``, and then by the smaller ``batch_size``.
    """
    workers, batch_size, epochs = (
        try_element_at("params", lit(name)).try_cast("int").alias(name)
        for name in ("workers", "batch_size", "epochs")
    )
    runs = materialize(
        saved.filter(col("experiment") == experiment).select(
            struct(workers, batch_size, "run_name").alias("run_id"),
            col("experiment").alias("experiment_id"),
            when(col("finished"), "FINISHED").otherwise("RUNNING").alias("run_status"),
            workers,
            batch_size,
            epochs.alias("max_epochs"),
            "run_name",
            "started_at",
            "ended_at",
            "history",
        )
    )
    compared = compare_runs(
        runs.drop("history"), runs.select("run_id", inline("history"))
    )
    speeds = scaling_report(runs).select(
        "run_id", "seconds_per_epoch", "speedup", "efficiency"
    )
    ranked = compared.join(speeds, "run_id", "left").drop("run_id", "experiment_id")
    return ranked.withColumnRenamed("max_epochs", "epochs")
