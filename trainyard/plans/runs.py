"""Queries on tracked training runs and the raw validation outputs logged by their workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trainyard.operators import experiments, metrics, sketches
from trainyard.sources.tables import CLASS_COUNT, load_table


def _load_validation_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "validation_outputs")


def _load_graded_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.grade(_load_validation_outputs(spark, tables_dir), CLASS_COUNT)


_GRADED_CTES = """checked AS (
    SELECT *,
           if(len(logits) = 10 AND len(list_filter(logits, lambda v: isfinite(v))) = 10,
              logits::DOUBLE[], NULL) AS z,
           if(label BETWEEN 0 AND 9, label, NULL) AS y
    FROM validation_outputs
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
graded AS (
    SELECT *, (list_position(z, top) - 1)::INT AS predicted, predicted = y AS correct,
           ln(list_sum(list_transform(z, lambda v: exp(v - top)))) + (top - z[y + 1]) AS loss
    FROM (SELECT *, list_max(z) AS top FROM checked)
),
kept AS (
    SELECT * FROM graded
    QUALIFY record_id = max(record_id) OVER (PARTITION BY run_id, epoch, sample_id)
),
history AS (
    SELECT run_id, epoch, count(loss) AS samples, count(*) - count(loss) AS skipped,
           avg(loss) AS val_loss, avg(correct::INT) AS val_acc
    FROM kept GROUP BY run_id, epoch
)"""


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each record's cross-entropy loss, or null if its label or logits are invalid."""
    losses_df = _load_graded_outputs(spark, tables_dir).select(
        "record_id", "label", "loss"
    )
    return losses_df.dropDuplicates(["record_id"])


CROSS_ENTROPY_SQL = f"WITH {_GRADED_CTES} SELECT record_id, label, loss FROM graded"


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's predicted class and whether it matches the label."""
    predictions_df = _load_graded_outputs(spark, tables_dir).select(
        "record_id", "predicted", "correct"
    )
    return predictions_df.dropDuplicates(["record_id"])


PREDICT_CLASS_SQL = (
    f"WITH {_GRADED_CTES} SELECT record_id, predicted, correct FROM graded"
)


def evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute validation loss and top-1 accuracy per run and epoch, counting each sample once."""
    return metrics.evaluate(_load_validation_outputs(spark, tables_dir), CLASS_COUNT)


EVALUATE_SQL = f"WITH {_GRADED_CTES} SELECT * FROM history"


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each run's last validated epoch."""
    return metrics.confusion_counts(
        _load_validation_outputs(spark, tables_dir), CLASS_COUNT
    )


CONFUSION_COUNTS_SQL = f"""
WITH {_GRADED_CTES},
latest AS (
    SELECT * FROM kept WHERE correct IS NOT NULL
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
)
SELECT run_id, label, predicted, epoch, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM latest GROUP BY run_id, label, predicted, epoch
"""


def worker_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-worker loss and accuracy alongside the overall accuracy across all workers."""
    return metrics.worker_metrics(
        _load_validation_outputs(spark, tables_dir), CLASS_COUNT
    )


WORKER_METRICS_SQL = f"""
WITH {_GRADED_CTES},
per_worker AS (
    SELECT * FROM graded
    QUALIFY record_id = max(record_id) OVER (PARTITION BY run_id, epoch, worker, sample_id)
)
SELECT run_id, epoch, worker, count(*) AS samples, avg(loss) AS worker_loss,
       avg(correct::INT) AS worker_acc, max(val_acc) AS overall_acc
FROM per_worker JOIN history USING (run_id, epoch)
WHERE correct IS NOT NULL
GROUP BY run_id, epoch, worker
"""


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's last and best validation results, and its rank within its experiment."""
    runs_df = load_table(spark, tables_dir, "training_runs")
    return experiments.compare_runs(
        runs_df.select("run_id", "experiment_id", "run_name"),
        evaluate(spark, tables_dir),
    )


COMPARE_RUNS_SQL = f"""
WITH {_GRADED_CTES},
results AS (
    SELECT run_id, max(epoch) AS last_epoch, arg_max(val_loss, epoch) AS last_val_loss,
           arg_max(val_acc, epoch) AS last_val_acc,
           first(epoch ORDER BY val_acc DESC, epoch) AS best_epoch, max(val_acc) AS best_val_acc
    FROM history WHERE samples > 0 GROUP BY run_id
)
SELECT run_id, experiment_id, run_name, last_epoch, last_val_loss, last_val_acc,
       best_epoch, best_val_acc,
       CASE WHEN best_val_acc IS NOT NULL THEN row_number() OVER (
           PARTITION BY experiment_id ORDER BY best_val_acc DESC NULLS LAST, run_id)
       END::INT AS place
FROM training_runs LEFT JOIN results USING (run_id)
"""


def scaling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report time per epoch, speedup and scaling efficiency for each finished run."""
    return experiments.scaling_report(load_table(spark, tables_dir, "training_runs"))


SCALING_REPORT_SQL = """
WITH timed AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 / max_epochs AS seconds_per_epoch
    FROM training_runs
    WHERE run_status = 'FINISHED' AND ended_at > started_at AND workers > 0 AND max_epochs > 0
),
baselines AS (
    SELECT * FROM timed WHERE workers = 1
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY started_at, run_id) = 1
)
SELECT t.run_id, experiment_id, t.workers, t.seconds_per_epoch, b.run_id AS baseline_run_id,
       b.seconds_per_epoch / t.seconds_per_epoch AS speedup, speedup / t.workers AS efficiency
FROM timed t LEFT JOIN baselines b USING (experiment_id)
"""


def approx_loss_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate loss quantiles per run and epoch, since a few outliers can dominate the mean."""
    valid_df = metrics.latest_grades(_load_graded_outputs(spark, tables_dir)).filter(
        col("loss").isNotNull()
    )
    return sketches.estimate_quantiles(
        valid_df,
        metrics.EPOCH_KEYS,
        "loss",
        {"p50_loss": 0.5, "p90_loss": 0.9, "p99_loss": 0.99},
        count("*").alias("samples"),
    )
