"""Queries that order, shard, batch and score a table of feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    element_at,
    inline,
    lit,
    size,
    transform,
)

from trainyard.operators import features, gradients, sharding
from trainyard.scratch import materialize
from trainyard.sources.tables import (
    CLASS_COUNT,
    FEATURE_COUNT,
    SPLITS,
    load_distinct_samples,
    load_table,
)

EPOCHS = range(3)
WORKERS = 8


def _load_valid_samples(
    spark: SparkSession, tables_dir: str, *splits: str
) -> DataFrame:
    return features.filter_valid_samples(
        load_distinct_samples(spark, tables_dir, *splits), CLASS_COUNT, FEATURE_COUNT
    )


_SAMPLE_CTES = """samples AS (
    SELECT sample_id, split, label,
           CASE WHEN len(features) = 64 AND len(list_filter(features, lambda v: isfinite(v))) = 64
                THEN features::DOUBLE[] END AS x
    FROM sample_features
    QUALIFY row_number() OVER (PARTITION BY sample_id) = 1
),
usable AS (SELECT * FROM samples WHERE x IS NOT NULL AND label BETWEEN 0 AND 9),
heads AS (SELECT list(struct_pack(model_id, head_weights, head_bias)) FROM saved_models)"""

_UNNEST_MODELS_SQL = "unnest((FROM heads), max_depth := 2)"

_LOGITS_SQL = """list_transform(range(10), lambda k: head_bias[k + 1]::DOUBLE
    + list_sum(list_transform(x, lambda v, j: v * head_weights[64 * k + j])))"""


def epoch_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sample's position per epoch: shuffled for training, fixed for validation."""
    samples = load_distinct_samples(spark, tables_dir, *SPLITS).drop("features")
    ordered = sharding.with_validation_order(samples, "sample_id", ["split"])
    positions = sharding.repeat_per_epoch(ordered, EPOCHS).select(
        "epoch", "sample_id", "split", col("pos").alias("sorted_pos")
    )
    train = sharding.with_shuffled_order(
        positions.filter(col("split") == "train"), "sample_id"
    )
    val = positions.filter(col("split") == "val").withColumn("pos", col("sorted_pos"))
    return train.drop("group_rows").unionByName(val)


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each split's ordered samples to workers round-robin, padding shards to equal size."""
    samples = load_distinct_samples(spark, tables_dir, *SPLITS).drop("features")
    sharded = sharding.assign_shards(
        sharding.with_validation_order(samples, "sample_id", ["split"]), WORKERS
    )
    return sharded.select("split", "pos", "sample_id", "shard", "shard_pos", "is_pad")


ASSIGN_SHARDS_SQL = f"""
WITH {_SAMPLE_CTES},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY label NULLS LAST, sample_id) - 1 AS i
    FROM samples WHERE split IN ('train', 'val')
),
slots AS (
    SELECT split, count(*) AS n, unnest(range((count(*) + 7) // 8 * 8)) AS pos
    FROM ordered GROUP BY split
)
SELECT s.split, pos, sample_id, (pos % 8)::INT AS shard, pos // 8 AS shard_pos, pos >= n AS is_pad
FROM slots s JOIN ordered o ON o.split = s.split AND o.i = s.pos % s.n
"""


def make_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack each split's valid samples into batches and return summary statistics per batch."""
    ordered = sharding.with_validation_order(
        _load_valid_samples(spark, tables_dir, *SPLITS), "sample_id", ["split"]
    )
    batches = sharding.stack_batches(
        sharding.assign_batches(ordered), ["sample_id", "label", "features"], ["split"]
    )

    def l1_norm(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + F.abs(x))

    weighted_norms = transform(
        "features", lambda vector, index: l1_norm(vector) * (index + 1)
    )
    return batches.select(
        "split",
        "batch_id",
        size("sample_id").alias("samples"),
        element_at("sample_id", 1).alias("first_sample_id"),
        element_at("sample_id", -1).alias("last_sample_id"),
        l1_norm("label").cast("long").alias("label_sum"),
        l1_norm(weighted_norms).alias("weighted_sum"),
    )


MAKE_BATCHES_SQL = f"""
WITH {_SAMPLE_CTES},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY label, sample_id) - 1 AS pos
    FROM usable WHERE split IN ('train', 'val')
)
SELECT split, pos // 32 AS batch_id, count(*)::INT AS samples,
       arg_min(sample_id, pos) AS first_sample_id, arg_max(sample_id, pos) AS last_sample_id,
       sum(label)::BIGINT AS label_sum,
       sum(list_sum(list_transform(x, lambda v: abs(v))) * (pos % 32 + 1)) AS weighted_sum
FROM ordered GROUP BY split, batch_id
"""


def sharded_train_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build per-worker batches for data-parallel epochs and list the samples in each batch."""
    samples = materialize(_load_valid_samples(spark, tables_dir, "train").drop("split"))
    epoch_plan = sharding.plan_epochs(
        samples.select("sample_id"), "sample_id", EPOCHS, workers=WORKERS
    )
    planned_samples = epoch_plan.join(samples, "sample_id")
    batches = sharding.build_worker_batches(
        planned_samples, ["pos", "is_pad", "sample_id", "label", "features"]
    )
    sample_columns = inline(arrays_zip("pos", "is_pad", "sample_id", "label"))
    exploded = batches.select("epoch", "shard", "batch_id", sample_columns)
    return exploded.select(
        "epoch", "pos", "shard", "batch_id", "is_pad", "sample_id", "label"
    )


def score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the logits of every sample with each saved model's head."""
    samples = load_table(spark, tables_dir, "sample_features").dropDuplicates(
        ["sample_id"]
    )
    scores = features.score(
        samples, load_table(spark, tables_dir, "saved_models"), FEATURE_COUNT
    )
    logits = (
        col("logits")[index].alias(f"logit_{index}") for index in range(CLASS_COUNT)
    )
    return scores.select("model_id", "sample_id", *logits)


SCORE_SQL = f"""
WITH {_SAMPLE_CTES},
scored AS (SELECT model_id, sample_id, {_LOGITS_SQL} AS z FROM (SELECT *, {_UNNEST_MODELS_SQL} FROM samples))
SELECT model_id, sample_id, {", ".join(f"z[{k + 1}] AS logit_{k}" for k in range(CLASS_COUNT))}
FROM scored
"""


def batch_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each saved head's full-batch mean loss gradient on the valid training samples."""
    models = load_table(spark, tables_dir, "saved_models")
    return gradients.compute_batch_gradient(
        _load_valid_samples(spark, tables_dir, "train"), models, FEATURE_COUNT
    )


BATCH_GRADIENT_SQL = f"""
WITH {_SAMPLE_CTES},
scored AS (
    SELECT model_id, label, x, {_LOGITS_SQL} AS z, list_max(z) AS top
    FROM (SELECT *, {_UNNEST_MODELS_SQL} FROM usable WHERE split = 'train')
),
per_class AS (
    SELECT *, list_sum(list_transform(z, lambda v: exp(v - top))) AS total, unnest(range(10)) AS k
    FROM scored
),
per_weight AS (
    SELECT model_id, k, exp(z[k + 1] - top) / total - (label = k)::INT AS residual,
           unnest(range(65)) AS j, unnest(list_append(x, 1.0)) AS feature
    FROM per_class
)
SELECT model_id, k::INT AS class_id, j::INT AS dim, avg(residual * feature) AS gradient
FROM per_weight GROUP BY model_id, k, j
"""


def evaluate_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the saved models by accuracy on the valid samples of the validation split."""
    models = load_table(spark, tables_dir, "saved_models")
    return gradients.rank_models(
        _load_valid_samples(spark, tables_dir, "val"), models, FEATURE_COUNT
    )


EVALUATE_SAVED_MODELS_SQL = f"""
WITH {_SAMPLE_CTES},
scored AS (
    SELECT model_id, label, {_LOGITS_SQL} AS z, list_max(z) AS top
    FROM (SELECT *, {_UNNEST_MODELS_SQL} FROM usable WHERE split = 'val')
)
SELECT model_id, model_tag, count(label) AS samples,
       avg(ln(list_sum(list_transform(z, lambda v: exp(v - top)))) + top - z[label + 1])
           AS val_loss,
       avg((list_position(z, top) - 1 = label)::INT) AS val_acc,
       row_number() OVER (ORDER BY val_acc DESC, model_id)::INT AS place
FROM saved_models LEFT JOIN scored USING (model_id)
GROUP BY model_id, model_tag
"""
