"""Distributed computation of loss, accuracy and gradients for linear heads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from trainyard.functions.heads import gradient_sum, head_logits, losses_and_residuals
from trainyard.operators.features import SampleBlock, pack_features
from trainyard.operators.sums import sum_partitions
from trainyard.sources.networks import Network, iter_network_groups
from trainyard.tasks import create_local_dataframe

# Fraction of the mean feature variance added to the covariance diagonal before inversion.
_SHRINKAGE = 0.01


@dataclass(frozen=True, eq=False)
class HeadMetrics:
    """Metrics for one head on a set of samples. The means are ``None`` if there are no samples."""

    samples: int
    loss: float | None
    accuracy: float | None
    gradient: np.ndarray | None


def evaluate_heads(
    packed: DataFrame, heads: np.ndarray
) -> tuple[list[HeadMetrics], list[HeadMetrics]]:
    """Return the training and held-out metrics for each of the stacked ``heads``.

    ``packed`` holds valid rows from ``pack_features`` with an ``is_train`` column. All heads and
    both splits are evaluated in one pass. Tasks return only partial sums, so the result does not
    depend on how the samples are partitioned.
    """
    num_heads = len(heads)
    num_params = heads[0].size
    num_features = heads.shape[-1] - 1

    def sum_metrics(block: SampleBlock) -> np.ndarray:
        logits = head_logits(heads, block.features)
        losses, residuals = losses_and_residuals(logits, block.labels)
        is_correct = logits.argmax(axis=-1) == block.labels
        gradients = gradient_sum(residuals, block.features).reshape(
            num_heads, num_params
        )
        sample_counts = np.full(num_heads, len(block.labels))
        return np.column_stack(
            [sample_counts, losses.sum(axis=-1), is_correct.sum(axis=-1), gradients]
        )

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            splits = batch.filter(batch["is_train"]), batch.filter(
                pc.invert(batch["is_train"])
            )
            yield np.stack(
                [sum_metrics(SampleBlock.of(split, num_features)) for split in splits]
            )

    def average_metrics(sums: np.ndarray) -> HeadMetrics:
        if not (num_samples := int(sums[0])):
            return HeadMetrics(0, None, None, None)
        loss, accuracy = (sums[1:3] / num_samples).tolist()
        return HeadMetrics(
            num_samples, loss, accuracy, sums[3:].reshape(heads[0].shape) / num_samples
        )

    train_sums, holdout_sums = sum_partitions(
        packed, compute_partial_sums, (2, num_heads, 3 + num_params)
    )
    return [*map(average_metrics, train_sums)], [*map(average_metrics, holdout_sums)]


def compute_batch_gradient(
    batch: DataFrame, models: DataFrame, num_features: int
) -> DataFrame:
    """Compute each saved head's mean ``gradient`` on valid samples; the last ``dim`` is the bias."""
    rows = (
        {"model_id": network.model_id, "class_id": class_id, "gradient": gradient}
        for network, metrics in _evaluate_models(batch, models, num_features)
        if metrics.samples
        for class_id, gradient in enumerate(metrics.gradient)
    )
    schema = "model_id long, class_id int, gradient array<double>"
    return create_local_dataframe(batch.sparkSession, rows, schema).select(
        "model_id", "class_id", posexplode("gradient").alias("dim", "gradient")
    )


def rank_models(samples: DataFrame, models: DataFrame, num_features: int) -> DataFrame:
    """Compute each saved head's loss, accuracy and rank by accuracy (``place``) on valid samples."""
    results = [
        {
            "model_id": network.model_id,
            "model_tag": network.model_tag,
            "samples": metrics.samples,
            "val_loss": metrics.loss,
            "val_acc": metrics.accuracy,
        }
        for network, metrics in _evaluate_models(samples, models, num_features)
    ]
    results.sort(key=lambda result: (-(result["val_acc"] or 0), result["model_id"]))
    return create_local_dataframe(
        samples.sparkSession,
        ({**result, "place": rank} for rank, result in enumerate(results, 1)),
        "model_id long, model_tag string, samples long, val_loss double, val_acc double, place int",
    )


def fit_lda_head(packed: DataFrame, num_classes: int, num_features: int) -> np.ndarray:
    """Fit a head in closed form with linear discriminant analysis, in one pass over packed samples.

    Pooled features are strongly correlated, so a few epochs of Adam make little progress from zero
    weights. Initialised from this solution, training only needs to fine-tune them.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            features, labels = SampleBlock.of(batch, num_features)
            features_with_bias = np.column_stack([features, np.ones(len(labels))])
            class_sums = np.zeros((num_classes, num_features + 1))
            np.add.at(class_sums, labels, features_with_bias)
            yield np.vstack([class_sums, features.T @ features_with_bias])

    labelled = packed.select("vector", "label")
    moments = sum_partitions(
        labelled,
        compute_partial_moments,
        (num_classes + num_features, num_features + 1),
    )
    sums = moments[:num_classes, :-1]
    counts = moments[:num_classes, -1]
    gram = moments[num_classes:, :-1]
    if not gram.any():
        return np.zeros((num_classes, num_features + 1))
    means = sums / np.maximum(counts, 1)[:, None]
    covariance = (gram - means.T @ sums) / counts.sum()
    # The second term keeps the matrix invertible even if the within-class variance is zero.
    ridge = (
        _SHRINKAGE * np.trace(covariance) + 1e-6 * np.trace(gram) / counts.sum()
    ) / num_features
    weights = np.linalg.solve(covariance + ridge * np.eye(num_features), means.T).T
    priors = (counts + 1e-6) / counts.sum()
    return np.column_stack(
        [weights, np.log(priors) - (weights * means).sum(axis=1) / 2]
    )


def _evaluate_models(
    samples: DataFrame, models: DataFrame, num_features: int
) -> Iterator[tuple[Network, HeadMetrics]]:
    packed = pack_features(
        samples.select("features", "label", lit(True).alias("is_train"))
    )
    for networks in iter_network_groups(models):
        metrics, _ = evaluate_heads(
            packed, np.stack([network.head for network in networks])
        )
        yield from zip(networks, metrics)
