"""Validation, scoring and binary packing of labelled feature vectors."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from trainyard.functions.heads import head_logits
from trainyard.functions.logits import is_finite_vector, is_label
from trainyard.sources.networks import Network, iter_network_groups
from trainyard.tasks import (
    BatchFunction,
    merge_schemas,
    create_local_dataframe,
    map_batches,
)

_SCORE_SCHEMA = "model_id long, sample_id long, logits array<double>"


class SampleBlock(NamedTuple):
    """A batch of samples as arrays: a ``samples x width`` float64 feature matrix and its labels."""

    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, num_features: int) -> SampleBlock:
        """Unpack a batch of valid rows produced by ``pack_features``."""
        if not batch.num_rows:
            return cls(np.empty((0, num_features)), np.empty(0, int))
        # Copy the array so that the data of a sliced batch starts at buffer offset 0.
        vectors = pa.concat_arrays([batch["vector"]])
        itemsize = len(vectors[0].as_py()) // num_features
        values = np.frombuffer(
            vectors.buffers()[-1], f"f{itemsize}", batch.num_rows * num_features
        )
        return cls(
            values.reshape(-1, num_features).astype(np.float64),
            batch["label"].to_numpy(),
        )


def get_validation_error(num_classes: int, num_features: int) -> Column:
    """Return the name of the invalid field, ``label`` or ``features``, or null for a valid sample."""
    return when(~is_label("label", num_classes), "label").when(
        ~is_finite_vector("features", num_features), "features"
    )


def filter_valid_samples(
    samples: DataFrame, num_classes: int, num_features: int
) -> DataFrame:
    """Return the samples with a valid label and exactly ``num_features`` finite features."""
    return samples.filter(get_validation_error(num_classes, num_features).isNull())


def score(samples: DataFrame, models: DataFrame, num_features: int) -> DataFrame:
    """Compute ``logits`` for each ``sample_id`` with each saved head; null for invalid features."""
    valid_features = when(is_finite_vector("features", num_features), col("features"))
    inputs = samples.select("sample_id", valid_features.alias("features"))
    group_scores = [
        map_batches(inputs, _make_scorer(networks), _SCORE_SCHEMA)
        for networks in iter_network_groups(models)
    ]
    if not group_scores:
        return create_local_dataframe(samples.sparkSession, [], _SCORE_SCHEMA)
    return functools.reduce(DataFrame.unionByName, group_scores)


def pack_features(samples: DataFrame) -> DataFrame:
    """Replace the ``features`` array with a binary ``vector`` column; null elements become NaN.

    Spark stores, shuffles and serializes arrays element by element, but binary values as a single
    buffer. Packing makes subsequent reads of the samples several times faster.
    """
    passthrough_schema = samples.drop("features").schema

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy(zero_copy_only=False)
            values = values if values.dtype == np.float32 else values.astype(np.float64)
            lengths = batch["features"].value_lengths().fill_null(0).to_numpy()
            offsets = np.int32(np.r_[0, np.cumsum(lengths)] * values.itemsize)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            vectors = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
            yield batch.select(passthrough_schema.names).append_column(
                "vector", vectors
            )

    return map_batches(
        samples, pack_batches, merge_schemas(passthrough_schema, "vector binary")
    )


def _make_scorer(networks: Sequence[Network]) -> BatchFunction:
    heads = {network.model_id: network.head for network in networks}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().astype(np.float64)
            is_invalid = batch["features"].is_null()
            cumulative_valid = np.r_[
                0, np.cumsum(~is_invalid.to_numpy(zero_copy_only=False))
            ]
            for model_id, head in heads.items():
                logits = head_logits(head, values.reshape(-1, head.shape[1] - 1))
                offsets = np.int32(cumulative_valid * len(head))
                yield pa.record_batch(
                    {
                        "model_id": np.full(batch.num_rows, model_id),
                        "sample_id": batch["sample_id"],
                        "logits": pa.ListArray.from_arrays(
                            offsets, logits.ravel(), mask=is_invalid
                        ),
                    }
                )

    return score_batches
