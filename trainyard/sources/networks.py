"""Saved networks: one convolutional layer, global average pooling and a linear head."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from trainyard.functions import onnx_graph
from trainyard.functions.backbones import FILTER_PADDING, FILTER_SHAPE, FILTER_STRIDE

# Maximum number of head weights sent to tasks per group. A head over this limit is sent alone.
MAX_WEIGHTS_PER_GROUP = 1 << 16


@dataclass(frozen=True, eq=False)
class Network:
    """A saved convolutional network.

    ``filters`` has shape ``features x 3 x 7 x 7``; ``head`` has shape ``classes x (features + 1)``.
    """

    model_id: int | None
    model_tag: str
    filters: np.ndarray
    head: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> Network:
        weights = np.reshape(row["head_weights"], (len(row["head_bias"]), -1))
        filters = np.float32(row["conv_weights"]).reshape(-1, *FILTER_SHAPE)
        head = np.column_stack([weights, row["head_bias"]])
        return cls(row["model_id"], row["model_tag"], filters, head)

    def to_onnx(self) -> bytes:
        """Export an ONNX model that maps normalised ``images`` to ``logits`` and ``features``."""
        conv_attrs = {"strides": [FILTER_STRIDE] * 2, "pads": [FILTER_PADDING] * 4}
        weights = self.head[:, :-1]
        bias = self.head[:, -1]
        return onnx_graph.encode_model(
            nodes=[
                onnx_graph.encode_node(
                    "Conv", ["images", "filters"], "responses", **conv_attrs
                ),
                onnx_graph.encode_node("Relu", ["responses"], "active"),
                onnx_graph.encode_node("GlobalAveragePool", ["active"], "pooled"),
                onnx_graph.encode_node("Flatten", ["pooled"], "features"),
                onnx_graph.encode_node(
                    "Gemm", ["features", "weights", "bias"], "logits", transB=1
                ),
            ],
            constants={"filters": self.filters, "weights": weights, "bias": bias},
            inputs={"images": ["batch", FILTER_SHAPE[0], "height", "width"]},
            outputs={
                "logits": ["batch", len(bias)],
                "features": ["batch", len(self.filters)],
            },
        )


def load_latest_network(models_df: DataFrame) -> Network:
    """Load the network with the highest ``model_id`` from a table of saved models."""
    row = models_df.orderBy(desc("model_id")).first()
    if row is None:
        raise LookupError("there is no saved model")
    return Network.from_row(row)


def iter_network_groups(models_df: DataFrame) -> Iterator[list[Network]]:
    """Yield all saved networks in groups whose heads are small enough to send to every task.

    Each group requires one pass over the samples, so more models add passes, not larger tasks.
    """
    group, num_weights = [], 0
    for network in map(Network.from_row, models_df.toLocalIterator()):
        if group and num_weights + network.head.size > MAX_WEIGHTS_PER_GROUP:
            yield group
            group, num_weights = [], 0
        group.append(network)
        num_weights += network.head.size
    if group:
        yield group
