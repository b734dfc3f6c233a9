"""Trainable backbones: the layers of a network that precede its linear head."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Convolution filter shape (channels, height, width), stride and zero padding.
FILTER_SHAPE = (3, 7, 7)
FILTER_STRIDE = 2
FILTER_PADDING = 3

# Tile size in output positions, small enough for the matrix products to fit in the CPU cache.
_TILE_ROWS, _TILE_COLUMNS = 8, 56

BackwardFn = Callable[[np.ndarray], np.ndarray]
"""Maps the loss gradient w.r.t. a batch's features to the summed gradient w.r.t. the weights."""

ForwardFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, BackwardFn]]
"""Maps weights and a batch of tensors to ``samples x width`` features and their ``BackwardFn``."""

FeatureFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps weights and a batch of tensors to features, with no backward pass."""


def filter_bank(
    filters: np.ndarray, tensors: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Apply convolution, ReLU and global average pooling as a saved network's ``ForwardFn``.

    Each feature is the dot product of a filter and the mean patch, with inactive patches zeroed,
    so the mean patch is also the feature's gradient w.r.t. that filter.
    """
    weights = _flatten_filters(filters)
    derivatives = np.stack(
        [_mean_active_patch(weights, _extract_patches(tensor)) for tensor in tensors]
    )

    def backward(grad_features: np.ndarray) -> np.ndarray:
        channels, height, width = FILTER_SHAPE
        gradient = np.einsum("sf,swf->fw", grad_features, derivatives)
        return (
            gradient.reshape(-1, height, channels, width)
            .swapaxes(1, 2)
            .reshape(filters.shape)
        )

    return np.einsum("wf,swf->sf", weights, derivatives), backward


def filter_features(filters: np.ndarray, tensors: np.ndarray) -> np.ndarray:
    """Compute the ``filter_bank`` features without gradients, which halves the work."""
    weights = _flatten_filters(filters)
    return np.stack(
        [_mean_response(weights, _extract_patches(tensor)) for tensor in tensors]
    )


def _flatten_filters(filters: np.ndarray) -> np.ndarray:
    """Flatten to a ``weights x filters`` matrix, with weights in (row, channel, column) order."""
    flattened = (
        filters.reshape(-1, *FILTER_SHAPE).swapaxes(1, 2).reshape(len(filters), -1)
    )
    return np.ascontiguousarray(flattened.T, np.float32)


def _extract_patches(tensor: np.ndarray) -> np.ndarray:
    """Return the patch at each filter position (im2col), shaped ``rows x weights x columns``."""
    channels, height, width = FILTER_SHAPE
    padding = (FILTER_PADDING, FILTER_PADDING)
    padded = np.pad(tensor, ((0, 0), padding, padding))
    # Lay out the data by image row so that each output row's patches form one contiguous block,
    # and the blocks of adjacent rows can share memory.
    windows = sliding_window_view(padded, width, axis=2)[:, :, ::FILTER_STRIDE]
    flat_windows = windows.transpose(1, 0, 3, 2).reshape(-1, windows.shape[2])
    blocks = sliding_window_view(flat_windows, height * channels * width, axis=0)
    return blocks[:: FILTER_STRIDE * channels * width].mT


def _iter_tiles(patches: np.ndarray) -> Iterator[np.ndarray]:
    for top in range(0, len(patches), _TILE_ROWS):
        for left in range(0, patches.shape[2], _TILE_COLUMNS):
            yield patches[top : top + _TILE_ROWS, :, left : left + _TILE_COLUMNS]


def _mean_active_patch(weights: np.ndarray, patches: np.ndarray) -> np.ndarray:
    total = np.zeros(weights.shape)
    for tile in _iter_tiles(patches):
        total += (tile @ (tile.mT @ weights > 0).astype(np.float32)).sum(axis=0)
    return total / patches[:, 0].size


def _mean_response(weights: np.ndarray, patches: np.ndarray) -> np.ndarray:
    total = np.zeros(weights.shape[1])
    for tile in _iter_tiles(patches):
        activations = np.maximum(tile.mT @ weights, 0).reshape(-1, len(total))
        total += np.ones(len(activations), np.float32) @ activations
    return total / patches[:, 0].size
