"""Brute-force reference implementations used to verify job output in tests."""

import math
from fractions import Fraction

import numpy as np


def next_fit_bins(sizes, max_paths, max_bytes):
    """Return the next-fit bin index for each size. Expects sizes in ascending order."""
    padded_sizes = [(size // 102400 + 1) * 102400 for size in sizes]
    capacity = math.inf if max_bytes == 0 else max(padded_sizes)
    capacity = min(capacity, max_bytes) if max_bytes > 0 else capacity
    bin_ids, current_bin, bin_id = [], [], 0
    for padded_size in padded_sizes:
        if sum(current_bin) + padded_size > capacity or 0 < max_paths <= len(
            current_bin
        ):
            current_bin, bin_id = [], bin_id + 1
        current_bin.append(padded_size)
        bin_ids.append(bin_id)
    return bin_ids


def resize_exact(image, height, width):
    """Resize an image with antialiased bilinear interpolation in exact rational arithmetic."""

    def compute_weights(source_size, target_size):
        scale = Fraction(source_size, target_size)
        half = Fraction(1, 2)
        rows = [
            [
                max(0, 1 - abs(j + half - (i + half) * scale) / max(scale, 1))
                for j in range(source_size)
            ]
            for i in range(target_size)
        ]
        return np.array(rows, object) / [[sum(row)] for row in rows]

    row_weights = compute_weights(image.shape[0], height)
    col_weights = compute_weights(image.shape[1], width)
    channels = [
        row_weights @ channel.astype(object) @ col_weights.T
        for channel in image.transpose(2, 0, 1)
    ]
    return ((np.dstack(channels) + Fraction(1, 2)) // 1).astype(np.uint8)


def normalize_image(image):
    return ((image / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]).transpose(
        2, 0, 1
    )


def filter_features(filters, tensor):
    padded = np.pad(tensor.astype(float), ((0, 0), (3, 3), (3, 3)))
    _, height, width = tensor.shape
    feature_maps = sum(
        np.tensordot(
            filters[:, :, i, j], padded[:, i : i + height : 2, j : j + width : 2], 1
        )
        for i in range(7)
        for j in range(7)
    )
    return np.maximum(feature_maps, 0).mean(axis=(1, 2))


def get_valid_samples(rows, split):
    """Map each valid sample ID in ``split`` to ``(features, label)``, appending a bias feature of 1."""
    return {
        sample_id: (np.append(np.float32(features).astype(float), 1), label)
        for sample_id, row_split, label, features in rows
        if row_split == split
        and label in range(10)
        and len(features or ()) == 64
        and all(value is not None and math.isfinite(value) for value in features)
    }


def loss_and_accuracy(head, samples):
    logits_and_labels = [(head @ x, label) for x, label in samples]
    losses = [np.logaddexp.reduce(z) - z[label] for z, label in logits_and_labels]
    return np.mean(losses), np.mean(
        [z.argmax() == label for z, label in logits_and_labels]
    )


def mean_gradient(head, samples):
    total = np.zeros_like(head)
    for x, label in samples:
        probs = np.exp(head @ x - np.logaddexp.reduce(head @ x))
        total += np.outer(probs - np.eye(len(head))[label], x)
    return total / len(samples)


def run_adam(head, steps, learning_rate):
    """Yield the head weights after each Adam step. Each step is a list of per-worker batches."""
    first_moment = second_moment = 0
    for step, batches in enumerate(steps, 1):
        gradient = np.mean([mean_gradient(head, batch) for batch in batches], axis=0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        head = head - learning_rate * first_moment / (1 - 0.9**step) / denominator
        yield head
