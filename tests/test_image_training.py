from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force, builders
from trainyard.functions.backbones import filter_bank, filter_features
from trainyard.jobs.image_training import train_from_archives, train_image_classifier
from trainyard.sources.tables import load_table

FILES = builders.make_tinted_dataset()
LABELS = {"blue": 0, "green": 1, "red": 2}


def test_filter_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    filters = builders.make_network(4).filters.astype(float)
    tensors = np.float32(rng.normal(size=(2, 3, 21, 18)))
    grad_features = rng.normal(size=(2, 4))
    features, backward = filter_bank(filters, tensors)

    def reference_forward(weights):
        return np.array(
            [brute_force.filter_features(weights, tensor) for tensor in tensors]
        )

    np.testing.assert_allclose(features, reference_forward(filters), rtol=1e-5)
    delta = 1e-7 * rng.normal(size=filters.shape)
    central_diff = (
        (reference_forward(filters + delta) - reference_forward(filters - delta))
        * grad_features
    ).sum() / 2
    assert (backward(grad_features) * delta).sum() == pytest.approx(
        central_diff, rel=1e-4
    )


def test_both_forward_passes_match_reference_on_multi_tile_images():
    filters = builders.make_network(4).filters
    tensors = np.float32(np.random.default_rng(0).normal(size=(2, 3, 37, 131)))
    expected = [brute_force.filter_features(filters, tensor) for tensor in tensors]
    np.testing.assert_allclose(filter_features(filters, tensors), expected, rtol=1e-5)
    np.testing.assert_allclose(filter_bank(filters, tensors)[0], expected, rtol=1e-5)
