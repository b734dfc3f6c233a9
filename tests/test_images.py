"""Tests for image operators, image queries and batches built from an image folder."""

import hashlib
import math

import numpy as np
import onnxruntime
import pytest

from tests import builders
from tests.builders import make_noise_image, encode_png
from tests.support import collect_by_key, make_tree, collect_rows, write_tables
from trainyard.operators import images, joins
from trainyard.sources.image_folder import EmptyClassError, scan_image_folder
from trainyard.sources.tables import load_table

VALID_IMAGES = {
    "train/b/1.png": make_noise_image(9, 14, seed=1),
    "train/b/deep/.2.JPG": make_noise_image(300, 21, seed=2),
    "train/b/_3 50%.png": make_noise_image(1, 100, seed=3),
    "train/Z/4.png": make_noise_image(16, 16, seed=4),
    "train/Z/5.png": make_noise_image(8, 5, seed=5),
    "val/b/6.png": make_noise_image(224, 224, seed=6),
    "val/b/7.png": make_noise_image(1, 1, seed=7),
    "val/é/8.png": make_noise_image(12, 9, seed=8),
}
# The corrupt files are synthetic test data.
CORRUPT_FILES = {
    "train/b/cut.png": encode_png(make_noise_image(9, 9))[:60],
    "val/b/0.bmp": b"",
}
OTHER_FILES = {
    "train/text/notes.txt": b"x",
    "train/b/notes.txt": b"x",
    "train/README": b"x",
}
FILES = (
    {path: encode_png(image) for path, image in VALID_IMAGES.items()}
    | CORRUPT_FILES
    | OTHER_FILES
)
LABELS = {"Z": 0, "b": 1, "é": 2}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        image_files=[(path, content, 0) for path, content in FILES.items()],
        saved_models=[builders.make_model_row(7), builders.make_model_row(2)],
    )


@pytest.fixture(scope="module")
def files(spark, tables):
    return load_table(spark, tables, "image_files")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ignored_files = {
        "Train/b/9.png": encode_png(make_noise_image(2, 2)),
        "val/loose.png": encode_png(make_noise_image(2, 2)),
    }
    return make_tree(
        tmp_path_factory.mktemp("images"), FILES | ignored_files | {"val/bare/": None}
    )


def expected_statistics(pixels):
    """Compute the statistics the queries should report for a ``height x width x 3`` array."""
    height, width, _ = pixels.shape
    flat = pixels.transpose(2, 0, 1).ravel().astype(float)
    return {
        "height": height,
        "width": width,
        "value_count": flat.size,
        "mean_all": flat.mean(),
        "left_mean": pixels[:, : math.ceil(width / 2)].mean(),
        "top_mean": pixels[: math.ceil(height / 2)].mean(),
        "spread": flat.std(),
        "mean_exp": np.exp(flat).mean(),
        "weighted_mean": flat
        @ np.arange(1, flat.size + 1)
        / (flat.size * (flat.size + 1) / 2),
        "pixel_sha256": hashlib.sha256(pixels.tobytes()).hexdigest(),
        **{f"mean_{channel}": pixels[..., i].mean() for i, channel in enumerate("rgb")},
        **{
            f"rms_{channel}": np.mean(pixels[..., i] ** 2.0) ** 0.5
            for i, channel in enumerate("rgb")
        },
    }


def test_undecodable_image_raises_unless_on_error_is_flag(files):
    with pytest.raises(Exception, match="UndecodableImageError: train/b/cut.png"):
        images.decode_images(files).count()
    errors_df = images.get_decode_errors(images.decode_images(files, on_error="flag"))
    assert (
        collect_by_key(errors_df, "rel_path").keys()
        == (CORRUPT_FILES | OTHER_FILES).keys()
    )


def test_random_flip_is_unbiased_and_depends_on_seed_not_partitioning(
    spark, medium_tables
):
    files_df = load_table(spark, medium_tables, "image_files")

    def collect_flips(df, seed):
        flipped_df = images.random_flip(df, images.NO_OUTPUT, "drop", seed)
        return {row["rel_path"]: row["flipped"] for row in collect_rows(flipped_df)}

    baseline = collect_flips(files_df, 1)
    assert (
        baseline
        == collect_flips(files_df.repartition(7), 1)
        != collect_flips(files_df, 2)
    )
    assert abs(sum(baseline.values()) - len(baseline) / 2) <= 2.5 * math.sqrt(
        len(baseline)
    )


@pytest.mark.parametrize("small_table_rows", [100, 1])
def test_scan_assigns_consistent_labels_across_splits(
    spark, folder, monkeypatch, small_table_rows
):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", small_table_rows)
    scan_result = scan_image_folder(spark, folder)
    labels = {
        path: row["label"]
        for path, row in collect_by_key(scan_result.samples, "rel_path").items()
    }
    assert labels == {
        path: LABELS[path.split("/")[1]] for path in VALID_IMAGES | CORRUPT_FILES
    }
    empty_classes = collect_by_key(scan_result.empty_classes, "split", "class_name")
    assert empty_classes.keys() == {("train", "text"), ("val", "bare")}


def test_strict_scan_raises_on_empty_class(spark, folder):
    with pytest.raises(EmptyClassError, match="train/text"):
        scan_image_folder(spark, folder, strict=True)
