"""Builders for synthetic test data: images, archives, networks, rows and edge-case file trees."""

import io
import struct
import tarfile
import warnings
import zipfile
import zlib
from datetime import UTC, datetime, timedelta

import numpy as np

from trainyard.sources.networks import Network

EDGE_CASE_TREE = {
    "a.txt": b"a\r\nb\n",
    "zero": b"",
    "_under": b"x",
    ".hidden": b"x",
    "_dir/q": b"x",
    "d/s p%20[1]#.txt": b"x",
    "d/packed.gz": b"not really gzip",
    "k=1/z": b"x",
    "caf\u00e9/composed": b"1",
    "cafe\u0301/decomposed": b"2",
    "n" * 255: b"longest name",
    "deep/er/and/deeper/file": b"deep",
    "empty/": None,
    "only/empty/": None,
}


def with_parent_dirs(entries):
    """Return the entries with all of their parent directories added."""
    parents = {
        path[: i + 1] for path in entries for i, c in enumerate(path) if c == "/"
    }
    return dict.fromkeys(parents) | entries


def timestamp_at(minutes):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_noise_image(height, width, channels=3, seed=0, high=256):
    return np.random.default_rng(seed).integers(
        0, high, (height, width, channels), np.uint8
    )


def encode_png(samples, colour_type=2, palette=None):
    """Encode 8-bit samples as a PNG, cycling through all five scanline filters."""
    height, width, channels = samples.shape
    scanlines = np.pad(samples.reshape(height, -1).astype(int), ((1, 0), (channels, 0)))
    left = scanlines[1:, :-channels]
    up = scanlines[:-1, channels:]
    upper_left = scanlines[:-1, :-channels]
    neighbours = np.stack([left, up, upper_left])
    paeth_index = np.abs(left + up - upper_left - neighbours).argmin(axis=0)
    predictors = [
        0 * left,
        left,
        up,
        (left + up) // 2,
        np.choose(paeth_index, neighbours),
    ]
    residuals = [
        (scanlines[1:, channels:] - predictor) % 256 for predictor in predictors
    ]
    data = b"".join(bytes([y % 5, *residuals[y % 5][y]]) for y in range(height))
    return build_png_file(width, height, 8, colour_type, data, palette)


def build_png_file(width, height, bit_depth, colour_type, data, palette=None):
    chunks = [
        (
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0),
        )
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    chunks += [(b"IDAT", zlib.compress(data)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def make_tinted_dataset(classes=("blue", "green", "red"), num_train=8, num_val=3):
    """Build an image dataset in which each class has a different dominant colour channel."""
    files = {}
    for label, name in enumerate(classes):
        for index in range(num_train + num_val):
            image = make_noise_image(
                9 + index % 4, 12 - index % 3, seed=100 * label + index, high=80
            )
            image[..., 2 - label] += 150
            files[f"{'train' if index < num_train else 'val'}/{name}/{index}.png"] = (
                encode_png(image)
            )
    return files


def make_tar(members, mode="w"):
    """Build a tar archive from ``(name, content)`` pairs.

    ``content`` is bytes for a file, ``None`` for a directory, or a string for a symlink target.
    """
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as archive:
        for name, content in members:
            info = tarfile.TarInfo(name)
            if isinstance(content, bytes):
                info.size = len(content)
                archive.addfile(info, io.BytesIO(content))
            else:
                info.type = tarfile.DIRTYPE if content is None else tarfile.SYMTYPE
                info.linkname = content or ""
                archive.addfile(info)
    return buffer.getvalue()


def make_zip(members):
    """Build a zip archive. ``members`` has the same format as in ``make_tar``."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            info = zipfile.ZipInfo(name + "/" * (content is None))
            info.external_attr = (
                0o120777 if isinstance(content, str) else 0o100644
            ) << 16
            archive.writestr(info, content or b"", zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_network(num_features=8, num_classes=3, seed=0, model_id=1):
    rng = np.random.default_rng(seed)
    filters = np.float32(rng.normal(0, 0.05, (num_features, 3, 7, 7)))
    head = np.float32(rng.normal(0, 0.3, (num_classes, num_features + 1))).astype(float)
    return Network(model_id, f"model-{model_id}", filters, head)


def make_model_row(model_id):
    """Build a row for the saved models table."""
    network = make_network(64, 10, model_id, model_id)
    weights = network.filters.ravel(), network.head[:, :-1].ravel(), network.head[:, -1]
    return (model_id, network.model_tag, *(values.tolist() for values in weights))


def make_feature_rows(num_samples=120):
    """Build feature table rows: learnable samples, duplicates and every kind of invalid row."""
    rng = np.random.default_rng(5)
    centroids = rng.normal(0, 1, (10, 64))
    rows = [
        (
            i,
            "val" if i % 7 < 2 else "train",
            i % 10,
            rng.normal(centroids[i % 10], 0.8).tolist(),
        )
        for i in range(num_samples)
    ]
    valid_vector = [0.5] * 64
    invalid_vectors = [
        None,
        [],
        valid_vector[1:],
        [*valid_vector, 1.0],
        *([*valid_vector[1:], v] for v in (None, np.nan, -np.inf)),
    ]
    rows += [(1000 + i, "train", 1, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (2000 + i, "val", label, valid_vector) for i, label in enumerate([None, -1, 10])
    ]
    rows += [
        (3000 + i, split, 1, valid_vector)
        for i, split in enumerate([None, "", "test", "Train"])
    ]
    return rows + rows[:3]
