"""Decoding and preprocessing of image DataFrames.

The input needs a ``rel_path`` and either the file's ``content`` or the ``root`` to read it from.
The operators also accept each other's output, so they can be chained.

Reading, decoding, all transforms and the ``OutputSpec`` of one ``ImagePreprocessor`` run in a
single task. A tensor is about 600 KB, so it is best consumed in that task, by a model or a summary.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trainyard.functions.draws import DEFAULT_SEED, seeded_hash
from trainyard.functions.pixels import INPUT_SIDE
from trainyard.functions.transforms import (
    Normalize,
    RandomFlip,
    RandomResizedCrop,
    Resize,
    ToTensor,
    Transform,
)
from trainyard.operators.decoding import UndecodableImageError, with_pixels
from trainyard.tasks import Row, merge_schemas, map_rows

OnError = Literal["fail", "flag", "drop"]

_DECODE_SCHEMA = "decoded boolean, error string, image_format string, source_height int, source_width int"
_IMAGE_COLUMNS = ("content", "height", "width", "pixels", "shape", "tensor")
_CHUNK_BYTES = 32 << 20


class OutputSpec(NamedTuple):
    """Output definition for preprocessed images: ``compute`` maps each array to a ``schema`` row.

    Set ``chunk_size`` to limit the arrays per call if the output gains nothing from larger chunks.
    """

    schema: str
    compute: Callable[[Sequence[np.ndarray]], Iterable[Row]]
    chunk_size: int | None = None


def _to_pixel_rows(images: Sequence[np.ndarray]) -> Iterator[Row]:
    for image in images:
        yield {
            "height": image.shape[0],
            "width": image.shape[1],
            "pixels": image.tobytes(),
        }


def _to_tensor_rows(tensors: Sequence[np.ndarray]) -> Iterator[Row]:
    for tensor in tensors:
        yield {"shape": tensor.shape, "tensor": tensor.ravel()}


PIXELS = OutputSpec("height int, width int, pixels binary", _to_pixel_rows)
"""Interleaved RGB bytes in row-major order, top row first (HWC layout)."""

TENSOR = OutputSpec("shape array<int>, tensor array<float>", _to_tensor_rows)
"""Flattened RGB values in channels-first, row-major order (CHW layout)."""

NO_OUTPUT = OutputSpec("", lambda arrays: [{}] * len(arrays))


class PreprocessedSample(NamedTuple):
    """A sample's row and its image array, which is ``None`` if decoding failed."""

    row: Row
    array: np.ndarray | None


@dataclass(frozen=True)
class ImagePreprocessor:
    """An image preprocessing pipeline with configurable handling of decode errors.

    ``on_error`` fails the job, flags the row with ``decoded`` false and an ``error``, or drops it.
    Random transforms depend only on the seed, ``rel_path`` and the ``epoch`` column if present.
    Outputs are computed in chunks of up to ``chunk_size`` images.
    """

    transforms: Sequence[Transform] = ()
    on_error: OnError = "fail"
    seed: int = DEFAULT_SEED
    chunk_size: int = 8

    def __post_init__(self) -> None:
        if self.on_error not in ("fail", "flag", "drop"):
            raise ValueError(
                f"on_error must be 'fail', 'flag' or 'drop', not {self.on_error!r}"
            )

    def apply(self, images: DataFrame, output: OutputSpec) -> DataFrame:
        """Replace each image with its decoding and transform metadata and the output columns."""
        chunk_size = min(self.chunk_size, output.chunk_size or self.chunk_size)

        def process_partition(rows: Iterator[Row]) -> Iterator[Row]:
            for chunk in _chunk_samples(self.prepare(rows), chunk_size):
                arrays = [sample.array for sample in chunk if sample.array is not None]
                yield from with_output(chunk, arrays, output)

        return map_rows(
            self.inputs(images),
            process_partition,
            merge_schemas(self.row_schema(images), output.schema),
        )

    def inputs(self, images: DataFrame) -> DataFrame:
        """Add the decoded pixels and the per-row random seed that ``prepare`` needs."""
        seed_cols = [name for name in ("epoch", "rel_path") if name in images.columns]
        return with_pixels(images).withColumn(
            "_draws", seeded_hash(self.seed, "augment", *seed_cols)
        )

    def row_schema(self, images: DataFrame) -> StructType:
        """Return the schema of a preprocessed sample's row."""
        metadata_schema = merge_schemas(
            _DECODE_SCHEMA, *(transform.records for transform in self.transforms)
        )
        return merge_schemas(
            images.drop(*_IMAGE_COLUMNS, *metadata_schema.names).schema, metadata_schema
        )

    def prepare(self, rows: Iterable[Row]) -> Iterator[PreprocessedSample]:
        """Preprocess the rows from ``inputs`` inside a task."""
        for row in rows:
            if (array := _pop_array(row)) is not None:
                yield PreprocessedSample(row, self._transform(array, row))
            elif self.on_error == "fail":
                raise UndecodableImageError(f"{row['rel_path']}: {row['error']}")
            elif self.on_error == "flag":
                yield PreprocessedSample(row, None)

    def _transform(self, array: np.ndarray, row: Row) -> np.ndarray:
        # Use one RNG per transform type, so chained operators match a single combined pipeline.
        transform_names = [type(transform).__name__ for transform in self.transforms]
        rngs = {
            name: random.Random(f"{row['_draws']}:{name}") for name in transform_names
        }
        for name, transform in zip(transform_names, self.transforms):
            array = transform(array, row, rngs[name])
        return array


def with_output(
    samples: Sequence[PreprocessedSample],
    arrays: Sequence[np.ndarray],
    output: OutputSpec,
) -> Iterator[Row]:
    """Yield each sample's row merged with its output. ``arrays`` has one item per decoded sample."""
    results = iter(output.compute(arrays) if len(arrays) else ())
    for row, array in samples:
        yield row if array is None else {**row, **next(results)}


def get_decode_errors(preprocessed: DataFrame) -> DataFrame:
    """Return the distinct ``rel_path`` and ``error`` of the rows flagged by ``on_error="flag"``."""
    return preprocessed.filter(~col("decoded")).select("rel_path", "error").distinct()


def decode_images(
    images: DataFrame, output: OutputSpec = PIXELS, on_error: OnError = "fail"
) -> DataFrame:
    """Decode each image to 8-bit RGB, detecting the format from its content, not its file name."""
    return ImagePreprocessor((), on_error).apply(images, output)


def resize_images(
    images: DataFrame,
    output: OutputSpec = PIXELS,
    on_error: OnError = "fail",
    size: tuple[int, int] = (INPUT_SIDE, INPUT_SIDE),
) -> DataFrame:
    """Resize each image to ``size`` (height, width) without cropping."""
    return ImagePreprocessor([Resize(*size)], on_error).apply(images, output)


def random_resized_crop(
    images: DataFrame,
    output: OutputSpec = PIXELS,
    on_error: OnError = "fail",
    size: tuple[int, int] = (INPUT_SIDE, INPUT_SIDE),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resize a random crop of each image to ``size`` and record the crop box."""
    return ImagePreprocessor([RandomResizedCrop(*size)], on_error, seed).apply(
        images, output
    )


def random_flip(
    images: DataFrame,
    output: OutputSpec = PIXELS,
    on_error: OnError = "fail",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly flip about half of the images and record the outcome in ``flipped``."""
    return ImagePreprocessor([RandomFlip()], on_error, seed).apply(images, output)


def to_tensor(
    images: DataFrame, output: OutputSpec = TENSOR, on_error: OnError = "fail"
) -> DataFrame:
    """Convert each image to a tensor with values in [0, 1], without resizing."""
    return ImagePreprocessor([ToTensor()], on_error).apply(images, output)


def normalize(
    images: DataFrame, output: OutputSpec = TENSOR, on_error: OnError = "fail"
) -> DataFrame:
    """Normalise each tensor per channel. Images are first converted to tensors without resizing."""
    transforms = (
        [Normalize()] if "tensor" in images.columns else [ToTensor(), Normalize()]
    )
    return ImagePreprocessor(transforms, on_error).apply(images, output)


def _pop_array(row: Row) -> np.ndarray | None:
    """Pop a row's pixels or tensor as an array, so the row does not retain them for a whole batch."""
    if (pixels := row.pop("pixels", None)) is not None:
        return np.frombuffer(pixels, np.uint8).reshape(row["height"], row["width"], 3)
    if (tensor := row.pop("tensor", None)) is not None:
        return np.float32(tensor).reshape(row["shape"])
    return None


def _chunk_samples(
    samples: Iterable[PreprocessedSample], max_samples: int
) -> Iterator[list[PreprocessedSample]]:
    chunk, chunk_bytes = [], 0
    for sample in samples:
        chunk.append(sample)
        chunk_bytes += 0 if sample.array is None else sample.array.nbytes
        if len(chunk) >= max_samples or chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
