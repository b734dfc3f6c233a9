"""Preprocessing transforms for decoded images. A list of them runs in a single Python stage."""

from __future__ import annotations

import random
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np

from trainyard.functions import pixels


class Transform:
    """Base class for image and tensor transforms. Subclass it to add a custom transform.

    Several epochs may share one decoded image, so a transform must not mutate its input array.
    """

    records: ClassVar[str] = ""
    """DDL schema of the columns that the transform adds to the sample's row."""

    def __call__(
        self, array: np.ndarray, row: dict[str, Any], rng: random.Random
    ) -> np.ndarray:
        raise NotImplementedError


@dataclass(frozen=True)
class Resize(Transform):
    """Resize to an exact size, ignoring the aspect ratio."""

    height: int = pixels.INPUT_SIDE
    width: int = pixels.INPUT_SIDE

    def __call__(self, array, row, rng):
        return pixels.resize(array, self.height, self.width)


@dataclass(frozen=True)
class RandomResizedCrop(Transform):
    """Crop a region with a random area and aspect ratio, then resize it."""

    records: ClassVar[str] = (
        "crop_top int, crop_left int, crop_height int, crop_width int"
    )
    height: int = pixels.INPUT_SIDE
    width: int = pixels.INPUT_SIDE

    def __call__(self, array, row, rng):
        box = pixels.random_box(*array.shape[:2], rng)
        row.update({f"crop_{name}": value for name, value in box._asdict().items()})
        return pixels.resize(pixels.crop(array, box), self.height, self.width)


@dataclass(frozen=True)
class RandomFlip(Transform):
    """Flip the image horizontally with the given probability."""

    records: ClassVar[str] = "flipped boolean"
    probability: float = 0.5

    def __call__(self, array, row, rng):
        row["flipped"] = rng.random() < self.probability
        return pixels.mirror(array) if row["flipped"] else array


@dataclass(frozen=True)
class ToTensor(Transform):
    """Convert 8-bit pixels to a channels-first float tensor scaled to [0, 1]."""

    def __call__(self, array, row, rng):
        return pixels.to_tensor(array)


@dataclass(frozen=True)
class Normalize(Transform):
    """Subtract each channel's mean from a tensor and divide by its standard deviation."""

    means: tuple[float, float, float] = pixels.CHANNEL_MEANS
    deviations: tuple[float, float, float] = pixels.CHANNEL_DEVIATIONS

    def __call__(self, array, row, rng):
        return pixels.normalize(array, self.means, self.deviations)


TRAIN_TRANSFORMS = (RandomResizedCrop(), RandomFlip(), ToTensor(), Normalize())
VAL_TRANSFORMS = (Resize(), ToTensor(), Normalize())
