"""Image datasets stored as ``<root>/<split>/<class>/...``, with ``train`` and ``val`` splits."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, get, size, when

from trainyard.operators.joins import collect_if_small
from trainyard.operators.ranking import with_position
from trainyard.scratch import materialize, materialize_with_totals
from trainyard.sources.listing import list_files, list_subfolders
from trainyard.sources.tables import SPLITS
from trainyard.storage import PathLike
from trainyard.tasks import merge_schemas, create_local_dataframe

logger = logging.getLogger(__name__)

# File extensions that identify a sample (case-insensitive).
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")


class EmptyClassError(ValueError):
    """Raised when a class folder contains no images."""


@dataclass(frozen=True)
class ImageFolder:
    """A scanned image dataset.

    ``samples`` has ``root``, ``rel_path``, ``split``, ``class_name``, ``label`` and ``size_bytes``.
    ``classes`` matches the output of ``build_class_index``. ``empty_classes`` lists the folders
    with no images, and ``skipped_links`` lists the symbolic links that were not followed.
    """

    samples: DataFrame
    classes: DataFrame
    empty_classes: DataFrame
    skipped_links: DataFrame

    def split(self, name: str) -> DataFrame:
        return self.samples.filter(col("split") == name).drop("class_name")


def has_image_name() -> Column:
    """Check whether ``rel_path`` has an image extension. File contents are not inspected."""
    return col("rel_path").rlike(rf"(?i)\.({'|'.join(IMAGE_EXTENSIONS)})\z")


def filter_class_entries(entries: DataFrame, sharded: bool = False) -> DataFrame:
    """Filter to class folders and their descendants, adding ``split`` and ``class_name``."""
    split_depth = int(sharded)
    parts = F.split("rel_path", "/", split_depth + 3)
    class_entries = entries.filter(size(parts) == split_depth + 3).withColumns(
        {"split": get(parts, split_depth), "class_name": get(parts, split_depth + 1)}
    )
    return class_entries.filter(col("split").isin(*SPLITS))


def build_class_index(entries: DataFrame) -> DataFrame:
    """Assign a ``label`` to each non-empty class and count its samples per split.

    Labels start at 0, follow code-point order and are shared by both splits, so a class missing
    from one split does not shift the other labels.
    """
    return _assign_class_labels(
        _count_samples_per_folder(filter_class_entries(entries))
    )


def scan_image_folder(
    spark: SparkSession,
    root: PathLike,
    strict: bool = False,
    sharded: bool = False,
    follow_links: bool = True,
) -> ImageFolder:
    """List and label an image dataset. Warn about empty class folders, or raise if ``strict``.

    In a ``sharded`` dataset, such as a staged folder of archives, each top-level folder has its own
    splits, and labels are assigned across all shards. Skipped symbolic links trigger a warning
    because they may point to samples.
    """
    if sharded:
        manifest = list_files(spark, root, follow_links=follow_links)
    else:
        manifest = list_subfolders(spark, root, SPLITS, follow_links)
    skipped_links = manifest.filter(col("skipped_link").isNotNull()).select(
        "rel_path", "skipped_link"
    )
    if example := skipped_links.first():
        logger.warning("some links are not followed, such as %s (%s)", *example)
    entries = filter_class_entries(
        manifest.filter(col("skipped_link").isNull()), sharded
    )
    empty_folder_path = when(col("samples") == 0, concat_ws("/", "split", "class_name"))
    folder_counts, empty_stats = materialize_with_totals(
        _count_samples_per_folder(entries),
        count=F.count(empty_folder_path),
        example=F.min(empty_folder_path),
    )
    if empty_stats["count"]:
        message = f"{empty_stats['count']} class folders hold no image, such as {empty_stats['example']}"
        if strict:
            raise EmptyClassError(message)
        logger.warning(message)

    classes = _assign_class_labels(folder_counts)
    samples = entries.filter(has_image_name()).join(classes, "class_name")
    return ImageFolder(
        samples.select(
            "root", "rel_path", "split", "class_name", "label", "size_bytes"
        ),
        classes,
        folder_counts.filter(col("samples") == 0).drop("samples"),
        skipped_links,
    )


def _count_samples_per_folder(entries: DataFrame) -> DataFrame:
    return entries.groupBy("split", "class_name").agg(
        count_if(has_image_name()).alias("samples")
    )


def _assign_class_labels(folder_counts: DataFrame) -> DataFrame:
    split_counts = {
        f"{split}_samples": F.sum(
            when(col("split") == split, col("samples")).otherwise(0)
        )
        for split in SPLITS
    }
    classes = (
        folder_counts.filter(col("samples") > 0)
        .groupBy("class_name")
        .agg(*(count.alias(name) for name, count in split_counts.items()))
    )
    if (collected_classes := collect_if_small(classes)) is not None:
        sorted_classes = collected_classes.sort_by("class_name").to_pylist()
        rows = ({**row, "label": label} for label, row in enumerate(sorted_classes))
        labeled = create_local_dataframe(
            classes.sparkSession, rows, merge_schemas(classes.schema, "label long")
        )
    else:
        labeled = materialize(with_position(classes, ["class_name"], name="label"))
    return labeled.select("class_name", col("label").cast("int"), *split_counts)
