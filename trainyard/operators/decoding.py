"""Image decoding to RGB pixels with the JVM's codecs, in the task that consumes the pixels.

Spark's image data source uses the same codecs, but it only reads files, skips some by name and
lists them all in a single process. Calling the codecs on a column also works for tables and
streams, and avoids shuffling pixel data. ImageIO plugins on the classpath add more formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from trainyard import java
from trainyard.sources.files import is_remote, get_entry_location
from trainyard.tasks import Row, merge_schemas, map_rows, map_concurrently

_RESULT_SCHEMA = (
    "error string, image_format string, height int, width int, pixels binary"
)


class UndecodableImageError(ValueError):
    """Raised when the content is empty, truncated or not an image."""


def with_pixels(images: DataFrame) -> DataFrame:
    """Decode each file, given as ``content`` or by ``root`` and ``rel_path``, into ``pixels``.

    ``pixels`` replaces ``content`` and holds ``height x width x 3`` bytes: greyscale and palette
    images are converted to RGB, and alpha is dropped. A missing, truncated or non-image file gets
    ``decoded`` false and an ``error``. There is no size limit, so an image that exceeds executor
    memory or the 2 GB row limit fails the job. Input that already has a ``pixels`` or ``tensor``
    column is returned unchanged.
    """
    if "pixels" in images.columns or "tensor" in images.columns:
        return images
    if "content" not in images.columns:
        schema = merge_schemas(images.schema, "content binary")
        images = map_rows(
            images,
            lambda rows: map_concurrently(_read_content, rows, is_remote),
            schema,
        )
    content = coalesce("content", lit(b""))
    result = java.call_function(
        images.sparkSession, "DecodeImage", merge_schemas(_RESULT_SCHEMA), content
    )
    image = col("_image")
    output_cols = {
        "decoded": image["error"].isNull(),
        "error": when(col("content").isNull(), "the file is missing").otherwise(
            image["error"]
        ),
        "image_format": image["image_format"],
        "source_height": image["height"],
        "source_width": image["width"],
        **{name: image[name] for name in ("height", "width", "pixels")},
    }
    return (
        images.withColumn("_image", result)
        .withColumns(output_cols)
        .drop("_image", "content")
    )


def _read_content(entry: Row) -> Row:
    try:
        return {**entry, "content": get_entry_location(entry).read_bytes()}
    except FileNotFoundError:
        return entry
