"""Read the files listed in a manifest, and write rows out as files."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, regexp_replace, when

from trainyard.sources.listing import list_files
from trainyard.storage import LOCAL_STORE, Location, PathLike
from trainyard.tasks import (
    Row,
    merge_schemas,
    map_rows,
    map_concurrently,
    repartition_by_file_size,
)

CHUNK_BYTES = 1 << 20


def get_entry_location(entry: Row) -> Location:
    """Return the full location of a manifest entry."""
    return Location.of(entry["root"]) / entry["rel_path"]


def is_remote(entry: Row) -> bool:
    """Return whether a manifest entry is in remote storage rather than a mounted file system."""
    return not entry["root"].startswith(LOCAL_STORE)


def read_chunks(stream: BinaryIO, expected_bytes: int = sys.maxsize) -> Iterator[bytes]:
    """Read a stream to EOF in bounded chunks, even if its size differs from ``expected_bytes``.

    Each read allocates the full requested size and then frees the unused part. Over many small
    files this fragments each reader thread's heap, so reads are capped at the expected remainder.
    """
    while chunk := stream.read(min(abs(expected_bytes) or 1, CHUNK_BYTES)):
        expected_bytes -= len(chunk)
        yield chunk


def with_content(manifest: DataFrame) -> DataFrame:
    """Add each file's bytes as ``content``; null for directories."""
    return _with_file_value(manifest, "content", "binary", Location.read_bytes)


def with_checksums(manifest: DataFrame) -> DataFrame:
    """Add ``sha256`` in lower-case hex; null for directories. Files may be of any size."""
    return _with_file_value(manifest, "sha256", "string", _sha256)


def read_text_files(spark: SparkSession, root: PathLike) -> DataFrame:
    """Read every file under ``root`` as UTF-8 ``text``, normalizing line endings to LF.

    One trailing newline is stripped. Invalid UTF-8 files have ``is_text`` false and null text.
    """
    raw_text = col("content").cast("string")
    is_text = is_valid_utf8(raw_text)
    text = regexp_replace(regexp_replace(raw_text, r"\r\n?", "\n"), r"\n\z", "")
    return with_content(list_files(spark, root, files_only=True)).select(
        "rel_path", is_text.alias("is_text"), when(is_text, text).alias("text")
    )


def write_files(entries: DataFrame, root: PathLike) -> int:
    """Write rows with distinct ``rel_path`` values under ``root`` and return the row count.

    A path with a trailing slash becomes a directory. Any other becomes a file with ``content``, or
    an empty file if that is null. On a mounted file system, ``mtime_ms`` sets the modification time.
    """
    Location.of(root).make_dir()
    return plan_file_writes(
        entries.select("rel_path", "content", "mtime_ms"), root
    ).count()


def plan_file_writes(entries: DataFrame, root: PathLike) -> DataFrame:
    """Like ``write_files``, but lazy: evaluating the result writes each entry and emits its row."""
    folder = Location.of(root)

    def write_entry(row: Row) -> Row:
        target = folder / row["rel_path"]
        content = row.pop("content")
        if row["rel_path"].endswith("/"):
            target.make_dir()
        else:
            target.write_bytes(content or b"", row["mtime_ms"])
        return row

    def write_partition(rows: Iterator[Row]) -> Iterator[Row]:
        return map_concurrently(write_entry, rows, lambda _: not folder.is_local)

    return map_rows(entries, write_partition, entries.drop("content").schema)


def _sha256(file: Location) -> str:
    digest = hashlib.sha256()
    with file.open() as stream:
        for chunk in read_chunks(stream, stream.size()):
            digest.update(chunk)
    return digest.hexdigest()


def _with_file_value(
    manifest: DataFrame,
    column_name: str,
    data_type: str,
    read_value: Callable[[Location], Any],
) -> DataFrame:
    def add_value(entry: Row) -> Row:
        is_file = not entry["is_dir"] and not entry.get("skipped_link")
        return {
            **entry,
            column_name: read_value(get_entry_location(entry)) if is_file else None,
        }

    schema = merge_schemas(manifest.schema, f"{column_name} {data_type}")
    return map_rows(
        repartition_by_file_size(manifest),
        lambda rows: map_concurrently(add_value, rows, is_remote),
        schema,
    )
