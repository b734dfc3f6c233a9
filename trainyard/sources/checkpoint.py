"""Checkpoint for incremental copies, tracking each file's modification time when last copied."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trainyard.operators.changes import compare_with_records
from trainyard.sources.keyed_table import KeyedTable
from trainyard.storage import Location, PathLike, is_blank
from trainyard.tasks import Row

# A task flushes its progress after this many files or seconds, whichever comes first.
FLUSH_FILES = 5_000
FLUSH_SECONDS = 30

# The last two columns are only populated for records written from a change stream.
_SCHEMA = "rel_path string, mtime_ms long, changed_at timestamp, change_id long"
_COPY_RECORD_SCHEMA = pa.schema([("rel_path", pa.string()), ("mtime_ms", pa.int64())])


class Checkpoint(KeyedTable):
    """Persists one ``mtime_ms`` per ``rel_path`` across runs. A missing folder reads as empty."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        super().__init__(spark, folder, _SCHEMA, ["rel_path"])

    @classmethod
    def optional(
        cls, spark: SparkSession, folder: PathLike | None
    ) -> Checkpoint | None:
        """Return the checkpoint in ``folder``, or ``None`` if the path is blank."""
        return None if is_blank(folder) else cls(spark, folder)

    def compare(self, manifest: DataFrame) -> DataFrame:
        """Add a ``change`` column to a manifest: ``new``, ``modified`` or ``unchanged``."""
        if self.is_blank():
            return manifest.withColumn("change", lit("new"))
        records = self.read().withColumn("mtime_text", col("mtime_ms").cast("string"))
        return compare_with_records(manifest, records, ["rel_path"])


def record_copies(outcomes: Iterator[Row], delta_folder: Location) -> Iterator[Row]:
    """Yield a task's outcomes unchanged, periodically recording copied files in an open delta."""
    records = []
    flush_deadline = time.monotonic() + FLUSH_SECONDS
    try:
        for outcome in outcomes:
            if outcome["outcome"] == "copied":
                records.append(outcome)
            if len(records) >= FLUSH_FILES or time.monotonic() >= flush_deadline:
                _flush(records, delta_folder)
                records, flush_deadline = [], time.monotonic() + FLUSH_SECONDS
            yield outcome
    finally:
        _flush(records, delta_folder)


def _flush(records: list[Row], delta_folder: Location) -> None:
    if records:
        table = pa.Table.from_pylist(records, _COPY_RECORD_SCHEMA)
        (delta_folder / f"part-{uuid.uuid4().hex}.parquet").write_parquet(table)
