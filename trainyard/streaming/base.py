"""Shared source, checkpoint and trigger utilities for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from trainyard.session import overridden
from trainyard.storage import Location, PathLike
from trainyard.tasks import map_batches

# State grows with every file processed, so default to RocksDB to keep it on disk and to changelog
# checkpointing so each micro-batch saves only its changes. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location (``progress``) and trigger for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates. In both cases a restart resumes from the
    checkpoint.
    """

    progress: PathLike
    interval: str | None = None

    def append_to(self, df: DataFrame, table_path: PathLike) -> StreamingQuery:
        """Append the stream to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", Location.of(table_path).uri
        )
        return self._start(df.sparkSession, writer)

    def for_each_batch(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` on each micro-batch.

        A restart may replay a micro-batch, so ``batch_fn`` must be idempotent.
        """
        writer = df.writeStream.outputMode(mode).foreachBatch(
            lambda batch, _: batch_fn(batch)
        )
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        configured_writer = writer.option(
            "checkpointLocation", Location.of(self.progress).uri
        )
        conf = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        with overridden(spark, conf):
            return configured_writer.trigger(**trigger).start()


def read_parquet_stream(
    spark: SparkSession,
    folder: PathLike,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(Location.of(folder).literal_pattern)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, removing most duplicates before any shuffle.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate of a row to the
    same task. Without this step, skew from a producer repeating one row could stall the stream.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return map_batches(df, deduplicate, df.schema)
