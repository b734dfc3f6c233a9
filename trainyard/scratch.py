"""Working storage of one Spark application, below the shared ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet tables. They outlive any executor, and the
optimiser sees their true size when it decides what to broadcast.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trainyard.session import overridden
from trainyard.storage import Location

_roots: dict[tuple[str, str | None], Location] = {}
_roots_lock = threading.Lock()


@dataclass(frozen=True)
class ScratchFolder(Location):
    """A folder created by ``create_scratch_folder`` in this run, or a path under one.

    These are the only locations that the library ever deletes.
    """


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create an empty, uniquely named folder in the shared scratch storage."""
    folder = _get_application_root(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}"
    folder.make_dir()
    return ScratchFolder(folder.store, folder.path)


def is_own_scratch(location: object) -> bool:
    """Return whether ``location`` came from ``create_scratch_folder`` in this run."""
    if not isinstance(location, ScratchFolder):
        return False
    parent_parts = location.pieces()[:-1]
    return any(
        parent_parts[: len(root.pieces())] == root.pieces()
        for root in list(_roots.values())
    )


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch storage, invalidating DataFrames that read from it."""
    with _roots_lock:
        for key in [
            key for key in _roots if key[0] == spark.sparkContext.applicationId
        ]:
            filesystem, path = _roots.pop(key).resolve()
            filesystem.delete_dir(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    table_path = _get_application_root(spark) / f"table-{uuid.uuid4().hex[:12]}"
    df.write.parquet(table_path.uri)
    return spark.read.schema(df.schema).parquet(table_path.literal_pattern)


def materialize_with_totals(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also evaluate the named aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), observation.get


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve the partitioning and sort order of ``df`` for joins."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, "checkpoints").uri
        )
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        return df.select("*").checkpoint()


def _get_application_root(spark: SparkSession) -> Location:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    key = (spark.sparkContext.applicationId, configured_dir)
    with _roots_lock:
        if key not in _roots:
            root = (
                _resolve_shared_folder(spark, configured_dir)
                / f"trainyard-{uuid.uuid4().hex[:12]}"
            )
            root.make_dir()
            _roots[key] = root
        return _roots[key]


def _resolve_shared_folder(spark: SparkSession, configured_dir: str | None) -> Location:
    sc = spark.sparkContext
    checkpoint_uri = sc.getCheckpointDir()
    if configured_dir and configured_dir.startswith("/") and checkpoint_uri:
        # Spark resolves a path without a scheme against the cluster's default file system.
        return Location.of(Location.of(checkpoint_uri).store + configured_dir)
    if configured_dir or checkpoint_uri:
        return Location.of(configured_dir or checkpoint_uri)
    if sc.master.partition("[")[0] == "local":
        return Location.of(tempfile.gettempdir())
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every node can read and write"
    )
