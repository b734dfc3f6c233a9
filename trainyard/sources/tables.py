"""Schemas and loaders for the built-in queries' Parquet tables, plus a generic table reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trainyard.storage import Location, PathLike

CLASS_COUNT = 10
FEATURE_COUNT = 64
SPLITS = ("train", "val")

# Composite key that identifies a file in store_listing and copy_ledger.
FILE_KEYS = ["job_id", "full_path"]

SCHEMAS = {
    # One row per configured copy job, with its bin-packing limits.
    "copy_jobs": (
        "job_id long, source_path string, dest_path string, checkpoint_path string, "
        "max_paths int, max_bytes long"
    ),
    # Source listing for each job. A trailing slash marks a directory; may contain duplicates.
    "store_listing": (
        "job_id long, full_path string, size_bytes long, mtime_ms long, listed_at timestamp"
    ),
    # All records written by previous copy runs, with each file's modification time as a string.
    "copy_ledger": "job_id long, full_path string, mtime_text string, written_at timestamp",
    # Files in the source tree, with their contents.
    "source_files": "rel_path string, content binary, mtime_ms long",
    # Change log of writes and deletes in the source tree; rows may be duplicated or arrive late.
    "source_changes": (
        "change_id long, rel_path string, is_delete boolean, content binary, mtime_ms long, "
        "changed_at timestamp"
    ),
    # Downloaded shards of an image dataset.
    "dataset_archives": "archive_name string, content binary, fetched_at timestamp",
    # Files in an image dataset, mostly under train/CLASS/ and val/CLASS/.
    "image_files": "rel_path string, content binary, mtime_ms long",
    # Labelled feature vectors; may contain duplicate or invalid rows.
    "sample_features": "sample_id long, split string, label int, features array<float>",
    # Published networks, with arrays flattened in row-major order. The highest ID is the latest.
    "saved_models": (
        "model_id long, model_tag string, conv_weights array<float>, head_weights array<float>, "
        "head_bias array<float>"
    ),
    # Complete networks exported to ONNX, mapping normalised images to "logits" and "features".
    "exported_networks": "network_id long, network_tag string, content binary",
    # Tracked experiment runs, with their configuration and timestamps.
    "training_runs": (
        "run_id long, experiment_id long, run_name string, strategy string, workers int, "
        "batch_size int, precision_bits int, max_epochs int, run_status string, "
        "started_at timestamp, ended_at timestamp"
    ),
    # Logits logged by workers during validation of those runs.
    "validation_outputs": (
        "record_id long, run_id long, epoch int, worker int, sample_id long, label int, "
        "logits array<float>, logged_at timestamp"
    ),
}


def read_table(
    spark: SparkSession,
    folder: PathLike,
    table_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table directory in any format that the session supports.

    Pass ``schema`` to read an empty table, or to preserve partition column types, which Spark
    otherwise infers from directory names.
    """
    location = Location.of(folder)
    return spark.read.load(location.literal_pattern, format=table_format, schema=schema)


def load_table(spark: SparkSession, tables_dir: PathLike, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, one of the tables in ``SCHEMAS``."""
    return read_table(
        spark, Location.of(tables_dir) / f"{name}.parquet", schema=SCHEMAS[name]
    )


def load_distinct_samples(
    spark: SparkSession, tables_dir: PathLike, *splits: str
) -> DataFrame:
    """Load ``sample_features`` for the given splits, deduplicated by ``sample_id``."""
    samples_df = load_table(spark, tables_dir, "sample_features")
    return samples_df.filter(samples_df["split"].isin(*splits)).dropDuplicates(
        ["sample_id"]
    )
