"""Read-only audits of copied data. No directory or checkpoint is modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from trainyard.sources.checkpoint import Checkpoint
from trainyard.sources.files import with_checksums
from trainyard.sources.listing import list_files, list_trees
from trainyard.storage import PathLike


def build_inventory(spark: SparkSession, *roots: PathLike) -> DataFrame:
    """List the entries under each root with ``size_bytes`` and ``sha256``, null for directories."""
    required_cols = ["root", "rel_path", "is_dir", "size_bytes", "skipped_link"]
    entries = with_checksums(list_trees(spark, roots).select(required_cols))
    file_size = when(~col("is_dir"), col("size_bytes")).alias("size_bytes")
    return entries.select("root", "rel_path", file_size, "sha256")


def list_staged_files(
    spark: SparkSession, dest: PathLike, checkpoint: PathLike
) -> DataFrame:
    """Return the destination's file inventory with the checkpoint's ``recorded_mtime_ms``."""
    files = build_inventory(spark, dest).filter(col("sha256").isNotNull()).drop("root")
    checkpoint_df = Checkpoint(spark, checkpoint).read()
    recorded_mtimes = checkpoint_df.select(
        "rel_path", col("mtime_ms").alias("recorded_mtime_ms")
    )
    return files.join(recorded_mtimes, "rel_path", "left")


def verify_copy(
    spark: SparkSession,
    source: PathLike,
    dest: PathLike,
    checkpoint: PathLike | None = None,
    follow_links: bool = False,
) -> DataFrame:
    """Compare the source and destination directories by file checksum.

    The ``verdict`` is ``same``, ``differs``, ``missing`` or ``extra``. If ``sync_would_copy`` is
    false for a mismatched or missing file, only restaging the full dataset will repair it.
    """
    listing = list_files(spark, source, files_only=True, follow_links=follow_links)
    source_files = with_checksums(listing.filter(col("skipped_link").isNull()))
    sync_state = Checkpoint.optional(spark, checkpoint)
    would_copy = col("change") != "unchanged" if sync_state else lit(True)
    source_df = (
        sync_state.compare(source_files) if sync_state else source_files
    ).select(
        "rel_path",
        col("size_bytes").alias("source_bytes"),
        col("sha256").alias("source_sha256"),
        would_copy.alias("would_copy"),
    )
    dest_df = build_inventory(spark, dest).filter(col("sha256").isNotNull())
    verdict = (
        when(col("sha256").isNull(), "missing")
        .when(col("source_sha256").isNull(), "extra")
        .when(col("source_sha256") == col("sha256"), "same")
        .otherwise("differs")
    )
    return source_df.join(dest_df, "rel_path", "full").select(
        "rel_path",
        verdict.alias("verdict"),
        "source_bytes",
        col("size_bytes").alias("dest_bytes"),
        coalesce("would_copy", lit(False)).alias("sync_would_copy"),
    )
