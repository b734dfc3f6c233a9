"""Operators on file listings: one row per ``full_path``, with a trailing slash for directories.

``group_cols`` names the columns that identify each directory tree in a table, such as a job id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, when

from trainyard.functions import paths


def validate_copy_paths(jobs_df: DataFrame) -> DataFrame:
    """Validate source, destination and checkpoint paths, adding ``incremental`` and ``verdict``.

    A job with overlapping paths would read its own output or copy its own checkpoint. ``verdict``
    names the first overlapping pair, or is ``missing_path`` or ``ok``.
    """
    roles = ("source", "dest", "checkpoint")
    component_cols = {
        f"_{role}": paths.path_components(f"{role}_path") for role in roles
    }
    is_incremental = ~paths.is_blank("checkpoint_path")
    verdict = (
        when(
            paths.is_blank("source_path") | paths.is_blank("dest_path"), "missing_path"
        )
        .when(
            is_incremental & paths.paths_overlap("_checkpoint", "_dest"),
            "checkpoint_destination",
        )
        .when(
            is_incremental & paths.paths_overlap("_checkpoint", "_source"),
            "checkpoint_source",
        )
        .when(paths.paths_overlap("_source", "_dest"), "source_destination")
        .otherwise("ok")
    )
    return jobs_df.withColumns(component_cols).select(
        *jobs_df.columns, is_incremental.alias("incremental"), verdict.alias("verdict")
    )


def rebase_paths(
    listing_df: DataFrame, jobs_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``rel_path``, relative to ``source_path``, and ``target_path``, under ``dest_path``.

    Both are null for entries outside the source path or with no matching job. Spark broadcasts
    ``jobs_df`` when it is small, and otherwise splits the skewed partitions of large jobs.
    """
    return (
        listing_df.join(
            jobs_df.select(*group_cols, "source_path", "dest_path"),
            [*group_cols],
            "left",
        )
        .withColumn("rel_path", paths.relative_to("full_path", "source_path"))
        .withColumn("target_path", paths.join_path("dest_path", "rel_path"))
        .drop("source_path", "dest_path")
    )


def is_selected(files_only: bool = False, top_level_only: bool = False) -> Column:
    """Build a predicate that restricts a listing to files, top-level entries, or both."""
    predicate = lit(True)
    if files_only:
        predicate &= ~paths.is_directory("full_path")
    if top_level_only:
        predicate &= (col("rel_path") != "") & (paths.depth("rel_path") == 1)
    return predicate


def find_empty_dirs(listing_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return listed directories with no descendants. Intermediate directories may be unlisted."""
    is_dir = paths.is_directory("full_path")
    folders_df = listing_df.groupBy(
        *group_cols, paths.folder_of("full_path").alias("folder")
    ).agg(bool_or(~is_dir).alias("has_files"))
    # A directory with no files or subdirectories can only come from its own listing row.
    return (
        _explode_ancestors(folders_df)
        .groupBy(*group_cols, "full_path")
        .agg(bool_or(col("has_files") | ~col("is_itself")).alias("occupied"))
        .filter(~col("occupied"))
        .drop("occupied")
    )


def compute_directory_sizes(
    listing_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute recursive file totals for each listed directory. The listing must be deduplicated.

    Files are pre-aggregated by parent, so only one row per directory is rolled up to its ancestors.
    A root with a billion files therefore aggregates partial sums rather than individual file rows.
    """
    is_file = ~paths.is_directory("full_path")
    folders_df = listing_df.groupBy(
        *group_cols, paths.folder_of("full_path").alias("folder")
    ).agg(
        bool_or(~is_file).alias("listed"),
        count_if(is_file).alias("files"),
        F.sum(when(is_file, col("size_bytes")).otherwise(0)).alias("total_bytes"),
        F.max(when(is_file, col("mtime_ms"))).alias("newest_mtime_ms"),
    )
    return (
        _explode_ancestors(folders_df)
        .groupBy(*group_cols, "full_path")
        .agg(
            bool_or(col("listed") & col("is_itself")).alias("listed"),
            F.sum("files").alias("files"),
            F.sum("total_bytes").alias("total_bytes"),
            F.sum(when(col("is_itself"), col("files")).otherwise(0)).alias(
                "direct_files"
            ),
            F.max("newest_mtime_ms").alias("newest_mtime_ms"),
        )
        .filter("listed")
        .drop("listed")
    )


def _explode_ancestors(folders_df: DataFrame) -> DataFrame:
    """Explode each ``folder`` into one row for itself and one per ancestor, as ``full_path``."""
    return folders_df.withColumn(
        "full_path", explode(paths.ancestor_folders("folder"))
    ).withColumn("is_itself", col("full_path") == col("folder"))
