"""Delete large directory trees in parallel.

Only folders created by this run with ``create_scratch_folder`` can be deleted, so a mistyped
argument or setting cannot cause data loss. Use ``plan_deletion`` to plan deleting any other tree.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trainyard.jobs.reports import IncompleteJobError, run_and_report
from trainyard.operators.balancing import (
    DEFAULT_MAX_PATHS,
    BinLimits,
    distribute_to_tasks,
)
from trainyard.scratch import ScratchFolder, is_own_scratch
from trainyard.sources.files import is_remote
from trainyard.sources.listing import list_trees
from trainyard.storage import Location
from trainyard.tasks import Row, RowFunction, map_rows, map_concurrently

_REPORT_SCHEMA = (
    "root string, rel_path string, size_bytes long, outcome string, error string"
)


@dataclass(frozen=True)
class DeletionResult:
    """Truthy if any root existed and all were deleted. ``report`` has each entry's ``outcome``."""

    deleted: bool
    report: DataFrame

    def __bool__(self) -> bool:
        return self.deleted


def require_deletable(*folders: object) -> None:
    """Raise ``PermissionError`` unless every folder is a scratch folder created by this run."""
    for folder in folders:
        if not is_own_scratch(folder):
            raise PermissionError(
                f"refusing to delete {folder}: not a scratch folder of this run"
            )
        if (status := folder.status()) and not status.is_dir:
            raise NotADirectoryError(folder.uri)


def delete_tree(
    spark: SparkSession,
    *folders: ScratchFolder,
    max_paths: int = DEFAULT_MAX_PATHS,
    num_partitions: int | None = None,
    strict: bool = True,
) -> DeletionResult:
    """Recursively delete folders: files first, then directories, then the roots.

    Missing folders are ignored. Entries that could not be deleted are reported as ``failed`` and
    raise ``IncompleteJobError`` if ``strict`` is set.
    """
    require_deletable(*folders)
    existing = [folder for folder in folders if folder.exists()]
    entries = list_trees(spark, existing).withColumn("mtime_ms", lit(None).cast("long"))
    report = remove_entries(existing, entries, max_paths, num_partitions)
    remaining = [folder for folder in existing if folder.exists()]
    if remaining and strict:
        raise IncompleteJobError(f"could not delete all of {remaining[0]}", report)
    return DeletionResult(bool(existing) and not remaining, report)


def remove_entries(
    folders: Sequence[ScratchFolder],
    entries: DataFrame,
    max_paths: int = DEFAULT_MAX_PATHS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Delete the given manifest entries from the folders, then remove any root left empty.

    A file is kept if its row has an ``mtime_ms`` that no longer matches, and non-empty directories
    are kept. Deletion cost does not depend on file size, so bins are limited only by
    ``max_paths``.
    """
    require_deletable(*folders)
    roots = {folder.uri: folder for folder in folders}

    def delete_file(row: Row) -> Row:
        error = _delete_file(roots[row["root"]] / row["rel_path"], row["mtime_ms"])
        return {**row, "outcome": "failed" if error else "deleted", "error": error}

    def delete_files(rows: Iterator[Row]) -> Iterator[Row]:
        return map_concurrently(delete_file, rows, is_remote)

    def prune_dirs(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            _prune_empty_dirs(roots[row["root"]], row["rel_path"])
            yield {**row, "outcome": "deleted"}

    def verify_deleted(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            if (roots[row["root"]] / row["rel_path"]).exists():
                row.update(outcome="failed", error="the directory is still there")
            yield row

    def distribute(df: DataFrame) -> DataFrame:
        projected = df.select("root", "rel_path", "size_bytes", "mtime_ms")
        binned = distribute_to_tasks(
            projected, BinLimits(max_paths, max_bytes=0), num_partitions
        )
        return projected if binned is None else binned

    def run_step(step: RowFunction, df: DataFrame) -> DataFrame:
        outcomes = map_rows(df, step, _REPORT_SCHEMA)
        return run_and_report("delete", outcomes, ["rel_path", "error"], strict=False)

    files_df = run_step(delete_files, distribute(entries.filter(~col("is_dir"))))
    dirs_df = run_step(prune_dirs, distribute(entries.filter(col("is_dir"))))
    roots_deleted = [_remove_if_empty(folder) for folder in folders]
    return files_df.unionByName(
        dirs_df if all(roots_deleted) else run_step(verify_deleted, dirs_df)
    )


def _delete_file(file: Location, listed_mtime_ms: int | None) -> str | None:
    """Delete a file and return the error message, if any. A missing file is not an error."""
    filesystem, path = file.resolve()
    try:
        status = None if listed_mtime_ms is None else file.status()
        if status and status.mtime_ms != listed_mtime_ms:
            return "the file changed after it was listed"
        filesystem.delete_file(path)
    except FileNotFoundError:
        return None
    except OSError as error:
        return str(error)
    return None


def _prune_empty_dirs(root: ScratchFolder, rel_path: str) -> None:
    """Remove a directory if it is empty, then any parents below the root that become empty.

    The task that removes a directory's last child also removes the directory, so a tree of any
    depth is deleted bottom-up in a single stage.
    """
    parts = rel_path.rstrip("/").split("/")
    while parts and _remove_if_empty(root / "/".join(parts)):
        parts.pop()


def _remove_if_empty(folder: Location) -> bool:
    filesystem, path = folder.resolve()
    with contextlib.suppress(OSError):
        if folder.is_local:
            os.rmdir(path)
        elif next(folder.children(), None) is None:
            filesystem.delete_dir(path)
    return not folder.exists()
