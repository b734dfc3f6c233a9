"""List directory trees in parallel to build a *manifest*.

A manifest has one row per file and directory under a root, including hidden and empty ones:

``root``, ``rel_path``, ``full_path``
    The root directory, the path relative to it, and the two joined. Directories end in a slash.
``is_dir``, ``is_empty``, ``depth``
    ``is_empty`` is populated for directories in a recursive listing. Depth 1 is the top level.
``size_bytes``, ``mtime_ms``
    0 and null for directories.
``skipped_link``
    Why a symlink was not followed: it is ``dangling``, points to an ancestor directory (``cycle``),
    or points to a directory while ``follow_links`` is off (``linked_folder``). Otherwise null.
"""

from __future__ import annotations

import functools
import os
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from trainyard import java, stores
from trainyard.functions import paths
from trainyard.operators.manifests import is_selected
from trainyard.scratch import materialize_with_totals
from trainyard.storage import LINK_STATUS, Location, PathLike
from trainyard.tasks import (
    Row,
    merge_schemas,
    create_local_dataframe,
    map_rows,
    compute_task_count,
)

# Per-task budget of entries to visit before deferring the rest to the next pass: its initial
# value, growth factor per pass and upper limit, and the cost in entries of opening a directory.
FIRST_ALLOWANCE = 10_000
_WALK_BUDGET_GROWTH = 4
_MAX_WALK_BUDGET = 1_000_000
_FOLDER_COST = 10

_WALK_SCHEMA = (
    "root string, rel_path string, pending boolean, is_dir boolean, is_empty boolean, "
    "size_bytes long, mtime_ms long, skipped_link string"
)


class _ListingScope(NamedTuple):
    recursive: bool
    follow_links: bool = False
    top_names: Sequence[str] | None = None


def list_files(
    spark: SparkSession,
    root: PathLike,
    recursive: bool = True,
    files_only: bool = False,
    follow_links: bool = False,
) -> DataFrame:
    """List a directory, or a single file by its base name. Raise if ``root`` does not exist."""
    location = Location.of(root)
    if not location.exists():
        raise FileNotFoundError(location.uri)
    manifest_df = list_trees(spark, [location], recursive, follow_links)
    return manifest_df.filter(is_selected(files_only=files_only))


def list_trees(
    spark: SparkSession,
    roots: Sequence[PathLike],
    recursive: bool = True,
    follow_links: bool = False,
) -> DataFrame:
    """List multiple roots in one job, skipping any that do not exist."""
    starts = []
    for root in map(Location.of, roots):
        if status := root.status():
            starts.append((root, "") if status.is_dir else (root.parent, root.name))
    return _walk_in_passes(spark, starts, _ListingScope(recursive, follow_links))


def list_subfolders(
    spark: SparkSession,
    root: PathLike,
    names: Sequence[str],
    follow_links: bool = False,
) -> DataFrame:
    """List the named subdirectories of ``root`` that exist, plus any skipped top-level symlinks."""
    location = Location.of(root)
    if not location.exists():
        raise FileNotFoundError(location.uri)
    if location.is_local:
        return _walk_in_passes(
            spark, [(location, "")], _ListingScope(True, follow_links, names)
        )
    subdirs = [
        name
        for name in names
        if (status := (location / name).status()) and status.is_dir
    ]
    return _walk_in_passes(
        spark, [(location, f"{name}/") for name in subdirs], _ListingScope(True)
    )


def _walk_in_passes(
    spark: SparkSession, starts: Sequence[tuple[Location, str]], scope: _ListingScope
) -> DataFrame:
    """Traverse the trees in passes, repartitioning unvisited paths across tasks after each pass.

    The number of passes is logarithmic in the tree's size, regardless of depth. To limit skew, a
    large subtree is split up as soon as it exhausts one task's budget.

    Remote stores are listed through their Hadoop connector if available, one level per pass. The
    connector paginates directory listings, whereas PyArrow would return all entries at once.
    """
    seed_rows = [{"root": root.uri, "rel_path": rel_path} for root, rel_path in starts]
    pending_df = create_local_dataframe(spark, seed_rows, _WALK_SCHEMA)
    num_pending = len(seed_rows)
    listed_dfs = [] if num_pending else [pending_df]
    budget = FIRST_ALLOWANCE
    use_hadoop_listing = all(
        path[-1:] in ("", "/")
        and not root.is_local
        and stores.has_hadoop_connector(spark, root.store)
        for root, path in starts
    )
    while num_pending:
        paths_df = pending_df.select("root", "rel_path")
        if use_hadoop_listing:
            options = stores.get_hadoop_conf(spark), scope.recursive
            walk_df = java.flat_map(
                paths_df, "ListFolders", merge_schemas(_WALK_SCHEMA), *options
            )
        else:
            walk_partition = functools.partial(_walk, allowance=budget, scope=scope)
            walk_df = map_rows(paths_df, walk_partition, _WALK_SCHEMA)
        entries_df, totals = materialize_with_totals(
            walk_df, waiting=count_if("pending")
        )
        listed_dfs.append(entries_df.filter(~col("pending")))
        num_pending = totals["waiting"]
        budget = min(budget * _WALK_BUDGET_GROWTH, _MAX_WALK_BUDGET)
        num_partitions = compute_task_count(spark, num_pending, num_pending / budget)
        pending_df = entries_df.filter("pending").repartition(
            num_partitions, "root", "rel_path"
        )
    return functools.reduce(DataFrame.unionByName, listed_dfs).select(
        "root",
        "rel_path",
        paths.join_path("root", "rel_path").alias("full_path"),
        "is_dir",
        "is_empty",
        paths.depth("rel_path").alias("depth"),
        "size_bytes",
        "mtime_ms",
        "skipped_link",
    )


def _walk(
    assigned: Iterator[Row], allowance: int, scope: _ListingScope
) -> Iterator[Row]:
    """Visit every assigned path, descending breadth-first until the entry budget is exhausted."""
    for row in assigned:
        root = Location.of(row["root"])
        base = {"root": root.uri, "pending": False}
        queue = deque([row["rel_path"]])
        while queue:
            rel_path = queue.popleft()
            if rel_path and not rel_path.endswith("/"):
                status = (root / rel_path).status()
                if status and not status.is_dir:
                    yield {**base, "rel_path": rel_path, **status._asdict()}
                continue

            allowance -= _FOLDER_COST
            is_empty = True
            for name, status in (root / rel_path).children():
                allowance -= 1
                is_empty, skip_reason = False, None
                if status is LINK_STATUS:
                    skip_reason = _get_skip_reason(
                        root / (rel_path + name), scope.follow_links
                    )
                    status = (
                        LINK_STATUS
                        if skip_reason
                        else LINK_STATUS._replace(is_dir=True)
                    )
                if not (
                    rel_path
                    or skip_reason
                    or scope.top_names is None
                    or name in scope.top_names
                ):
                    continue
                child = (
                    f"{rel_path}{name}/"
                    if status and status.is_dir
                    else rel_path + name
                )
                if status and not (status.is_dir and scope.recursive):
                    yield {
                        **base,
                        "rel_path": child,
                        "skipped_link": skip_reason,
                        **status._asdict(),
                    }
                elif allowance > 0:
                    queue.append(child)
                else:
                    yield {"root": root.uri, "rel_path": child, "pending": True}
            if rel_path:
                dir_fields = {"is_dir": True, "is_empty": is_empty, "size_bytes": 0}
                yield {**base, "rel_path": rel_path, **dir_fields}


def _get_skip_reason(link: Location, follow_links: bool) -> str | None:
    """Return the reason to skip a symlink, or ``None`` if it should be followed.

    A symlink is a cycle if it points to any directory on the traversal path or an ancestor of one.
    """
    if not os.path.isdir(link.path):
        return "dangling"
    target_parts, ancestor = link.pieces(), link
    while ancestor.path:
        ancestor = ancestor.parent
        if ancestor.pieces()[: len(target_parts)] == target_parts:
            return "cycle"
    return None if follow_links else "linked_folder"
