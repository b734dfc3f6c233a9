"""Copy, sync, replicate and move file trees.

Every job lists its source in parallel, packs pending entries into size-balanced bins, copies the
bins in tasks and returns a materialized report with one row per ``dest`` and ``rel_path``. Targets
are overwritten and other destination files are preserved. An entry's ``outcome`` is one of:

``copied``, ``skipped``
    A file was copied, or skipped because its modification time matches the checkpoint.
``mkdir``, ``implied``
    An empty directory was created, or a directory is created implicitly with its contents.
``missing``, ``failed``
    A file was removed after listing, or could not be copied for the reason in ``error``.
``linked_folder``, ``dangling``, ``cycle``
    A symlink was skipped: following links is disabled, its target is missing, or it forms a cycle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, when

from trainyard.jobs.removal import delete_tree, remove_entries, require_deletable
from trainyard.jobs.reports import IncompleteJobError, run_and_report
from trainyard.operators.balancing import BinLimits, distribute_to_tasks
from trainyard.scratch import ScratchFolder, materialize
from trainyard.sources.checkpoint import Checkpoint, record_copies
from trainyard.sources.files import read_chunks, is_remote, get_entry_location
from trainyard.sources.listing import list_files
from trainyard.storage import Location, PathLike, require_disjoint
from trainyard.tasks import Row, map_rows, map_concurrently

_REPORT_SCHEMA = "dest string, rel_path string, outcome string, size_bytes long, mtime_ms long, error string"


@dataclass(frozen=True)
class CopyOptions:
    """Options for how a copy is partitioned and whether failures raise ``IncompleteJobError``.

    If ``num_partitions`` is unset, enough tasks are used to saturate the cluster and give each
    about one bin of large files or a few bins of small ones. With ``follow_links``, symlinked
    directories are copied as regular directories.
    """

    limits: BinLimits = BinLimits()
    num_partitions: int | None = None
    strict: bool = True
    follow_links: bool = False


def copy_files(
    spark: SparkSession,
    source: PathLike,
    dest: PathLike,
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Copy the contents of ``source`` into ``dest``. A single-file source keeps its file name."""
    return fanout_copy(spark, source, [dest], options)


def fanout_copy(
    spark: SparkSession,
    source: PathLike,
    dests: Sequence[PathLike],
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Replicate ``source`` to every destination, listing and balancing it only once."""
    _validate_folders(source, dests)
    return run_transfer(
        _plan_from_source(spark, source, options), dests, options=options
    )


def sync_files(
    spark: SparkSession,
    source: PathLike,
    dest: PathLike,
    checkpoint: PathLike | None,
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Incrementally copy files whose modification time does not match the checkpoint.

    A blank ``checkpoint`` disables checkpointing. Tasks record files as they complete, so
    rerunning an interrupted sync resumes it.
    """
    state = Checkpoint.optional(spark, checkpoint)
    _validate_folders(source, [dest], state)
    return run_transfer(
        _plan_from_source(spark, source, options, state), [dest], state, options
    )


def stage_dataset(
    spark: SparkSession,
    source: PathLike,
    dest: PathLike,
    checkpoint: PathLike,
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Fully refresh a staged dataset: clear the checkpoint, then copy and record every file.

    This fixes drift that a sync cannot detect, such as a missing target or an edit that preserved
    the modification time.
    """
    state = Checkpoint(spark, checkpoint)
    _validate_folders(source, [dest], state)
    plan = _plan_from_source(spark, source, options)
    state.clear()
    return run_transfer(plan, [dest], state, options)


def move_files(
    spark: SparkSession,
    source: ScratchFolder,
    dest: PathLike,
    checkpoint: PathLike | None = None,
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Sync a scratch folder created by this run to ``dest``, then delete it.

    Only copied or skipped files are removed from the source. Files that failed, changed or were
    added during the move are kept, along with their parent directories. An empty source is kept.
    """
    require_deletable(source)
    if options.follow_links:
        raise ValueError(
            "a move that followed links would remove the files behind them"
        )
    report = sync_files(spark, source, dest, checkpoint, replace(options, strict=False))
    if next(source.children(), None) is None:
        return report
    is_synced = col("outcome").isin("copied", "skipped", "mkdir", "implied")
    synced = report.filter(is_synced).withColumns(
        {"root": lit(source.uri), "is_dir": col("rel_path").endswith("/")}
    )
    remove_entries([source], synced, options.limits.max_paths, options.num_partitions)
    if options.strict and source.exists():
        raise IncompleteJobError(
            f"some entries could not be moved out of {source}", report
        )
    return report


def refresh_replicas(
    spark: SparkSession,
    source: PathLike,
    dest: PathLike,
    replicas: Sequence[PathLike],
    checkpoint: PathLike,
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Rebuild the copies of a table folder: ``dest`` with its checkpoint, then the replicas.

    A rewritten table has new file names, so leftover files would produce duplicate rows. Any of
    these folders that exist are deleted first and must be scratch folders created by this run.
    """
    state = Checkpoint(spark, checkpoint)
    _validate_folders(source, [dest, *replicas], state)
    plan = _plan_from_source(spark, source, options)
    folders = map(Location.of, [dest, *replicas, checkpoint])
    if stale_folders := [folder for folder in folders if folder.exists()]:
        delete_tree(spark, *stale_folders)
    report = run_transfer(plan, [dest], state, options)
    return report.unionByName(run_transfer(plan, replicas, options=options))


def plan_transfer(
    manifest: DataFrame, checkpoint: Checkpoint | None = None
) -> DataFrame:
    """Add an ``is_due`` flag for the entries to transfer: changed files and empty directories."""
    columns = ["root", "rel_path", "is_dir", "size_bytes", "mtime_ms", "skipped_link"]
    is_due = when(isnotnull("skipped_link"), False).when(col("is_dir"), col("is_empty"))
    if checkpoint is None or checkpoint.is_blank():
        return manifest.select(*columns, is_due.otherwise(True).alias("is_due"))
    is_due = is_due.otherwise(col("change") != "unchanged")
    return materialize(
        checkpoint.compare(manifest).select(*columns, is_due.alias("is_due"))
    )


def run_transfer(
    plan: DataFrame,
    dests: Sequence[PathLike],
    checkpoint: Checkpoint | None = None,
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Execute a transfer plan, or any subset of one, and return its report."""
    targets = [Location.of(dest) for dest in dests]
    if checkpoint is not None and len(targets) != 1:
        raise ValueError("a checkpoint belongs to exactly one destination")

    noop_outcome = when(col("is_dir"), "implied").otherwise("skipped")
    noop_report = plan.filter(~col("is_due")).select(
        explode(lit([target.uri for target in targets]).cast("array<string>")).alias(
            "dest"
        ),
        "rel_path",
        coalesce("skipped_link", noop_outcome).alias("outcome"),
        "size_bytes",
        "mtime_ms",
        lit(None).cast("string").alias("error"),
    )
    binned = distribute_to_tasks(
        plan.filter("is_due"), options.limits, options.num_partitions, len(targets)
    )
    if binned is None:
        return noop_report
    delta = checkpoint.open_delta() if checkpoint else None

    def copy_partition(entries: Iterator[Row]) -> Iterator[Row]:
        outcomes = map_concurrently(
            lambda entry: _copy_entry(entry, targets[entry["copy"]]),
            entries,
            lambda entry: is_remote(entry) or not targets[entry["copy"]].is_local,
        )
        return record_copies(outcomes, delta) if delta else outcomes

    outcomes = map_rows(binned, copy_partition, _REPORT_SCHEMA)
    report = run_and_report(
        "copy", outcomes, ["rel_path", "error"], strict=options.strict
    )
    return report.unionByName(noop_report)


def _plan_from_source(
    spark: SparkSession,
    source: PathLike,
    options: CopyOptions,
    state: Checkpoint | None = None,
) -> DataFrame:
    return plan_transfer(
        list_files(spark, source, follow_links=options.follow_links), state
    )


def _validate_folders(
    source: PathLike, dests: Sequence[PathLike], checkpoint: Checkpoint | None = None
) -> None:
    require_disjoint(
        *map(Location.of, [source, *dests]), checkpoint and checkpoint.folder
    )


def _copy_entry(entry: Row, dest: Location) -> Row:
    result = {**entry, "dest": dest.uri}
    source = get_entry_location(entry)
    target = dest / entry["rel_path"]
    try:
        if entry["is_dir"]:
            target.make_dir()
            return {**result, "outcome": "mkdir"}
        with source.open() as reader, target.create(entry["mtime_ms"]) as writer:
            writer.writelines(read_chunks(reader, reader.size()))
    except OSError as error:
        if isinstance(error, FileNotFoundError) and not source.exists():
            return {**result, "outcome": "missing"}
        return {**result, "outcome": "failed", "error": str(error)}
    return {**result, "outcome": "copied"}
