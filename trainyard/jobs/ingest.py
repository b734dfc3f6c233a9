"""Ingest a directory of downloaded archives into a staged dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trainyard.jobs.reports import run_and_report
from trainyard.jobs.transfer import CopyOptions, stage_dataset
from trainyard.scratch import ScratchFolder, create_scratch_folder
from trainyard.sources.archives import unpack_archive_files
from trainyard.sources.listing import list_files
from trainyard.storage import Location, PathLike, require_disjoint

# Outcomes for archives and members that were not unpacked.
REFUSED_OUTCOMES = ("unreadable", "rejected")


@dataclass(frozen=True)
class IngestionResult:
    """The outcome of each archive member, the copy report and the unpacked directory.

    The directory stays in scratch storage until ``delete_tree`` or ``cleanup_scratch`` removes it.
    """

    members: DataFrame
    copies: DataFrame
    unpacked: ScratchFolder


def unpack_archives(
    spark: SparkSession, archive_dir: PathLike, target: PathLike, strict: bool = False
) -> DataFrame:
    """Unpack each file under ``archive_dir`` into a subdirectory of ``target`` named after it.

    Unreadable archives and rejected members appear in the returned report, or raise if ``strict``.
    """
    require_disjoint(Location.of(archive_dir), Location.of(target))
    members = unpack_archive_files(
        list_files(spark, archive_dir, files_only=True), target
    )
    return run_and_report(
        "unpack", members, ["archive_name", "member"], REFUSED_OUTCOMES, strict
    )


def ingest_archives(
    spark: SparkSession,
    archive_dir: PathLike,
    dest: PathLike,
    checkpoint: PathLike,
    options: CopyOptions = CopyOptions(),
) -> IngestionResult:
    """Unpack archives into scratch storage, then stage the whole tree with a fresh checkpoint."""
    require_disjoint(*map(Location.of, [archive_dir, dest, checkpoint]))
    scratch_dir = create_scratch_folder(spark, "unpacked")
    members = unpack_archives(spark, archive_dir, scratch_dir)
    Location.of(dest).make_dir()
    return IngestionResult(
        members,
        stage_dataset(spark, scratch_dir, dest, checkpoint, options),
        scratch_dir,
    )
