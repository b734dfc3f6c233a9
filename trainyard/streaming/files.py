"""Streaming jobs that process whole files: file changes, downloaded archives and new images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from trainyard.operators.inference import classify_images
from trainyard.operators.ranking import get_latest_rows
from trainyard.sources.archives import unpack_archive_rows
from trainyard.sources.checkpoint import Checkpoint
from trainyard.sources.files import plan_file_writes
from trainyard.sources.image_folder import has_image_name
from trainyard.sources.networks import Network
from trainyard.storage import Location, PathLike, require_disjoint
from trainyard.streaming.base import Schedule

CHANGE_ORDER = ("changed_at", "change_id")
PREDICTION_SCHEMA = (
    "rel_path string, model_id long, decoded boolean, predicted int, top_logit double"
)


def stream_sync_files(
    changes_df: DataFrame, dest: PathLike, checkpoint: PathLike, schedule: Schedule
) -> StreamingQuery:
    """Apply a stream of file changes to a staged copy and its checkpoint.

    Delete events are ignored because a sync never removes files. Each checkpoint record stores the
    timestamp and ID of its change, so stale, late-arriving writes are skipped. Records are
    committed after the files are written, so replaying an interrupted micro-batch is safe.
    """
    checkpoint_table = Checkpoint(changes_df.sparkSession, checkpoint)
    require_disjoint(Location.of(dest), checkpoint_table.folder)

    def sync(batch_df: DataFrame) -> None:
        applied_df = checkpoint_table.read(wanted=batch_df.select("rel_path")).select(
            "rel_path", struct(*CHANGE_ORDER).alias("applied")
        )
        updates_df = (
            get_latest_rows(batch_df, ["rel_path"], CHANGE_ORDER)
            .join(applied_df, "rel_path", "left")
            .filter(col("applied").isNull() | (struct(*CHANGE_ORDER) > col("applied")))
        )
        checkpoint_table.upsert(plan_file_writes(updates_df.drop("applied"), dest))

    return schedule.for_each_batch(
        changes_df.filter(~col("is_delete")).drop("is_delete"), sync
    )


def stream_extract_archives(
    archives_df: DataFrame,
    staging_dir: PathLike,
    report_path: PathLike,
    schedule: Schedule,
) -> StreamingQuery:
    """Extract each incoming archive into its own directory under ``staging_dir``.

    A result row for every archive member and unreadable archive is appended to ``report_path``.
    """
    require_disjoint(*map(Location.of, [staging_dir, report_path, schedule.progress]))
    return schedule.append_to(
        unpack_archive_rows(archives_df, staging_dir), report_path
    )


def stream_classify_images(
    files_df: DataFrame, network: Network, table_path: PathLike, schedule: Schedule
) -> StreamingQuery:
    """Classify incoming images, selected by file name, and append predictions to ``table_path``."""
    images_df = files_df.filter(has_image_name()).select("rel_path", "content")
    return schedule.append_to(classify_images(images_df, network), table_path)
