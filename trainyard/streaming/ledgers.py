"""Streaming jobs for store listings and copy ledger records.

Rows can arrive arbitrarily late, so there is no watermark and late data is never dropped. State
therefore grows with the number of files; it is keyed by file, so a large job does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trainyard.operators import changes
from trainyard.scratch import materialize_partitioned
from trainyard.sources.keyed_table import KeyedTable
from trainyard.sources.tables import FILE_KEYS, SCHEMAS
from trainyard.storage import PathLike
from trainyard.streaming.base import Schedule, deduplicate_within_batches

QUEUE_SCHEMA = (
    "job_id long, full_path string, size_bytes long, listed_at timestamp, reason string"
)

_PROGRESS_SCHEMA = "job_id long, hour_start timestamp, records long, empty_records long, last_written_at timestamp"


def get_records_table(spark: SparkSession, folder: PathLike) -> KeyedTable:
    """Return the table maintained by ``stream_ledger_state``."""
    return KeyedTable(
        spark, folder, SCHEMAS["copy_ledger"], FILE_KEYS, changes.RECORD_ORDER
    )


def get_progress_table(spark: SparkSession, folder: PathLike) -> KeyedTable:
    """Return the table maintained by ``stream_copy_progress``."""
    return KeyedTable(spark, folder, _PROGRESS_SCHEMA, ["job_id", "hour_start"])


def stream_ledger_state(
    ledger_df: DataFrame, table_path: PathLike, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest record for each file into the table at ``table_path``.

    The table keeps the latest record per key on upsert, so late records need no streaming state.
    """
    records_table = get_records_table(ledger_df.sparkSession, table_path)
    return schedule.for_each_batch(
        ledger_df,
        lambda batch_df: records_table.upsert(
            changes.get_latest_records(batch_df, FILE_KEYS)
        ),
    )


CURRENT_RECORDS_SQL = """
SELECT DISTINCT ON (job_id, full_path) job_id, full_path, mtime_text, written_at
FROM copy_ledger ORDER BY written_at DESC, mtime_text DESC
"""


def stream_copy_progress(
    ledger_df: DataFrame, table_path: PathLike, schedule: Schedule
) -> StreamingQuery:
    """Upsert each job's hourly count of completed files into the table at ``table_path``."""
    progress_table = get_progress_table(ledger_df.sparkSession, table_path)
    progress_df = changes.compute_hourly_progress(deduplicate_within_batches(ledger_df))
    return schedule.for_each_batch(progress_df, progress_table.upsert, mode="update")


HOURLY_PROGRESS_SQL = """
SELECT job_id, to_timestamp(epoch_ms(written_at) // 3600000 * 3600) AS hour_start,
       count(*) AS records, count(*) FILTER (mtime_text = '') AS empty_records,
       max(written_at) AS last_written_at
FROM (SELECT DISTINCT * FROM copy_ledger) GROUP BY job_id, hour_start
"""


def stream_changed_files(
    listing_df: DataFrame,
    ledger_df: DataFrame,
    queue_path: PathLike,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each new or modified file in the listing stream to ``queue_path`` exactly once.

    ``ledger_df`` is static. Its latest records are materialized when the stream starts and stay
    partitioned by file, so each micro-batch shuffles only its own rows. Deduplication across
    batches runs after the comparison, so state is kept only for changed files.
    """
    latest_df = materialize_partitioned(
        changes.get_latest_records(ledger_df, FILE_KEYS).drop("written_at")
    )
    changed_df = changes.find_changed_files(
        deduplicate_within_batches(listing_df), latest_df, FILE_KEYS
    ).drop("mtime_ms")
    return schedule.append_to(changed_df.dropDuplicates(FILE_KEYS), queue_path)


CHANGE_QUEUE_SQL = f"""
SELECT DISTINCT job_id, full_path, size_bytes, listed_at,
       if(mtime_text IS NULL, 'new', 'modified') AS reason
FROM store_listing LEFT JOIN ({CURRENT_RECORDS_SQL}) USING (job_id, full_path)
WHERE NOT ends_with(full_path, '/') AND NOT coalesce(mtime_text = CAST(mtime_ms AS VARCHAR), false)
"""
