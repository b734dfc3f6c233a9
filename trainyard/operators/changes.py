"""Change detection by comparing file modification times with those recorded at the last copy.

Times are compared for equality only. An earlier or unknown mtime counts as a change, while new
content with the same mtime does not. A *ledger* stores ``mtime_text`` and ``written_at`` per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from trainyard.functions import paths
from trainyard.operators.ranking import get_latest_rows

# Ordering columns that determine the latest ledger record for a file.
RECORD_ORDER = ("written_at", "mtime_text")


def get_latest_records(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ledger record for each file."""
    return get_latest_rows(
        ledger.select(*keys, "mtime_text", "written_at"), keys, RECORD_ORDER
    )


def compare_with_records(
    files: DataFrame, records: DataFrame, keys: Sequence[str], keep_stale: bool = False
) -> DataFrame:
    """Add ``change`` to each file: ``new``, ``modified`` or ``unchanged``.

    ``records`` must have at most one ``mtime_text`` per key. Times are compared as strings, so an
    empty or truncated record is a mismatch. With ``keep_stale``, records without a matching file
    are returned as ``stale`` rows.
    """
    return (
        files.withColumn("_listed", lit(True))
        .join(
            records.select(*keys, "mtime_text"),
            [*keys],
            "full" if keep_stale else "left",
        )
        .select(*files.columns, _classify_change().alias("change"))
    )


def find_changed_files(
    listing: DataFrame, records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the files that a sync would copy, with a ``reason`` of ``new`` or ``modified``."""
    files = listing.filter(~paths.is_directory("full_path"))
    compared = compare_with_records(files, records, keys)
    return compared.filter(col("change") != "unchanged").withColumnRenamed(
        "change", "reason"
    )


def build_ledger_updates(
    listing: DataFrame, records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the ledger records to upsert for changed files, marked ``inserted`` or ``updated``."""
    return find_changed_files(
        listing.filter(col("mtime_ms").isNotNull()), records, keys
    ).select(
        *keys,
        col("mtime_ms").cast("string").alias("mtime_text"),
        col("listed_at").alias("written_at"),
        when(col("reason") == "new", "inserted").otherwise("updated").alias("outcome"),
    )


def compute_sync_backlog(
    jobs: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Count new, modified and unchanged files, bytes to copy and stale records per ``job_id``.

    A job without a checkpoint ignores its records. That rule is applied after aggregation, so each
    job is joined to one summary row rather than to all of its files.
    """
    files = listing.filter(~paths.is_directory("full_path"))
    compared = compare_with_records(
        files, records, ["job_id", "full_path"], keep_stale=True
    )
    change = col("change")
    change_types = ("new", "modified", "unchanged", "stale")
    totals = compared.groupBy("job_id").agg(
        *(
            count_if(change == change_type).alias(change_type)
            for change_type in change_types
        ),
        count_if(change != "stale").alias("listed"),
        F.sum("size_bytes").alias("listed_bytes"),
        F.sum(when(change != "unchanged", col("size_bytes"))).alias("changed_bytes"),
    )

    def select_total(incremental_col: str, full_copy_col: str | None = None) -> Column:
        total = when(~paths.is_blank("checkpoint_path"), col(incremental_col))
        return coalesce(
            total.otherwise(col(full_copy_col)) if full_copy_col else total, lit(0)
        )

    return jobs.join(totals, "job_id", "left").select(
        "job_id",
        select_total("new", full_copy_col="listed").alias("new_files"),
        select_total("modified").alias("modified_files"),
        select_total("unchanged").alias("unchanged_files"),
        select_total("changed_bytes", full_copy_col="listed_bytes").alias(
            "bytes_to_copy"
        ),
        select_total("stale").alias("stale_records"),
    )


def compute_hourly_progress(ledger: DataFrame) -> DataFrame:
    """Count each job's distinct ledger records per UTC hour. Supports batch and streaming input."""
    hour_start = timestamp_seconds(floor(unix_seconds("written_at") / 3600) * 3600)
    return (
        ledger.dropDuplicates()
        .groupBy("job_id", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("records"),
            count_if(col("mtime_text") == "").alias("empty_records"),
            F.max("written_at").alias("last_written_at"),
        )
    )


def _classify_change() -> Column:
    return (
        when(col("_listed").isNull(), "stale")
        .when(col("mtime_text").isNull(), "new")
        .when(col("mtime_text") == col("mtime_ms").cast("string"), "unchanged")
        .otherwise("modified")
    )
