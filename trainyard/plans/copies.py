"""Queries that validate, preview and plan copy jobs from their file listings and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from trainyard.functions import paths
from trainyard.operators import balancing, changes, manifests, sketches
from trainyard.scratch import create_scratch_folder
from trainyard.sources.keyed_table import KeyedTable
from trainyard.sources.tables import FILE_KEYS, SCHEMAS, load_table

# Directories with 0.5% of all files must be reported and those below 0.4% must not. Using the
# midpoint as the threshold allows for estimation error in both directions.
CROWDED_DIR_MIN_SHARE = 0.0045


def _load_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "store_listing").dropDuplicates(FILE_KEYS)


def _load_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.get_latest_records(
        load_table(spark, tables_dir, "copy_ledger"), FILE_KEYS
    )


_LISTING_CTE = "listing AS (SELECT DISTINCT * FROM store_listing)"

_CHANGED_CTES = f"""{_LISTING_CTE},
records AS (
    SELECT * FROM copy_ledger
    QUALIFY row_number() OVER (
        PARTITION BY job_id, full_path ORDER BY written_at DESC, mtime_text DESC) = 1
),
changed AS (
    SELECT l.*, CASE WHEN r.mtime_text IS NULL THEN 'new' ELSE 'modified' END AS reason
    FROM listing l LEFT JOIN records r USING (job_id, full_path)
    WHERE NOT ends_with(l.full_path, '/')
      AND NOT coalesce(r.mtime_text = CAST(l.mtime_ms AS VARCHAR), false)
)"""

_REBASED_CTES = f"""{_LISTING_CTE},
rebased AS (
    SELECT l.*, j.dest_path,
           CASE WHEN starts_with(full_path, root || '/') THEN substr(full_path, length(root) + 2)
                WHEN full_path = root THEN string_split(full_path, '/')[-1] END AS rel_path
    FROM listing l
    LEFT JOIN (SELECT *, rtrim(source_path, '/') AS root FROM copy_jobs) j USING (job_id)
)"""

# Sequentially bin-packs "entries" (pack_id, job_id, full_path, size_bytes, max_paths, max_bytes).
_PACKED_CTES = """weighted AS (
    SELECT *, (size_bytes // 102400 + 1) * 102400 AS weight FROM entries
),
queue AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY pack_id ORDER BY weight, full_path, job_id) AS turn,
           CASE WHEN max_bytes > 0 THEN least(max_bytes, max(weight) OVER (PARTITION BY pack_id))
                WHEN max_bytes < 0 THEN max(weight) OVER (PARTITION BY pack_id) END AS cap
    FROM weighted
),
walk(pack_id, turn, bin, used, held) AS (
    SELECT DISTINCT pack_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM queue
    UNION ALL
    SELECT pack_id, turn, bin + opens::INT, weight + if(opens, 0, used), 1 + if(opens, 0, held)
    FROM (
        SELECT q.pack_id, q.turn, q.weight, w.bin, w.used, w.held,
               coalesce(w.used + q.weight > q.cap, false)
                   OR (q.max_paths > 0 AND w.held >= q.max_paths) AS opens
        FROM walk w JOIN queue q ON q.pack_id = w.pack_id AND q.turn = w.turn + 1
    )
),
packed AS (SELECT q.*, w.bin FROM queue q JOIN walk w USING (pack_id, turn))"""


def check_copy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate that each copy job's source, destination and checkpoint paths do not overlap."""
    jobs_df = load_table(spark, tables_dir, "copy_jobs")
    return manifests.validate_copy_paths(jobs_df).select(
        "job_id", "incremental", "verdict"
    )


CHECK_COPY_PATHS_SQL = r"""
WITH resolved AS (
    SELECT job_id, list_transform([source_path, dest_path, checkpoint_path], lambda path:
        CASE WHEN regexp_matches(path, '[^\x00-\x20]') THEN
            list_reduce(list_prepend('/', string_split(path, '/')), lambda kept, piece:
                CASE WHEN piece IN ('', '.') THEN kept
                     WHEN piece = '..' THEN regexp_replace(kept, '[^/]+/$', '')
                     ELSE kept || piece || '/' END)
        END) AS p
    FROM copy_jobs
)
SELECT job_id, p[3] IS NOT NULL AS incremental,
       CASE WHEN p[1] IS NULL OR p[2] IS NULL THEN 'missing_path'
            WHEN starts_with(p[3], p[2]) OR starts_with(p[2], p[3]) THEN 'checkpoint_destination'
            WHEN starts_with(p[3], p[1]) OR starts_with(p[1], p[3]) THEN 'checkpoint_source'
            WHEN starts_with(p[1], p[2]) OR starts_with(p[2], p[1]) THEN 'source_destination'
            ELSE 'ok' END AS verdict
FROM resolved
"""


def select_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select all files (``files``) and top-level entries (``top``) of each listing in one pass."""
    jobs_df = load_table(spark, tables_dir, "copy_jobs")
    selections = array(
        when(manifests.is_selected(files_only=True), "files"),
        when(manifests.is_selected(top_level_only=True), "top"),
    )
    return (
        manifests.rebase_paths(_load_listing(spark, tables_dir), jobs_df, ["job_id"])
        .select(
            explode(selections).alias("selection"),
            *FILE_KEYS,
            paths.is_directory("full_path").alias("is_dir"),
            "size_bytes",
        )
        .filter(col("selection").isNotNull())
    )


SELECT_ENTRIES_SQL = f"""
WITH {_REBASED_CTES}
SELECT 'files' AS selection, job_id, full_path, false AS is_dir, size_bytes
FROM rebased WHERE NOT ends_with(full_path, '/')
UNION ALL
SELECT 'top', job_id, full_path, ends_with(full_path, '/'), size_bytes
FROM rebased WHERE rel_path <> '' AND regexp_full_match(rel_path, '[^/]*/?')
"""


def rebase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each listed entry to its target path under the job's destination."""
    jobs_df = load_table(spark, tables_dir, "copy_jobs")
    rebased_df = manifests.rebase_paths(
        _load_listing(spark, tables_dir), jobs_df, ["job_id"]
    )
    return rebased_df.select(*FILE_KEYS, "rel_path", "target_path")


REBASE_PATHS_SQL = rf"""
WITH {_REBASED_CTES}
SELECT job_id, full_path, rel_path,
       CASE WHEN regexp_matches(dest_path, '[^\x00-\x20]')
            THEN rtrim(dest_path, '/') || '/' || rel_path END AS target_path
FROM rebased
"""


def changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the new and modified files that the next sync must copy, with the reason for each."""
    listing_df = _load_listing(spark, tables_dir)
    records_df = _load_latest_records(spark, tables_dir)
    changed_df = changes.find_changed_files(listing_df, records_df, FILE_KEYS)
    return changed_df.select(*FILE_KEYS, "size_bytes", "mtime_ms", "reason")


CHANGED_FILES_SQL = f"""
WITH {_CHANGED_CTES}
SELECT job_id, full_path, size_bytes, mtime_ms, reason FROM changed
"""


def empty_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the empty directories in the listing, which copying files alone would not create."""
    return manifests.find_empty_dirs(
        load_table(spark, tables_dir, "store_listing"), ["job_id"]
    )


EMPTY_DIRS_SQL = f"""
WITH {_LISTING_CTE},
neighbours AS (
    SELECT *, lead(full_path, 1, '') OVER (PARTITION BY job_id ORDER BY full_path) AS next_path
    FROM listing
)
SELECT job_id, full_path FROM neighbours
WHERE ends_with(full_path, '/') AND NOT starts_with(next_path, full_path)
"""


def directory_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the files and bytes affected by copying or deleting each listed directory."""
    return manifests.compute_directory_sizes(
        _load_listing(spark, tables_dir), ["job_id"]
    )


DIRECTORY_SIZES_SQL = f"""
WITH {_LISTING_CTE}
SELECT d.job_id, d.full_path, count(f.full_path) AS files,
       coalesce(sum(f.size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (NOT contains(substr(f.full_path, length(d.full_path) + 1), '/'))
           AS direct_files,
       max(f.mtime_ms) AS newest_mtime_ms
FROM listing d
LEFT JOIN listing f ON f.job_id = d.job_id AND starts_with(f.full_path, d.full_path)
                   AND NOT ends_with(f.full_path, '/')
WHERE ends_with(d.full_path, '/')
GROUP BY d.job_id, d.full_path
"""


def update_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ledger state after all changed files are copied, with one record per file.

    The latest records are written to a separate table, and the new records are upserted into it.
    """
    schema = f"{SCHEMAS['copy_ledger']}, outcome string"
    ledger = KeyedTable(
        spark, create_scratch_folder(spark, "ledger"), schema, FILE_KEYS
    )
    ledger.replace(
        _load_latest_records(spark, tables_dir).withColumn("outcome", lit("kept"))
    )
    ledger.upsert(
        changes.build_ledger_updates(
            _load_listing(spark, tables_dir), ledger.read(), FILE_KEYS
        )
    )
    return ledger.read()


UPDATE_LEDGER_SQL = f"""
WITH {_CHANGED_CTES},
copied AS (SELECT * FROM changed WHERE mtime_ms IS NOT NULL)
SELECT job_id, full_path, CAST(mtime_ms AS VARCHAR) AS mtime_text, listed_at AS written_at,
       if(reason = 'new', 'inserted', 'updated') AS outcome
FROM copied
UNION ALL
SELECT job_id, full_path, mtime_text, written_at, 'kept'
FROM records ANTI JOIN copied USING (job_id, full_path)
"""


def sync_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each job's new, modified and unchanged files, bytes to copy and stale records."""
    jobs_df = load_table(spark, tables_dir, "copy_jobs")
    return changes.compute_sync_backlog(
        jobs_df,
        _load_listing(spark, tables_dir),
        _load_latest_records(spark, tables_dir),
    )


SYNC_BACKLOG_SQL = rf"""
WITH {_CHANGED_CTES},
incremental AS (SELECT job_id FROM copy_jobs WHERE regexp_matches(checkpoint_path, '[^\x00-\x20]')),
compared AS (
    SELECT job_id, size_bytes,
           CASE WHEN size_bytes IS NULL THEN 'stale'
                WHEN mtime_text IS NULL THEN 'new'
                WHEN mtime_text = CAST(mtime_ms AS VARCHAR) THEN 'unchanged'
                ELSE 'modified' END AS state
    FROM (SELECT * FROM listing WHERE NOT ends_with(full_path, '/')) f
    FULL JOIN (SELECT * FROM records SEMI JOIN incremental USING (job_id)) r
        USING (job_id, full_path)
)
SELECT job_id,
       count(*) FILTER (state = 'new') AS new_files,
       count(*) FILTER (state = 'modified') AS modified_files,
       count(*) FILTER (state = 'unchanged') AS unchanged_files,
       coalesce(sum(size_bytes) FILTER (state IN ('new', 'modified')), 0)::BIGINT AS bytes_to_copy,
       count(*) FILTER (state = 'stale') AS stale_records
FROM copy_jobs LEFT JOIN compared USING (job_id)
GROUP BY job_id
"""


def balance_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin-pack each job's entries using that job's configured limits."""
    entries_df = _load_listing(spark, tables_dir).select(*FILE_KEYS, "size_bytes")
    jobs_df = load_table(spark, tables_dir, "copy_jobs")
    return balancing.balance_by_size(
        entries_df, ["full_path"], ["job_id"], group_limits=jobs_df
    )


BALANCE_BY_SIZE_SQL = f"""
WITH RECURSIVE {_LISTING_CTE},
entries AS (
    SELECT job_id AS pack_id, job_id, full_path, size_bytes,
           coalesce(max_paths, 500) AS max_paths, coalesce(max_bytes, 10737418240) AS max_bytes
    FROM listing LEFT JOIN copy_jobs USING (job_id)
),
{_PACKED_CTES}
SELECT job_id, full_path, size_bytes, weight, bin FROM packed
"""


def plan_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin-pack the entries of all jobs as a single copy, using the default limits."""
    entries_df = _load_listing(spark, tables_dir).select(*FILE_KEYS, "size_bytes")
    return balancing.balance_by_size(entries_df, ["full_path", "job_id"]).drop("weight")


PLAN_COPY_SQL = f"""
WITH RECURSIVE {_LISTING_CTE},
entries AS (
    SELECT 0 AS pack_id, job_id, full_path, size_bytes, 500 AS max_paths, 10737418240 AS max_bytes
    FROM listing
),
{_PACKED_CTES}
SELECT job_id, full_path, size_bytes, bin FROM packed
"""


def plan_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin-pack each job's changed files into balanced copy tasks and return per-task totals."""
    changed_df = changed_files(spark, tables_dir).select(*FILE_KEYS, "size_bytes")
    return (
        balancing.balance_by_size(changed_df, ["full_path"], ["job_id"])
        .groupBy("job_id", "bin")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum("weight").alias("total_weight"),
        )
    )


PLAN_SYNC_SQL = f"""
WITH RECURSIVE {_CHANGED_CTES},
entries AS (
    SELECT job_id AS pack_id, job_id, full_path, size_bytes,
           500 AS max_paths, 10737418240 AS max_bytes
    FROM changed
),
{_PACKED_CTES}
SELECT job_id, bin, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       sum(weight)::BIGINT AS total_weight
FROM packed GROUP BY job_id, bin
"""


def plan_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each tree's entries to sequential waves of bins that can be deleted in parallel."""
    entries_df = _load_listing(spark, tables_dir).select(*FILE_KEYS, "size_bytes")
    return balancing.plan_deletion(entries_df, "job_id").select(
        *FILE_KEYS, "wave", "bin"
    )


PLAN_DELETE_SQL = f"""
WITH {_LISTING_CTE},
levels AS (
    SELECT *, if(ends_with(full_path, '/'), len(string_split(full_path, '/')), NULL) AS level
    FROM listing
),
waves AS (
    SELECT *, coalesce(1 + max(level) OVER (PARTITION BY job_id) - level, 0)::INT AS wave
    FROM levels
)
SELECT job_id, full_path, wave,
       (row_number() OVER (PARTITION BY job_id, wave ORDER BY size_bytes // 102400, full_path) - 1)
           // 500 AS bin
FROM waves
"""


def _load_raw_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "store_listing").filter(
        ~paths.is_directory("full_path")
    )


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate file size quantiles for each job, to help tune its bin limits."""
    return sketches.estimate_quantiles(
        _load_raw_file_listing(spark, tables_dir),
        ["job_id"],
        "size_bytes",
        {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99},
        count("*").alias("file_rows"),
        F.max("size_bytes").alias("max_size_bytes"),
    )


def approx_copied_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily ledger row counts and estimated distinct files, to reveal repeated copies."""
    ledger_df = load_table(spark, tables_dir, "copy_ledger")
    daily_df = sketches.estimate_daily_distinct(ledger_df, "written_at", FILE_KEYS)
    return daily_df.toDF("copy_date", "ledger_rows", "files_that_day", "files_so_far")


def approx_crowded_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find directories that directly contain a large share of all files and slow down listings."""
    files_df = _load_raw_file_listing(spark, tables_dir)
    large_dirs_df = sketches.find_frequent_items(
        files_df, paths.folder_of("full_path"), CROWDED_DIR_MIN_SHARE
    )
    return large_dirs_df.toDF("dir_path", "file_rows", "all_file_rows")
