"""Convert downloaded archives into one table of labelled image bytes per split.

A few large Parquet files are much cheaper to copy, list and read than millions of small images.
The rows have ``rel_path`` and ``content``, so every image operator accepts them directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from trainyard.jobs.ingest import REFUSED_OUTCOMES
from trainyard.jobs.reports import run_and_report
from trainyard.jobs.transfer import CopyOptions, copy_files
from trainyard.scratch import create_scratch_folder
from trainyard.sources.archives import extract_archive_files
from trainyard.sources.image_folder import (
    build_class_index,
    has_image_name,
    filter_class_entries,
)
from trainyard.sources.listing import list_files
from trainyard.sources.tables import SPLITS, read_table
from trainyard.storage import Location, PathLike, require_disjoint
from trainyard.tasks import merge_schemas

SAMPLE_SCHEMA = (
    "rel_path string, archive_name string, member string, split string, class_name string, "
    "label int, size_bytes long, content binary"
)


def archives_to_tables(
    spark: SparkSession,
    archive_dir: PathLike,
    dest: PathLike,
    options: CopyOptions = CopyOptions(),
) -> DataFrame:
    """Build the ``train``, ``val`` and ``classes`` tables and copy them to ``dest``.

    Samples are identified by member name only, and classes are indexed across all archives. Returns
    the unreadable archives and rejected members. ``dest`` must be empty, because files from an
    earlier run would produce duplicate rows.
    """
    require_disjoint(Location.of(archive_dir), Location.of(dest))
    if next(Location.of(dest).children(), None):
        raise FileExistsError(f"{dest} is not empty")
    extracted = extract_archive_files(list_files(spark, archive_dir, files_only=True))
    members = run_and_report(
        "extract", extracted, ["archive_name", "member"], REFUSED_OUTCOMES, False
    )
    files = members.filter(col("outcome") == "extracted").withColumn(
        "rel_path", col("member")
    )
    class_index = build_class_index(files)
    samples = (
        filter_class_entries(files)
        .filter(has_image_name())
        .join(class_index, "class_name")
    )
    samples = samples.withColumn("rel_path", concat_ws("/", "archive_name", "member"))

    scratch_dir = create_scratch_folder(spark, "tables")
    class_index.write.parquet((scratch_dir / "classes").uri)
    for split in SPLITS:
        split_df = samples.filter(col("split") == split).select(
            merge_schemas(SAMPLE_SCHEMA).names
        )
        split_df.write.parquet((scratch_dir / split).uri)
    copy_files(spark, scratch_dir, dest, options)
    failed_members = members.filter(col("outcome").isin(*REFUSED_OUTCOMES))
    return failed_members.select("archive_name", "member", "outcome")


def load_split(spark: SparkSession, tables_dir: PathLike, split: str) -> DataFrame:
    """Load one split's samples from a directory written by ``archives_to_tables``."""
    return read_table(spark, Location.of(tables_dir) / split, schema=SAMPLE_SCHEMA)
