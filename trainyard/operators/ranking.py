"""Exact row numbering and latest-row selection for groups of any size.

``row_number`` over a window sorts each group in a single task. This module range-partitions the
whole table instead, so a large group is distributed across as many tasks as it needs. A *run* is
the rows of one group within one range. The window processes only one summary row per run, and each
row's number is derived from its offset within its run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from trainyard.operators.joins import join_lookup
from trainyard.scratch import materialize


class SortedRuns:
    """A table sorted by ``keys`` and then ``order``, split into runs of equal keys.

    ``runs`` has one row per run: the keys, ``run_rows``, and ``run_start``, which increases
    monotonically with the sort order.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        position_cols = {
            "_range": spark_partition_id(),
            "_serial": monotonically_increasing_id(),
        }
        # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
        self._rows = materialize(sorted_df.withColumns(position_cols))
        self._run_keys = [*keys, "_range"]
        self.runs = self._rows.groupBy(*self._run_keys).agg(
            F.min("_serial").alias("run_start"), count("*").alias("run_rows")
        )

    def rows_with(self, runs_df: DataFrame, *columns: str) -> DataFrame:
        """Join ``columns`` of an enriched ``runs`` to the rows and add a 0-based ``run_index``."""
        lookup_df = runs_df.select(*self._run_keys, "run_start", *columns)
        return (
            join_lookup(self._rows, lookup_df, self._run_keys)
            .withColumn("run_index", col("_serial") - col("run_start"))
            .drop("_range", "_serial", "run_start")
        )


class FixedRangeRuns:
    """A variant of ``SortedRuns`` for sort orders whose balanced ranges are known in advance.

    The input is neither sampled nor materialized. It is read twice, so it must be deterministic.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        ranges: Column,
    ):
        self._rows = df.withColumn("run_start", ranges)
        self._run_keys = [*keys, "run_start"]
        self._order = order
        self.runs = self._rows.groupBy(*self._run_keys).agg(
            count("*").alias("run_rows")
        )

    def rows_with(self, runs_df: DataFrame, *columns: str) -> DataFrame:
        run_window = Window.partitionBy(*self._run_keys).orderBy(*self._order)
        joined_df = join_lookup(
            self._rows, runs_df.select(*self._run_keys, *columns), self._run_keys
        )
        return joined_df.withColumn(
            "run_index", row_number().over(run_window) - 1
        ).drop("run_start")


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    name: str = "pos",
    ranges: Column | None = None,
) -> DataFrame:
    """Add each row's 0-based position within its group, and the group size as ``group_rows``.

    ``order`` should be unique within a group; ties are broken arbitrarily. ``ranges`` is an
    optional bucket id that increases with the sort order and splits every group evenly.
    """
    if ranges is None:
        table = SortedRuns(df, group_cols, order)
    else:
        table = FixedRangeRuns(df, group_cols, order, ranges)
    # A group has at most one run per range, so the window size does not grow with its row count.
    group_window = Window.partitionBy(*group_cols)
    runs_df = table.runs.withColumns(
        {
            "_before": F.sum("run_rows").over(group_window.orderBy("run_start"))
            - col("run_rows"),
            "group_rows": F.sum("run_rows").over(group_window),
        }
    )
    return (
        table.rows_with(runs_df, "_before", "group_rows")
        .withColumn(name, col("_before") + col("run_index"))
        .drop("_before", "run_index")
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order`` values.

    Map-side partial aggregation means a hot key costs no more than any other key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = max_by(struct(*order, *value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)
