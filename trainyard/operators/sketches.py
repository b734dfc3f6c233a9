"""Approximate aggregations using mergeable sketches: one pass, with fixed-size state per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_seconds,
    xxhash64,
)

from trainyard.scratch import materialize_with_totals

# A quantile's rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 2000
# 2 ** 14 registers give distinct counts a standard error below 1%.
DISTINCT_PRECISION_BITS = 14
# Tracking 20,000 items keeps the error of each count below 0.03% of the rows.
MAX_TRACKED_ITEMS = 20_000

_SECONDS_PER_DAY = 86_400
_SKETCHES_PER_MERGE = 256


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *exact_aggs: Column,
) -> DataFrame:
    """Compute ``exact_aggs`` and approximate ``quantiles`` of ``value_col`` for each group."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        df.groupBy(*group_cols)
        .agg(*exact_aggs, estimates.alias("_estimates"))
        .withColumns(
            {name: col("_estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("_estimates")
    )


def estimate_daily_distinct(
    df: DataFrame, timestamp_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the row count and approximate daily and cumulative distinct key counts per UTC day."""
    day = date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
    daily_df = df.groupBy(day.alias("day")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(*keys), DISTINCT_PRECISION_BITS).alias("sketch"),
    )
    # The window processes one sketch per calendar day, regardless of table size.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_df.select(
        "day",
        "rows",
        _estimate_distinct(col("sketch")).alias("that_day"),
        _estimate_distinct(cumulative_sketch).alias("so_far"),
    )


def find_frequent_items(df: DataFrame, item: Column, min_support: float) -> DataFrame:
    """Return items whose estimated ``rows`` make up at least ``min_support`` of ``all_rows``.

    Sketches are merged per group of input partitions, so that no task receives a sketch from every
    partition. The per-group estimates are then summed.
    """
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    estimates = expr(f"approx_top_k(item, {MAX_TRACKED_ITEMS}, {MAX_TRACKED_ITEMS})")
    partial_counts_df, totals = materialize_with_totals(
        df.select(item.alias("item"), merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), estimates.alias("estimates")),
        rows=coalesce(F.sum("rows"), lit(0)),
    )
    return (
        partial_counts_df.select(inline("estimates"))
        .groupBy("item")
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") >= totals["rows"] * min_support)
        .withColumn("all_rows", lit(totals["rows"]).cast("long"))
    )


def _estimate_distinct(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the result independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
