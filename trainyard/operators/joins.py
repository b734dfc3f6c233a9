"""Joins where one side is usually small but is not guaranteed to be."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null

from trainyard.scratch import materialize

SMALL_TABLE_ROWS = 100_000


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a narrow DataFrame, or return ``None`` if it exceeds ``SMALL_TABLE_ROWS`` rows."""
    table = df.limit(SMALL_TABLE_ROWS + 1).toArrow()
    return table if table.num_rows <= SMALL_TABLE_ROWS else None


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to a derived lookup table with one row per key, using null-safe equality.

    The lookup is materialized first, so Spark knows its actual size and broadcasts it only if it is
    small. Otherwise it feeds the join through a plain shuffle, the only plan shape for which Spark
    splits skewed partitions across tasks. Skew handling does not apply when a side is an aggregate.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    materialized_df = materialize(lookup_df.withColumnsRenamed(aliases))
    return rows.join(materialized_df, join_conditions, "left").drop(*aliases.values())
