"""Select the full rows of the documents retained by deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    xxhash64,
)

from trainyard.llm.texts import column, map_values, to_utf8_bytes
from trainyard.scratch import materialize, materialize_with_totals


def select_retained_rows(
    docs: DataFrame,
    retained_keys: DataFrame,
    signature_fn: Callable[[bytes], tuple],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row of ``docs`` for each (id, text signature) pair in ``retained_keys``.

    A unique id identifies its row, so most rows only need a join on id. Rows that share an id are
    distinguished by recomputing their signatures with ``signature_fn``. Ties are broken by a hash
    of all columns, which keeps task retries deterministic. Null ids never match.

    The join uses either the retained or the dropped ids, whichever set is smaller. If Spark can
    broadcast that set, the join shuffles no text; otherwise each text is shuffled once.
    """
    retained_keys = materialize(retained_keys.toDF("id", "signature"))
    input_df = docs.select(
        column(id_col).alias("id"),
        to_utf8_bytes(text_col).alias("text"),
        struct("*").alias("row"),
    )
    input_df = input_df.filter(col("id").isNotNull())
    tagged_ids = input_df.select("id", lit(False).alias("is_choice")).union(
        retained_keys.dropna(subset="id").select("id", lit(True))
    )
    occurrences = count_if(~col("is_choice"))
    id_flags = tagged_ids.groupBy("id").agg(
        (occurrences > 1).alias("is_shared"),
        ((occurrences == 1) & bool_or("is_choice")).alias("stays"),
    )
    ids, totals = materialize_with_totals(
        id_flags, ids=count("*"), staying=count_if("stays")
    )
    duplicate_ids = materialize(ids.filter("is_shared").select("id"))
    most_retained = 2 * totals["staying"] > totals["ids"]
    join_ids = materialize(ids.filter(col("stays") != most_retained).select("id"))
    unique_id_df = input_df.join(
        join_ids, "id", "left_anti" if most_retained else "left_semi"
    )
    signatures_df = map_values(
        input_df.join(duplicate_ids, "id", "left_semi"),
        col("text"),
        signature_fn,
        f"signature {retained_keys.schema['signature'].dataType.simpleString()}",
        keep=["id", "row"],
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    deduped_df = (
        signatures_df.groupBy(*retained_keys.columns)
        .agg(min_hash_row)
        .join(retained_keys, retained_keys.columns, "left_semi")
    )
    return unique_id_df.select("row.*").union(deduped_df.select("row.*"))
