"""Per-epoch sample ordering, sharding across workers, and batching."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
)

from trainyard.functions.draws import DEFAULT_SEED, seeded_hash
from trainyard.operators.ranking import with_position

DEFAULT_BATCH_SIZE = 32


def repeat_per_epoch(samples_df: DataFrame, epochs: Iterable[int]) -> DataFrame:
    """Repeat every sample once per ``epoch``."""
    return samples_df.withColumn("epoch", explode(lit(list(epochs)).cast("array<int>")))


def with_validation_order(
    samples_df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos`` and ``group_rows`` in validation order: by ``label``, then by ``key``."""
    return with_position(samples_df, [col("label").asc_nulls_last(), key], group_cols)


def with_shuffled_order(
    samples_df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``pos``, a new uniformly random permutation for each ``epoch``, and ``group_rows``."""
    sort_hash = seeded_hash(seed, "shuffle", "epoch", key)
    # Hashes are uniform, so their leading bits split an epoch into balanced ranges, a few per task.
    num_partitions = int(
        samples_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_id = shiftright(sort_hash, 64 - (4 * num_partitions).bit_length())
    return with_position(samples_df, [sort_hash, key], ["epoch"], ranges=range_id)


def assign_shards(ordered_df: DataFrame, workers: int) -> DataFrame:
    """Shard ordered samples round-robin, adding ``shard``, ``shard_pos`` and ``is_pad``.

    Workers train synchronously, so each needs the same number of samples. The sequence is padded to
    a multiple of ``workers`` by wrapping around to its start.
    """
    if workers < 1:
        raise ValueError("workers must be positive")
    padded_count = expr(f"(group_rows + {workers - 1:d}) div {workers:d} * {workers:d}")
    positions = explode(sequence("pos", padded_count - 1, "group_rows"))
    return ordered_df.withColumn("pos", positions).withColumns(
        {
            "shard": pmod("pos", lit(workers)).cast("int"),
            "shard_pos": expr(f"pos div {workers:d}"),
            "is_pad": col("pos") >= col("group_rows"),
        }
    )


def assign_batches(
    ordered_df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, workers: int = 1
) -> DataFrame:
    """Shard ordered samples and assign batch ids per worker; only the last batch may be partial.

    Worker batches with the same ``batch_id`` form the global batch for that step.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    sharded_df = assign_shards(ordered_df, workers)
    return sharded_df.withColumn("batch_id", expr(f"shard_pos div {batch_size:d}"))


def stack_batches(
    batched_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect ``columns`` into ordered arrays, one row per group, ``shard`` and ``batch_id``."""
    sorted_samples = array_sort(collect_list(struct("shard_pos", *columns)))
    keys = [*group_cols, "shard", "batch_id"]
    stacked_df = batched_df.groupBy(*keys).agg(sorted_samples.alias("_members"))
    return stacked_df.select(
        *keys, *(col("_members")[name].alias(name) for name in columns)
    )


def plan_epochs(
    samples_df: DataFrame,
    key: str,
    epochs: Iterable[int],
    batch_size: int = DEFAULT_BATCH_SIZE,
    workers: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For each epoch, shuffle the samples, shard them across workers and assign batch ids."""
    ordered_df = with_shuffled_order(repeat_per_epoch(samples_df, epochs), key, seed)
    return assign_batches(ordered_df, batch_size, workers)


def build_worker_batches(
    plan_df: DataFrame, columns: Sequence[str] = ("features", "label")
) -> DataFrame:
    """Stack an epoch plan into batches, sorted so that each worker reads its batches in order."""
    sort_cols = ("shard", "epoch", "batch_id")
    # A single shuffle covers both the aggregation and the sort.
    partitioned_df = plan_df.repartitionByRange(*sort_cols)
    return stack_batches(partitioned_df, columns, ["epoch"]).sortWithinPartitions(
        *sort_cols
    )
