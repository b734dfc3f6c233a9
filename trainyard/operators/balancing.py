"""Bin packing of entries by cost, to balance the load across copy and delete tasks."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from trainyard.functions import paths
from trainyard.operators.joins import join_lookup
from trainyard.operators.ranking import SortedRuns, with_position
from trainyard.tasks import (
    Row,
    merge_schemas,
    repartition_round_robin,
    map_batches,
    map_rows,
    compute_task_count,
)

# Block size used to compute entry weights, and the default per-bin limits.
BLOCK_BYTES = 100 * 1024
DEFAULT_MAX_PATHS = 500
DEFAULT_MAX_BYTES = 10 * 1024**3

# Task startup takes longer than processing a bin of small files, so each task gets several bins.
_SMALL_BINS_PER_TASK = 8
# Above this many copies, entries are repartitioned across all tasks before being replicated.
_COPIES_IN_PLACE = 4

_PLACEMENT_COLUMNS = ("open_bin", "fit_open_bin", "per_bin")


@dataclass(frozen=True)
class BinLimits:
    """Capacity limits for a single bin.

    A ``max_paths`` of 0 or less disables the entry count limit. Bin weight is capped at the largest
    entry weight, since that entry's task is the slowest anyway. A positive ``max_bytes`` can lower
    that cap, a negative value leaves it unchanged, and 0 removes it.
    """

    max_paths: int = DEFAULT_MAX_PATHS
    max_bytes: int = DEFAULT_MAX_BYTES

    def caps(self, heaviest: int) -> tuple[int, int]:
        """Return the maximum weight and entry count per bin; a disabled limit is ``sys.maxsize``."""
        weight_cap = min(self.max_bytes, heaviest) if self.max_bytes > 0 else heaviest
        count_cap = self.max_paths if self.max_paths > 0 else sys.maxsize
        return weight_cap if self.max_bytes else sys.maxsize, count_cap


def entry_weight() -> Column:
    """Round ``size_bytes`` down to whole blocks and add one block of per-entry overhead."""
    return expr(f"(size_bytes div {BLOCK_BYTES} + 1) * {BLOCK_BYTES}")


def balance_by_size(
    entries: DataFrame,
    order_by: Sequence[str],
    group_cols: Sequence[str] = (),
    limits: BinLimits = BinLimits(),
    group_limits: DataFrame | None = None,
) -> DataFrame:
    """Add ``weight`` and ``bin`` based on ``size_bytes``, packing each group independently.

    Uses next-fit packing, sorted by ascending weight and then ``order_by``. An entry starts a new
    bin if it would push the current bin, even an empty one, over a limit. ``group_limits`` may
    override ``max_paths`` and ``max_bytes`` per group; null overrides fall back to ``limits``.

    Next-fit is sequential, but entries of equal weight fill bins in a regular pattern. Only one row
    per run of equal weights is therefore processed sequentially, and each entry derives its bin
    from its index in the run. ``B`` blocks of data have at most ``sqrt(2 * B)`` distinct weights:
    about 45,000 for 100 TB, regardless of the file count.
    """

    def assign_bins(runs: Iterator[Row]) -> Iterator[Row]:
        for _, group in itertools.groupby(
            runs, lambda run: [run[name] for name in group_cols]
        ):
            yield from _assign_runs_to_bins(list(group), limits)

    sorted_runs = SortedRuns(
        entries.withColumn("weight", entry_weight()), [*group_cols, "weight"], order_by
    )
    runs = sorted_runs.runs
    if group_limits is not None:
        runs = runs.join(
            group_limits.select(*group_cols, "max_paths", "max_bytes"),
            [*group_cols],
            "left",
        )
    partitioned_runs = (
        runs.repartition(*group_cols) if group_cols else runs.repartition(1)
    )
    schema = merge_schemas(
        sorted_runs.runs.schema,
        ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS),
    )
    placements = map_rows(
        partitioned_runs.sortWithinPartitions("run_start"), assign_bins, schema
    )

    overflow_offset = expr("1 + (run_index - fit_open_bin) div per_bin")
    bin_offset = when(col("run_index") < col("fit_open_bin"), 0).otherwise(
        overflow_offset
    )
    return (
        sorted_runs.rows_with(placements, *_PLACEMENT_COLUMNS)
        .withColumn("bin", col("open_bin") + bin_offset)
        .drop("run_index", *_PLACEMENT_COLUMNS)
    )


def balance_within_partitions(
    entries: DataFrame,
    order_by: Sequence[str],
    heaviest: int,
    limits: BinLimits = BinLimits(),
) -> DataFrame:
    """Like ``balance_by_size``, but pack each partition independently, numbering its bins from 0.

    This avoids a shuffle and packs nearly as well, so prefer it for work that runs immediately.
    ``heaviest`` is the maximum weight across all entries.
    """

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _NextFitPacker(*limits.caps(heaviest))
        for batch in batches:
            bins = []
            for weight, num_rows in zip(
                *np.unique(batch["weight"].to_numpy(), return_counts=True)
            ):
                open_bin, fit_count, per_bin = packer.place(int(weight), int(num_rows))
                bins.append(
                    open_bin
                    + np.maximum(0, 1 + (np.arange(num_rows) - fit_count) // per_bin)
                )
            yield batch.append_column("bin", pa.array(np.concatenate(bins)))

    weighted = entries.withColumn("weight", entry_weight()).sortWithinPartitions(
        "weight", *order_by
    )
    return map_batches(
        weighted, assign_bins, merge_schemas(weighted.schema, "bin long")
    )


def distribute_to_tasks(
    entries: DataFrame,
    limits: BinLimits,
    num_partitions: int | None = None,
    copies: int = 1,
) -> DataFrame | None:
    """Bin-pack a materialized manifest and distribute the bins round-robin across partitions.

    Each entry is replicated ``copies`` times, indexed by ``copy``, and its copies go to different
    tasks. Returns ``None`` if the manifest is empty or ``copies`` is 0.
    """
    weight = entry_weight()
    count, total_weight, max_weight = entries.agg(
        F.count("*"), F.sum(weight), F.max(weight)
    ).first()
    if not count or not copies:
        return None
    loads = (count, limits.max_paths * _SMALL_BINS_PER_TASK), (
        total_weight,
        limits.max_bytes,
    )
    task_estimates = [load * copies / limit for load, limit in loads if limit > 0]
    num_tasks = num_partitions or compute_task_count(
        entries.sparkSession, count * copies, *task_estimates
    )
    # Every partition numbers its bins from 0, so give each one its own round-robin offset.
    round_robin_index = F.hash(spark_partition_id()) + col("bin") * copies
    binned = balance_within_partitions(
        entries, ["root", "rel_path"], max_weight, limits
    )
    binned = binned.withColumn("turn", round_robin_index)
    if copies > _COPIES_IN_PLACE:
        binned = binned.repartition(num_tasks)
    replicated = binned.withColumn("copy", explode(sequence(lit(0), lit(copies - 1))))
    return repartition_round_robin(replicated, col("turn") + col("copy"), num_tasks)


def balance_by_count(
    entries: DataFrame,
    order_by: Sequence[str],
    group_cols: Sequence[str] = (),
    max_paths: int = DEFAULT_MAX_PATHS,
) -> DataFrame:
    """Add ``bin``, splitting each group into bins of ``max_paths`` entries by ascending weight."""
    if max_paths < 1:
        raise ValueError("max_paths must be positive")
    numbered = with_position(
        entries, [entry_weight(), *order_by], group_cols, name="bin"
    )
    return numbered.withColumn("bin", expr(f"bin div {max_paths:d}")).drop("group_rows")


def plan_deletion(
    listing: DataFrame, tree_col: str, max_paths: int = DEFAULT_MAX_PATHS
) -> DataFrame:
    """Assign a deletion ``wave`` and ``bin`` to each entry in a listing of directory trees.

    Files are deleted in wave 0, followed by directories from the deepest up, so every directory is
    empty by the time it is deleted. ``tree_col`` identifies the tree each entry belongs to.
    """
    is_dir = paths.is_directory("full_path")
    depth = paths.slash_count("full_path")
    files = listing.filter(~is_dir)
    directories = listing.filter(is_dir)
    max_depths = directories.groupBy(tree_col).agg(F.max(depth).alias("deepest"))
    directory_waves = join_lookup(directories, max_depths, [tree_col]).select(
        *listing.columns, (col("deepest") - depth + 1).alias("wave")
    )
    waves = files.withColumn("wave", lit(0)).unionByName(directory_waves)
    return balance_by_count(waves, ["full_path"], [tree_col, "wave"], max_paths)


class _NextFitPacker:
    """Next-fit bin packer that tracks the open bin across runs of equal-weight entries."""

    def __init__(self, weight_cap: int, count_cap: int):
        self._weight_cap = weight_cap
        self._count_cap = count_cap
        self._bin = self._used = self._count = 0

    def place(self, weight: int, num_rows: int) -> tuple[int, int, int]:
        """Pack a run and return (initially open bin, entries that fit in it, entries per new bin)."""
        free_slots = min(
            (self._weight_cap - self._used) // weight, self._count_cap - self._count
        )
        open_bin = self._bin
        fit_count = max(0, min(num_rows, free_slots))
        per_bin = max(1, min(self._weight_cap // weight, self._count_cap))
        if fit_count == num_rows:
            self._used += num_rows * weight
            self._count += num_rows
        else:
            full_bins, last_index = divmod(num_rows - fit_count - 1, per_bin)
            self._bin += full_bins + 1
            self._count = last_index + 1
            self._used = self._count * weight
        return open_bin, fit_count, per_bin


def _assign_runs_to_bins(runs: list[Row], defaults: BinLimits) -> Iterator[Row]:
    """Add the placement columns to one group's runs, which must be sorted by ascending weight."""
    overrides = {
        name: runs[0][name] for name in vars(defaults) if runs[0].get(name) is not None
    }
    packer = _NextFitPacker(
        *replace(defaults, **overrides).caps(heaviest=runs[-1]["weight"])
    )
    for run in runs:
        run.update(
            zip(_PLACEMENT_COLUMNS, packer.place(run["weight"], run["run_rows"]))
        )
        yield run
