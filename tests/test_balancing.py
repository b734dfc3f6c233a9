import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, nullif, sha1, when

from tests.brute_force import next_fit_bins
from tests.support import NO_COALESCE_CONF, collect_by_key, physical_plan, collect_rows
from trainyard.operators.balancing import (
    BinLimits,
    balance_by_size,
    balance_within_partitions,
)
from trainyard.operators.joins import join_lookup
from trainyard.operators.manifests import rebase_paths
from trainyard.operators.ranking import SortedRuns, with_position
from trainyard.session import overridden
from trainyard.tasks import create_local_dataframe

GIB = 1024**3
# Each case is (sizes in ascending order, max_paths, max_bytes, expected bins).
KNOWN_CASES = [
    ([1, 2, 3], 500, 10 * GIB, [0, 1, 2]),
    ([0, 102399, 102400, 409600], 500, 10 * GIB, [0, 0, 0, 1]),
    ([102400] * 5 + [409600], 500, 10 * GIB, [0, 0, 1, 1, 2, 3]),
    ([1] * 5, 2, 0, [0, 0, 1, 1, 2]),
    ([204800, 204800], 500, 102400, [1, 2]),
    ([1, 1, 1, 204800], 500, -1, [0, 0, 0, 1]),
    ([1, 1, 1], 0, 0, [0, 0, 0]),
]
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
# Disable automatic broadcast joins and treat partitions of a few kilobytes as skewed.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    **NO_COALESCE_CONF,
}


def random_case(seed):
    rng = random.Random(seed)
    sizes = sorted(
        int(rng.paretovariate(0.7) * 30_000) for _ in range(rng.choice([1, 5, 60, 900]))
    )
    limits = rng.choice([-1, 0, 1, 3, 500]), rng.choice(
        [-1, 0, 1, 350_000, 10**6, 10 * GIB]
    )
    return sizes, *limits, next_fit_bins(sizes, *limits)


def make_skewed_df(spark, num_rows=30_000):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, num_rows, numPartitions=8).withColumn("key", key)


def test_bin_packing_matches_sequential_next_fit_with_per_group_limits(spark):
    cases = dict(enumerate(KNOWN_CASES + [random_case(seed) for seed in range(120)]))
    entries = [
        {"job": job, "name": name, "size_bytes": size}
        for job, (sizes, *_) in cases.items()
        for name, size in enumerate(sizes)
    ]
    limits = [
        {"job": job, "max_paths": c[1], "max_bytes": c[2]} for job, c in cases.items()
    ]
    with overridden(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        binned_df = balance_by_size(
            create_local_dataframe(
                spark, entries[::-1], "job int, name int, size_bytes long"
            ),
            ["name"],
            ["job"],
            group_limits=create_local_dataframe(
                spark, limits, "job int, max_paths int, max_bytes long"
            ),
        )
        rows = collect_by_key(binned_df, "job", "name")
    for job, (sizes, _, _, expected_bins) in cases.items():
        assert [rows[job, name]["bin"] for name in range(len(sizes))] == expected_bins


@pytest.mark.parametrize(
    "case", KNOWN_CASES + [random_case(seed) for seed in (0, 9, 11)]
)
def test_bin_packing_within_partition_matches_sequential_next_fit(spark, case):
    sizes, max_paths, max_bytes, expected_bins = case
    entries = [{"name": name, "size_bytes": size} for name, size in enumerate(sizes)]
    df = create_local_dataframe(
        spark, entries[::-1], "name int, size_bytes long"
    ).coalesce(1)
    max_weight = (sizes[-1] // 102400 + 1) * 102400
    limits = BinLimits(max_paths, max_bytes)
    with overridden(spark, SMALL_BATCH_CONF):
        binned_df = balance_within_partitions(df, ["name"], max_weight, limits)
        assert [row["bin"] for row in collect_rows(binned_df)] == expected_bins


def test_positions_are_consecutive_per_group_including_null_key(spark):
    df = make_skewed_df(spark, 3000).withColumn("key", nullif("key", lit(0)))
    with overridden(spark, NO_COALESCE_CONF):
        rows = collect_rows(with_position(df, [desc("id")], ["key"]))
    group_sizes = Counter(row["key"] for row in rows)
    seen = Counter()
    assert len(rows) == 3000
    for row in sorted(rows, key=lambda row: -row["id"]):
        assert (row["pos"], row["group_rows"]) == (
            seen[row["key"]],
            group_sizes[row["key"]],
        )
        seen[row["key"]] += 1


def test_skewed_group_is_sorted_by_multiple_tasks(spark):
    with overridden(spark, NO_COALESCE_CONF):
        runs = collect_rows(
            SortedRuns(make_skewed_df(spark), ["key"], ["id"]).runs.filter("key = 0")
        )
    assert len(runs) >= 3
    assert max(run["run_rows"] for run in runs) < 30_000 / 5


def test_joins_split_skewed_partitions_when_lookup_cannot_be_broadcast(spark):
    skewed_df = make_skewed_df(spark).withColumn(
        "full_path", sha1(col("id").cast("string"))
    )
    jobs_df = spark.range(1000).selectExpr(
        "id AS key", "'s' AS source_path", "'d' AS dest_path"
    )
    with overridden(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        for joined_df in (
            join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"]),
            rebase_paths(
                skewed_df.dropDuplicates(["key", "full_path"]), jobs_df, ["key"]
            ),
        ):
            assert joined_df.toArrow().num_rows == 30_000
            assert "skew=true" in physical_plan(joined_df)
