import math

import numpy as np
import pytest

from tests.brute_force import get_valid_samples
from tests.support import (
    NO_COALESCE_CONF,
    collect_by_key,
    collect_rows,
    read_table_rows,
)
from trainyard.operators import sharding
from trainyard.plans import samples
from trainyard.session import overridden


def make_sequential_samples(spark, count):
    return spark.range(count).selectExpr(
        "id", "0 AS label", "array(id, -id) AS features"
    )


def assert_uncorrelated(x, y):
    assert abs(np.corrcoef(x, y)[0, 1]) < 5 / math.sqrt(len(x))


@pytest.mark.parametrize(
    ("count", "workers", "expected"),
    [
        (5, 2, {(0, 0): [0, 2], (0, 1): [4], (1, 0): [1, 3], (1, 1): [0]}),
        (2, 5, {(0, 0): [0], (1, 0): [1], (2, 0): [0], (3, 0): [1], (4, 0): [0]}),
    ],
)
def test_padding_wraps_around_and_last_batch_may_be_partial(
    spark, count, workers, expected
):
    ordered_df = sharding.with_validation_order(
        make_sequential_samples(spark, count), "id"
    )
    batched_df = sharding.assign_batches(ordered_df, 2, workers)
    batches = collect_by_key(
        sharding.stack_batches(batched_df, ["id"]), "shard", "batch_id"
    )
    assert {key: row["id"] for key, row in batches.items()} == expected


def test_epoch_plan_depends_on_seed_but_not_partitioning(spark):
    def get_sample_order(df, seed):
        plan = collect_by_key(
            sharding.plan_epochs(df, "id", [0, 1], 4, 3, seed), "epoch", "pos"
        )
        return {key: row["id"] for key, row in plan.items()}

    baseline = get_sample_order(make_sequential_samples(spark, 50), seed=1)
    with overridden(spark, NO_COALESCE_CONF):
        assert (
            get_sample_order(make_sequential_samples(spark, 50).repartition(5), seed=1)
            == baseline
        )
    assert get_sample_order(make_sequential_samples(spark, 50), seed=2) != baseline


def test_worker_batches_are_stacked_in_plan_order(spark):
    plan = sharding.plan_epochs(
        make_sequential_samples(spark, 20), "id", [0, 1], batch_size=4, workers=3
    )
    plan_rows = sorted(
        collect_rows(plan), key=lambda row: (row["shard"], row["epoch"], row["pos"])
    )
    batches = collect_rows(sharding.build_worker_batches(plan))
    assert [len(batch["label"]) for batch in batches] == [4, 3] * 6
    actual_features = [vector for batch in batches for vector in batch["features"]]
    assert actual_features == [row["features"] for row in plan_rows]


def test_epochs_shuffle_training_samples_and_keep_validation_fixed(spark, any_tables):
    table = {
        row["sample_id"]: row for row in read_table_rows(any_tables, "sample_features")
    }
    rows = collect_by_key(samples.epoch_order(spark, any_tables), "epoch", "sample_id")
    for split in ("train", "val"):
        ids = [key for key, row in table.items() if row["split"] == split]
        ids.sort(
            key=lambda key: (table[key]["label"] is None, table[key]["label"] or 0, key)
        )
        previous_orders = [list(range(len(ids)))]
        for epoch in range(3):
            epoch_rows = [rows.pop((epoch, key)) for key in ids]
            positions = [row["pos"] for row in epoch_rows]
            assert (
                [row["sorted_pos"] for row in epoch_rows]
                == sorted(positions)
                == previous_orders[0]
            )
            if split == "val":
                assert positions == previous_orders[0]
            else:
                for other_order in [*previous_orders, np.argsort(np.argsort(ids))]:
                    assert_uncorrelated(positions, other_order)
            previous_orders.append(positions)
    assert not rows


def test_sharded_epochs_contain_each_valid_sample_once_plus_padding(spark, any_tables):
    table = [
        tuple(row.values()) for row in read_table_rows(any_tables, "sample_features")
    ]
    valid_samples = get_valid_samples(table, "train")
    count = len(valid_samples)
    padded_count = math.ceil(len(valid_samples) / 8) * 8
    rows = collect_by_key(
        samples.sharded_train_batches(spark, any_tables), "epoch", "pos"
    )
    assert rows.keys() == {
        (epoch, pos) for epoch in range(3) for pos in range(padded_count)
    }
    for (epoch, pos), row in rows.items():
        assert (row["shard"], row["batch_id"], row["is_pad"]) == (
            pos % 8,
            pos // 256,
            pos >= count,
        )
        assert row["sample_id"] == rows[epoch, pos % count]["sample_id"]
        assert row["label"] == valid_samples[row["sample_id"]][1]
    for epoch in range(3):
        assert {
            rows[epoch, pos]["sample_id"] for pos in range(count)
        } == valid_samples.keys()
        assert_uncorrelated(
            range(count), [rows[epoch, pos]["label"] for pos in range(count)]
        )
