import os

import pytest

from tests.support import collect_rows
from trainyard.sources import keyed_table
from trainyard.sources.keyed_table import KeyedTable

SCHEMA = "key long, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "k=1 [t]", SCHEMA, ["key"], buckets=4)


def make_range_df(spark, first_key, last_key, value_expr):
    return spark.range(first_key, last_key + 1, 1, 1).selectExpr(
        "id AS key", f"{value_expr} AS value"
    )


def collect_sorted_pairs(df):
    return sorted((row["key"], row["value"]) for row in collect_rows(df))


def get_bucket_dirs(files):
    return {
        folder
        for file in files
        if (folder := str(file).split("/")[-2]).startswith("bucket=")
    }


def test_upsert_is_last_write_wins_with_snapshot_reads(spark, table):
    assert collect_sorted_pairs(table.read()) == []
    table.upsert(make_range_df(spark, 1, 2, "'z'"))
    snapshot_df = table.read()
    table.upsert(make_range_df(spark, 2, 3, "'a'"))
    assert collect_sorted_pairs(table.read()) == [(1, "z"), (2, "a"), (3, "a")]
    table.clear()
    assert collect_sorted_pairs(table.read()) == []
    assert collect_sorted_pairs(snapshot_df) == [(1, "z"), (2, "z")]


def test_interrupted_write_leaves_table_usable(spark, table):
    table.replace(make_range_df(spark, 1, 1, "'old'"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            make_range_df(spark, 1, 9, "if(id < 9, 'new', raise_error('stopped'))")
        )
    assert collect_sorted_pairs(table.read()) == [(1, "old")]
    table.upsert(make_range_df(spark, 1, 1, "'new'"))
    # Simulate a writer crash after the commit but before the version hint is updated.
    (table.folder / "_states/hint").write_bytes(b"1")
    assert collect_sorted_pairs(table.read()) == [(1, "new")]


def test_newest_by_keeps_max_row_even_from_large_older_layer(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], newest_by=["value"], buckets=1)
    table.upsert(make_range_df(spark, 0, 999, "'m'"))
    table.upsert(make_range_df(spark, 0, 1, "if(id = 0, 'a', 'z')"))
    assert collect_sorted_pairs(table.read()) == [
        (key, "z" if key == 1 else "m") for key in range(1000)
    ]


def test_small_batches_neither_read_nor_rewrite_other_buckets(spark, table, tmp_path):
    table.replace(make_range_df(spark, 0, 19_999, "md5(string(id))"))
    initial_files = set(tmp_path.rglob("*.parquet"))
    for batch in [*range(33), 32]:
        table.upsert(make_range_df(spark, 7, 7, f"'{batch}'"))
    new_files = set(tmp_path.rglob("*.parquet")) - initial_files
    assert sum(map(os.path.getsize, new_files)) < min(
        map(os.path.getsize, initial_files)
    )

    result_df = table.read(wanted=spark.range(7, 8).toDF("key"))
    assert collect_sorted_pairs(result_df) == [(7, "32")]
    assert len(get_bucket_dirs(new_files)) == 1
    assert get_bucket_dirs(result_df.inputFiles()) == get_bucket_dirs(new_files)
    assert len(result_df.inputFiles()) < 2 * keyed_table.MERGE_LAYERS
    assert table.read().count() == 20_000


def test_compaction_preserves_rows_and_retains_superseded_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_LAYERS", 3)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], buckets=1)
    for key in range(3):
        table.upsert(make_range_df(spark, key, key + 1, f"'{key}'"))
    assert collect_sorted_pairs(table.read()) == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
        (3, "2"),
    ]
    assert len(table.superseded()) == 3
    assert all(folder.exists() for folder in table.superseded())


def test_bucketing_open_deltas_preserves_write_order(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_LAYERS", 2)
    for key in range(3):
        arrow_table = make_range_df(spark, key, key + 1, f"'{key}'").toArrow()
        (table.open_delta() / "part.parquet").write_parquet(arrow_table)
    assert collect_sorted_pairs(table.read()) == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
        (3, "2"),
    ]
    table.upsert(make_range_df(spark, 3, 3, "'last'"))
    assert collect_sorted_pairs(table.read()) == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
        (3, "last"),
    ]
