"""Check every query that has reference SQL against sample, edge-case and empty tables."""

import math
import re

import pytest

from tests.builders import make_model_row
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    collect_by_key,
    physical_plan,
    write_tables,
)
from trainyard.plans import copies, runs, samples
from trainyard.session import overridden
from trainyard.sources.tables import SCHEMAS

QUERIES_WITH_SQL = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()), sql, id=name.lower()
    )
    for module in (copies, runs, samples)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    tables = dict.fromkeys(SCHEMAS, ()) | {
        "saved_models": [make_model_row(2), make_model_row(1)]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, small_tables, query, sql):
    with overridden(spark, NO_COALESCE_CONF):
        actual_df = query(spark, small_tables)
        assert_matches_sql(actual_df, small_tables, sql)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", physical_plan(actual_df)
    )


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_rows(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(spark, empty_tables, query, sql):
    assert_matches_sql(query(spark, empty_tables), empty_tables, sql)


def test_overlap_check_compares_resolved_path_components(spark, odd_tables):
    rows = collect_by_key(copies.check_copy_paths(spark, odd_tables), "job_id")
    assert [
        (rows[job_id]["incremental"], rows[job_id]["verdict"])
        for job_id in sorted(rows)
    ] == [
        (True, "ok"),
        (True, "checkpoint_destination"),
        (True, "missing_path"),
        (False, "ok"),
        (False, "source_destination"),
        (True, "checkpoint_source"),
        (False, "missing_path"),
    ]


def test_cross_entropy_is_numerically_stable_for_large_logits(spark, odd_tables):
    losses = collect_by_key(runs.cross_entropy(spark, odd_tables), "record_id")
    assert losses[1]["loss"] == 1000
    assert losses[14]["loss"] == pytest.approx(math.log(10), abs=1e-12)
    assert all(losses[record_id]["loss"] is None for record_id in range(5, 13))


def test_scans_prune_unused_columns(spark, small_tables):
    plan = physical_plan(copies.empty_dirs(spark, small_tables))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<job_id:bigint,full_path:string>"
    ]
