import pytest

from tests import builders
from tests.support import column_by_key, make_tree, read_tree
from trainyard import cli


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([*map(str, args)]))


def test_failed_copy_writes_report_and_exits_with_error(spark, tmp_path):
    source = make_tree(tmp_path / "source", {"fine": b"1", "blocked": b"2"})
    dest = make_tree(tmp_path / "dest", {"blocked/": None})
    report_path = tmp_path / "report"
    assert (
        run(
            spark,
            "sync",
            source,
            dest,
            tmp_path / "checkpoint",
            "--result",
            report_path,
        )
        == 1
    )
    assert read_tree(dest) == {"fine": b"1", "blocked/": None}
    outcomes = column_by_key(
        spark.read.parquet(str(report_path)), "rel_path", "outcome"
    )
    assert outcomes == {"fine": "copied", "blocked": "failed"}


def test_query_runs_by_name_and_prints_result(spark, small_tables, capsys):
    assert run(spark, "query", "scaling_report", small_tables) == 0
    assert "efficiency" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(spark, "query", "load_table", small_tables)


def test_invalid_paths_are_rejected_before_job_starts(spark, tmp_path):
    source = make_tree(tmp_path / "source", {"file": b"1"})
    assert run(spark, "copy", source, source / "inner") == 2
    assert run(spark, "copy", tmp_path / "missing", tmp_path / "dest") == 2
    assert run(spark, "copy", source, tmp_path / "dest", "--result", source) == 2
    assert read_tree(tmp_path) == {"source/": None, "source/file": b"1"}


def test_ingest_report_is_readable_after_staging_cleanup(spark, tmp_path):
    archives = make_tree(
        tmp_path / "archives", {"a.zip": builders.make_zip([("file", b"1")])}
    )
    dest = tmp_path / "dest"
    report_path = tmp_path / "report"
    assert (
        run(
            spark,
            "ingest",
            archives,
            dest,
            tmp_path / "checkpoint",
            "--result",
            report_path,
        )
        == 0
    )
    assert read_tree(dest) == {"a.zip/": None, "a.zip/file": b"1"}
    outcomes = column_by_key(spark.read.parquet(str(report_path)), "member", "outcome")
    assert outcomes == {"file": "extracted"}
