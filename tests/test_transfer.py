import contextlib
import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.builders import EDGE_CASE_TREE, with_parent_dirs
from tests.support import (
    MTIME_MS,
    collect_by_key,
    column_by_key,
    make_tree,
    read_tree,
    collect_rows,
)
from trainyard.jobs import audit, transfer
from trainyard.jobs.removal import delete_tree, remove_entries
from trainyard.jobs.reports import IncompleteJobError
from trainyard.jobs.transfer import CopyOptions
from trainyard.operators.balancing import BinLimits
from trainyard.scratch import ScratchFolder, create_scratch_folder
from trainyard.sources import checkpoint as checkpoints
from trainyard.sources.checkpoint import Checkpoint
from trainyard.sources.listing import list_files
from trainyard.sources.tables import read_table
from trainyard.storage import Location, OverlapError

INITIAL_FILES = {name: b"old" for name in ("same", "newer", "older", "sneaky", "gone")}


@pytest.fixture
def source(spark):
    return create_scratch_folder(spark, "source")


@pytest.fixture
def dest(tmp_path):
    return tmp_path / "dest [1] 50%"


@pytest.fixture
def checkpoint(tmp_path):
    return tmp_path / "dest [1] 50%-checkpoint"


def outcomes_by_path(report):
    return column_by_key(report, "rel_path", "outcome")


def read_checkpoint_mtimes(spark, checkpoint):
    return column_by_key(Checkpoint(spark, checkpoint).read(), "rel_path", "mtime_ms")


def modify_source(source):
    make_tree(source, {"newer": b"new", "added": b"new"}, MTIME_MS + 1)
    make_tree(source, {"older": b"new"}, 1000)
    make_tree(source, {"sneaky": b"new"})
    os.remove(f"{source.path}/gone")


def test_copy_overwrites_targets_keeps_other_files_and_runs_once(spark, source, dest):
    make_tree(source, EDGE_CASE_TREE)
    make_tree(dest, {"a.txt": b"a much longer old text", "other": b"stays"})
    report = transfer.copy_files(spark, f"{source}/", f"{dest}/")
    assert read_tree(dest) == with_parent_dirs(EDGE_CASE_TREE) | {"other": b"stays"}
    assert read_tree(source) == with_parent_dirs(EDGE_CASE_TREE)

    (dest / "zero").unlink()
    expected = dict.fromkeys(with_parent_dirs(EDGE_CASE_TREE), "implied")
    expected |= {
        path: "mkdir" if path.endswith("/") else "copied" for path in EDGE_CASE_TREE
    }
    assert outcomes_by_path(report) == expected
    assert not (dest / "zero").exists()


def test_copy_handles_empty_and_single_file_sources(spark, source, dest):
    assert outcomes_by_path(transfer.copy_files(spark, source, dest)) == {}
    assert not dest.exists()
    make_tree(source, {"one": b"1" * 3_000_000, "two": b"2"})
    transfer.copy_files(spark, source / "one", dest)
    assert read_tree(dest) == {"one": b"1" * 3_000_000}


def test_overlapping_paths_are_rejected_without_side_effects(
    spark, source, dest, tmp_path
):
    make_tree(source, {"file": b"x"})
    for job, *paths in [
        (transfer.copy_files, source / "inner"),
        (transfer.fanout_copy, [dest, dest / "inner"]),
        (transfer.sync_files, dest, dest / "checkpoint"),
        (transfer.stage_dataset, dest, source / "checkpoint"),
        (transfer.move_files, dest, tmp_path),
    ]:
        with pytest.raises(OverlapError):
            job(spark, source, *paths)
    assert (read_tree(source), read_tree(tmp_path)) == ({"file": b"x"}, {})


def test_fanout_copies_to_all_destinations(spark, source, dest):
    dests = [dest / f"{site}_{feed}" for site in range(3) for feed in range(2)]
    options = CopyOptions(BinLimits(max_paths=2, max_bytes=0), num_partitions=5)
    report = transfer.fanout_copy(
        spark, make_tree(source, EDGE_CASE_TREE), dests, options
    )
    assert all(
        read_tree(dest_dir) == with_parent_dirs(EDGE_CASE_TREE) for dest_dir in dests
    )
    assert len(collect_by_key(report, "dest", "rel_path")) == 6 * len(
        with_parent_dirs(EDGE_CASE_TREE)
    )


def test_sync_compares_only_mtime_and_staging_repairs_content_mismatches(
    spark, source, dest, checkpoint
):
    transfer.sync_files(spark, make_tree(source, INITIAL_FILES), dest, checkpoint)
    modify_source(source)
    verdicts = collect_by_key(
        audit.verify_copy(spark, source, dest, checkpoint), "rel_path"
    )
    assert {
        path: (row["verdict"], row["sync_would_copy"]) for path, row in verdicts.items()
    } == {
        "same": ("same", False),
        "newer": ("differs", True),
        "older": ("differs", True),
        "sneaky": ("differs", False),
        "added": ("missing", True),
        "gone": ("extra", False),
    }

    copied = dict.fromkeys(["newer", "older", "added"], "copied")
    report = transfer.sync_files(spark, source, dest, checkpoint)
    assert outcomes_by_path(report) == copied | {"same": "skipped", "sneaky": "skipped"}
    assert read_tree(dest) == INITIAL_FILES | dict.fromkeys(copied, b"new")
    mtimes = (
        dict.fromkeys(INITIAL_FILES, MTIME_MS)
        | dict.fromkeys(copied, MTIME_MS + 1)
        | {"older": 1000}
    )
    assert read_checkpoint_mtimes(spark, checkpoint) == mtimes
    rerun_report = transfer.sync_files(spark, source, dest, checkpoint)
    assert set(outcomes_by_path(rerun_report).values()) == {"skipped"}

    transfer.stage_dataset(spark, source, dest, checkpoint)
    assert read_tree(dest) == read_tree(source) | {"gone": b"old"}
    assert read_checkpoint_mtimes(spark, checkpoint) == {
        path: mtimes[path] for path in read_tree(source)
    }
    staged_df = audit.list_staged_files(spark, dest, checkpoint)
    assert column_by_key(staged_df, "rel_path", "recorded_mtime_ms") == mtimes | {
        "gone": None
    }


def test_remote_stores_are_synced_and_verified(spark, source, dest, checkpoint):
    # PyArrow resolves "local:" to the local filesystem, while trainyard treats it as a remote store.
    paths = (
        f"local://{make_tree(source, EDGE_CASE_TREE).path}",
        f"local://{dest}",
        checkpoint,
    )
    transfer.sync_files(spark, *paths)
    assert read_tree(dest) == with_parent_dirs(EDGE_CASE_TREE)
    rows = collect_rows(audit.verify_copy(spark, *paths))
    assert {(row["verdict"], row["sync_would_copy"]) for row in rows} == {
        ("same", False)
    }


def test_blank_checkpoint_path_disables_checkpointing(spark, source, dest):
    make_tree(source, {"file": b"x"})
    for _ in range(2):
        assert outcomes_by_path(transfer.sync_files(spark, source, dest, " ")) == {
            "file": "copied"
        }


def test_checkpoints_only_completed_copies_and_resumes_on_restart(
    spark, source, dest, checkpoint
):
    make_tree(source, {"fine": b"1", "blocked": b"2", "vanishes": b"3"})
    make_tree(dest, {"blocked/": None})
    plan = transfer.plan_transfer(list_files(spark, source))
    os.remove(f"{source.path}/vanishes")
    with pytest.raises(IncompleteJobError, match="blocked") as exc_info:
        transfer.run_transfer(plan, [dest], Checkpoint(spark, checkpoint))
    expected = {"fine": "copied", "blocked": "failed", "vanishes": "missing"}
    assert outcomes_by_path(exc_info.value.report) == expected
    assert read_checkpoint_mtimes(spark, checkpoint) == {"fine": MTIME_MS}

    (dest / "blocked").rmdir()
    make_tree(dest, {"blocked": b"half written", "fine": b"must stay untouched"})
    transfer.sync_files(spark, source, dest, checkpoint)
    assert read_tree(dest) == {"blocked": b"2", "fine": b"must stay untouched"}


def test_worker_crash_during_write_leaves_no_partial_output(
    spark, source, dest, checkpoint
):
    class CrashOnFirstAttemptLocation(Location):
        @contextlib.contextmanager
        def create(self, mtime_ms=None):
            with super().create(mtime_ms) as stream:
                yield stream
                if self.name == "a.txt" and TaskContext.get().attemptNumber() == 0:
                    (self.parent.parent / "died").write_bytes(b"")
                    os._exit(1)

    target = CrashOnFirstAttemptLocation("file:", str(dest))
    report = transfer.sync_files(
        spark, make_tree(source, EDGE_CASE_TREE), target, checkpoint
    )
    assert (dest.parent / "died").exists()
    assert read_tree(dest) == with_parent_dirs(EDGE_CASE_TREE)
    assert outcomes_by_path(report).keys() == with_parent_dirs(EDGE_CASE_TREE).keys()
    assert read_checkpoint_mtimes(spark, checkpoint) == {
        path: MTIME_MS for path in EDGE_CASE_TREE if path[-1] != "/"
    }


def test_task_flushes_checkpoint_before_completion(spark, checkpoint, monkeypatch):
    monkeypatch.setattr(checkpoints, "FLUSH_FILES", 2)
    copy_results = (
        {"rel_path": name, "mtime_ms": 1, "outcome": "copied"} for name in "abcde"
    )
    task = checkpoints.record_copies(
        copy_results, Checkpoint(spark, checkpoint).open_delta()
    )
    for _ in range(3):
        next(task)
    assert read_checkpoint_mtimes(spark, checkpoint) == {"a": 1, "b": 1}


def test_move_deletes_copied_and_skipped_files_and_source_root(
    spark, source, dest, checkpoint
):
    transfer.sync_files(spark, make_tree(source, EDGE_CASE_TREE), dest, checkpoint)
    make_tree(source, {"d/late": b"late"})
    outcomes = outcomes_by_path(transfer.move_files(spark, source, dest, checkpoint))
    assert (outcomes["d/late"], outcomes["a.txt"]) == ("copied", "skipped")
    assert read_tree(dest) == with_parent_dirs(EDGE_CASE_TREE) | {"d/late": b"late"}
    assert not source.exists()


def test_move_keeps_source_file_when_copy_fails(spark, source, dest):
    make_tree(source, {"a/blocked": b"1", "a/fine": b"2", "b/fine": b"3"})
    make_tree(dest, {"a/blocked/": None})
    with pytest.raises(IncompleteJobError):
        transfer.move_files(spark, source, dest)
    assert read_tree(source) == {"a/": None, "a/blocked": b"1"}


def test_move_does_not_delete_empty_source(spark, source, dest):
    transfer.move_files(spark, source, dest)
    assert source.exists()


def test_files_modified_or_added_after_listing_are_not_removed(spark, source):
    manifest = list_files(
        spark, make_tree(source, {"a/edited": b"1", "b/plain": b"2", "c/": None})
    )
    make_tree(source, {"a/edited": b"3", "c/arrived": b"4"}, MTIME_MS + 1)
    outcomes = outcomes_by_path(remove_entries([source], manifest))
    assert read_tree(source) == with_parent_dirs({"a/edited": b"3", "c/arrived": b"4"})
    assert {path for path in outcomes if outcomes[path] == "failed"} == {
        "a/edited",
        "a/",
        "c/",
    }


def test_delete_removes_tree_and_preserves_siblings(spark, source):
    make_tree(source / "tree", EDGE_CASE_TREE)
    make_tree(source / "tree-sibling", {"file": b"x"})
    Path(source.path, "tree/link").symlink_to(f"{source.path}/tree-sibling")
    result = delete_tree(spark, source / "tree", max_paths=2)
    assert result
    assert outcomes_by_path(result.report) == dict.fromkeys(
        [*with_parent_dirs(EDGE_CASE_TREE), "link"], "deleted"
    )
    assert read_tree(source) == {"tree-sibling/": None, "tree-sibling/file": b"x"}

    rerun_result = delete_tree(spark, source / "tree")
    assert not rerun_result
    assert collect_rows(rerun_result.report) == []


def test_only_scratch_folders_of_current_run_can_be_deleted_or_moved(
    spark, source, dest, tmp_path
):
    external_dir = make_tree(tmp_path / "foreign", {"file": b"x"})
    Path(source.path, "link").symlink_to(external_dir)
    for folder in (
        external_dir,
        source.uri,
        ScratchFolder("file:", str(external_dir)),
        source / "link",
    ):
        with pytest.raises(PermissionError):
            delete_tree(spark, folder)
        with pytest.raises(PermissionError):
            transfer.move_files(spark, folder, dest)
    with pytest.raises(PermissionError):
        transfer.refresh_replicas(
            spark, source, external_dir, [], tmp_path / "checkpoint"
        )
    assert read_tree(external_dir) == {"file": b"x"}


def test_refreshed_replicas_contain_only_latest_table_version(spark, source):
    site = create_scratch_folder(spark, "site")
    df = spark.range(0, 6, 1, 1).selectExpr("id", "concat('0', id % 2) AS part")
    for version in ("first", "second"):
        df.write.orc((source / version).uri, partitionBy="part")
        transfer.refresh_replicas(
            spark, source / version, site / "a", [site / "b"], site / "state"
        )
    for name in "ab":
        assert read_tree(site / name) == read_tree(source / "second")
        replica_df = read_table(spark, site / name, "orc", df.schema)
        assert column_by_key(replica_df, "id", "part") == {
            id_: f"0{id_ % 2}" for id_ in range(6)
        }
