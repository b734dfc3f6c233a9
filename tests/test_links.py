"""Tests for symlink handling in file copies and image folder scans."""

import pytest

from tests.builders import with_parent_dirs
from tests.support import column_by_key, make_tree, read_tree
from trainyard.jobs.transfer import CopyOptions, copy_files
from trainyard.sources.image_folder import scan_image_folder

NEVER_FOLLOWED = {"gone": "dangling", "loop": "cycle", "train/up": "cycle"}
NESTED_CYCLE_LINKS = {"train/a/other/back": "cycle", "val/b/back/other": "cycle"}
NOT_FOLLOWED = dict.fromkeys(["train/a", "val/b"], "linked_folder")
FILES = {
    "train/a/1.png": b"a",
    "train/a/other/2.png": b"b",
    "val/b/2.png": b"b",
    "val/b/back/1.png": b"a",
}


@pytest.fixture
def source(tmp_path):
    targets_dir = make_tree(tmp_path / "pool", {"a/1.png": b"a", "b/2.png": b"b"})
    source = make_tree(tmp_path / "source", {"train/": None, "val/": None})
    for link, target in {
        source / "train/a": targets_dir / "a",
        source / "val/b": targets_dir / "b",
        targets_dir / "a/other": targets_dir / "b",
        targets_dir / "b/back": targets_dir / "a",
        source / "gone": tmp_path / "missing",
        source / "loop": source,
        source / "train/up": tmp_path,
    }.items():
        link.symlink_to(target)
    return source


@pytest.mark.parametrize(
    ("follow", "files", "skipped"),
    [(True, FILES, NESTED_CYCLE_LINKS), (False, {}, NOT_FOLLOWED)],
)
def test_symlinks_are_followed_or_reported(
    spark, source, tmp_path, caplog, follow, files, skipped
):
    dest = make_tree(tmp_path / "dest", {})
    report_df = copy_files(spark, source, dest, CopyOptions(follow_links=follow))
    outcomes = column_by_key(
        report_df.filter("outcome <> 'implied'"), "rel_path", "outcome"
    )
    assert outcomes == dict.fromkeys(files, "copied") | skipped | NEVER_FOLLOWED
    assert read_tree(dest) == with_parent_dirs(files)
    assert not any(path.is_symlink() for path in dest.rglob("*"))

    scan_result = scan_image_folder(spark, source, follow_links=follow)
    expected_labels = {path: int(path.startswith("val/")) for path in files}
    assert column_by_key(scan_result.samples, "rel_path", "label") == expected_labels
    skip_reasons = column_by_key(scan_result.skipped_links, "rel_path", "skipped_link")
    assert skip_reasons == skipped | NEVER_FOLLOWED
    assert "not followed" in caplog.text
