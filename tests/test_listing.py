import hashlib
import os

import pytest

from tests.builders import EDGE_CASE_TREE, with_parent_dirs
from tests.support import MTIME_MS, collect_by_key, column_by_key, make_tree, read_tree
from trainyard.sources import listing
from trainyard.sources.files import read_text_files, with_checksums, write_files
from trainyard.sources.listing import list_files
from trainyard.tasks import create_local_dataframe


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return make_tree(tmp_path_factory.mktemp("tree"), EDGE_CASE_TREE)


def test_lists_all_entries_with_metadata(spark, tree):
    rows = collect_by_key(with_checksums(list_files(spark, f"{tree}/")), "rel_path")
    assert rows.keys() == with_parent_dirs(EDGE_CASE_TREE).keys()
    for rel_path, content in with_parent_dirs(EDGE_CASE_TREE).items():
        is_dir = content is None
        assert rows[rel_path] == {
            "root": f"file:{tree}",
            "rel_path": rel_path,
            "full_path": f"file:{tree}/{rel_path}",
            "is_dir": is_dir,
            "is_empty": rel_path in EDGE_CASE_TREE if is_dir else None,
            "depth": len(rel_path.rstrip("/").split("/")),
            "size_bytes": len(content or b""),
            "mtime_ms": None if is_dir else MTIME_MS,
            "skipped_link": None,
            "sha256": None if is_dir else hashlib.sha256(content).hexdigest(),
        }


def test_files_only_and_non_recursive_options_filter_entries(spark, tree):
    all_entries = with_parent_dirs(EDGE_CASE_TREE)
    files = {path for path in all_entries if not path.endswith("/")}
    top_level = {path for path in all_entries if "/" not in path.rstrip("/")}
    assert (
        collect_by_key(list_files(spark, tree, files_only=True), "rel_path").keys()
        == files
    )
    assert (
        collect_by_key(list_files(spark, tree, recursive=False), "rel_path").keys()
        == top_level
    )


def test_lists_single_file_and_raises_on_missing_root(spark, tree):
    manifest = list_files(spark, tree / "a.txt")
    assert column_by_key(manifest, "rel_path", "size_bytes") == {"a.txt": 5}
    with pytest.raises(FileNotFoundError):
        list_files(spark, tree / "missing")


def test_entries_over_budget_are_listed_in_later_rounds(spark, tmp_path, monkeypatch):
    entries = (
        EDGE_CASE_TREE
        | {f"flat/{index}": b"" for index in range(300)}
        | {"x/" * 12: None}
    )
    monkeypatch.setattr(listing, "FIRST_ALLOWANCE", 12)
    manifest = list_files(spark, make_tree(tmp_path, entries))
    assert (
        collect_by_key(manifest, "rel_path").keys() == with_parent_dirs(entries).keys()
    )
    assert len({os.path.dirname(file) for file in manifest.inputFiles()}) >= 3


def test_symlinks_are_not_traversed_and_fifos_are_skipped(spark, tmp_path):
    make_tree(tmp_path, {"file": b"abc"})
    (tmp_path / "loop").symlink_to(tmp_path)
    (tmp_path / "alias").symlink_to(tmp_path / "file")
    os.mkfifo(tmp_path / "pipe")
    sizes = column_by_key(list_files(spark, tmp_path), "rel_path", "size_bytes")
    assert sizes == {"file": 3, "alias": 3, "loop": 0}


def test_read_text_files_normalises_only_line_endings(spark, tmp_path):
    # The last three inputs are synthetic, deliberately invalid UTF-8.
    cases = {
        b"a\r\nb\rc\n": "a\nb\nc",
        b"a\n\n": "a\n",
        b"\r\r\n": "\n",
        b"": "",
        "\ufeff a\u2028\x85\0 ".encode(): "\ufeff a\u2028\x85\0 ",
        "a\n\u2028".encode(): "a\n\u2028",
        b"x" * 3_000_000 + b"\r": "x" * 3_000_000,
        b"caf\xe9": None,
        b"\xed\xa0\x80": None,
        b"\xc0\xaf": None,
    }
    make_tree(
        tmp_path, {f".{index}": raw for index, raw in enumerate(cases)} | {"dir/": None}
    )
    rows = collect_by_key(read_text_files(spark, tmp_path), "rel_path")
    assert {path: (row["is_text"], row["text"]) for path, row in rows.items()} == {
        f".{index}": (text is not None, text)
        for index, text in enumerate(cases.values())
    }


def test_write_files_creates_directory_tree(spark, tmp_path):
    rows = [
        {"rel_path": p, "content": c or None, "mtime_ms": 7001}
        for p, c in EDGE_CASE_TREE.items()
    ]
    df = create_local_dataframe(
        spark, rows, "rel_path string, content binary, mtime_ms long"
    )
    assert write_files(df, tmp_path) == len(EDGE_CASE_TREE)
    assert read_tree(tmp_path) == with_parent_dirs(EDGE_CASE_TREE)
    assert (tmp_path / "zero").stat().st_mtime_ns == 7_001_000_000
