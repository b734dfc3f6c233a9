import contextlib
import io
import tracemalloc
from types import SimpleNamespace

import pyarrow.fs as pafs
import pytest

from tests.support import make_tree, read_tree
from trainyard import scratch, stores
from trainyard.jobs import transfer
from trainyard.session import overridden
from trainyard.sources import files
from trainyard.storage import Location, OverlapError, is_blank, require_disjoint


@pytest.mark.parametrize(
    ("text", "uri"),
    [
        ("/a//b/./c/../", "file:/a/b"),
        ("file:///a/50%25 x", "file:/a/50%25 x"),
        ("S3A://bucket/a/", "s3a://bucket/a"),
        ("hdfs://node:8020", "hdfs://node:8020/"),
    ],
)
def test_uris_are_normalised_but_never_unescaped(text, uri):
    assert Location.of(text).uri == uri


@pytest.mark.parametrize("rel_path", ["../x", "a/../../x", "/x"])
def test_rejects_path_traversal(rel_path):
    with pytest.raises(ValueError):
        Location.of("/a") / rel_path


def test_is_blank_accepts_only_code_points_up_to_ascii_space():
    assert all(map(is_blank, [None, "", " \t\n\0"]))
    assert not any(map(is_blank, ["\u00a0", " a ", Location.of("/")]))


def test_overlap_check_handles_path_components_scheme_aliases_and_symlinks(tmp_path):
    require_disjoint(
        *map(Location.of, ["/a/src", "/a/dst", "/a/dst-ck", "s3a://a/dst"]), None
    )
    (tmp_path / "link").symlink_to(tmp_path / "real")
    for paths in (
        ["/a/dst", "/a/dst-ck", "/a/dst/ck"],
        ["/a/src", "/a"],
        ["/a/src", "/a/src/"],
        ["s3a://b/x", "s3://b/x/y"],
        [tmp_path / "real", tmp_path / "link/inner"],
    ):
        with pytest.raises(OverlapError):
            require_disjoint(*map(Location.of, paths))


def test_failed_write_preserves_original_and_leaves_no_temp_file(tmp_path):
    make_tree(tmp_path, {"file": b"old"})
    with pytest.raises(RuntimeError), Location.of(tmp_path / "file").create() as stream:
        stream.write(b"half")
        raise RuntimeError
    assert read_tree(tmp_path) == {"file": b"old"}


def test_retry_overwrites_partial_output_of_killed_writer(tmp_path):
    file = Location.of(tmp_path / "file")
    uncommitted_write = file.create()
    uncommitted_write.__enter__().write(b"longer than the next version" * 10_000)
    assert not file.exists()
    file.write_bytes(b"whole", mtime_ms=1234)
    assert read_tree(tmp_path) == {"file": b"whole"}
    assert file.status().mtime_ms == 1234


def test_concurrent_attempts_can_write_same_file(tmp_path):
    file = Location.of(tmp_path / "file")
    chunks = [b"1" * 500_000, b"2" * 500_000]
    with contextlib.ExitStack() as stack:
        with file.create() as first_writer:
            first_writer.write(chunks[0])
            second_writer = stack.enter_context(file.create())
            first_writer.write(chunks[1])
        assert read_tree(tmp_path) == {"file": b"".join(chunks)}
        second_writer.writelines(chunks)
    assert read_tree(tmp_path) == {"file": b"".join(chunks)}


def test_remote_store_listing_includes_sizes(tmp_path, monkeypatch):
    make_tree(tmp_path, {"bucket/data/sub/": None})
    remote_fs = pafs.SubTreeFileSystem(str(tmp_path), pafs.LocalFileSystem())
    monkeypatch.setattr(stores, "connect", lambda store: (remote_fs, "bucket"))
    folder = Location.of("s3a://bucket/data")
    (folder / "file").write_bytes(b"abc")
    entries = {name: status[:2] for name, status in folder.children()}
    assert entries == {"file": (False, 3), "sub": (True, 0)}
    assert list((folder / "missing").children()) == []


def test_scratch_uses_checkpoint_dir_with_special_characters(spark, tmp_path):
    shared_dir = tmp_path / "odd [name] 100%"
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(shared_dir)}):
            assert scratch.create_scratch_folder(spark, "work").path.startswith(
                f"{shared_dir}/"
            )
            assert scratch.materialize(spark.range(5)).count() == 5


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(session, "work")


def test_cleanup_scratch_removes_only_current_application_folder(tmp_path):
    make_tree(tmp_path, {"other/file": b"x"})
    context = SimpleNamespace(applicationId="made-up", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    (scratch.create_scratch_folder(session, "work") / "file").write_bytes(b"y")
    scratch.cleanup_scratch(session)
    assert read_tree(tmp_path) == {"other/": None, "other/file": b"x"}


def test_small_file_is_copied_and_hashed_without_large_buffer(tmp_path):
    root = Location.of(make_tree(tmp_path, {"small": b"x" * 100}))
    entry = {"root": root.uri, "rel_path": "small", "is_dir": False, "mtime_ms": None}
    tracemalloc.start()
    try:
        assert transfer._copy_entry(entry, root / "copy")["outcome"] == "copied"
        assert files._sha256(root / "copy/small") == files._sha256(root / "small")
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < files.CHUNK_BYTES / 4


@pytest.mark.parametrize("expected_bytes", [0, 10, 5120, 10**7])
def test_read_chunks_reads_entire_stream_regardless_of_size_hint(expected_bytes):
    content = bytes(range(256)) * 20
    assert b"".join(files.read_chunks(io.BytesIO(content), expected_bytes)) == content
