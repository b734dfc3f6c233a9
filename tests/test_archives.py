import gzip
import hashlib
import io
import random
import tarfile
import tracemalloc
import zipfile

import pytest

from tests.builders import timestamp_at, make_tar, with_parent_dirs, make_zip
from tests.support import (
    collect_by_key,
    make_tree,
    read_tree,
    collect_rows,
    write_tables,
)
from trainyard.jobs.ingest import ingest_archives, unpack_archives
from trainyard.jobs.reports import IncompleteJobError
from trainyard.sources.archives import (
    SLICE_BYTES,
    _classify_members,
    _open_archive,
    extract_archive_files,
    extract_archives,
    unpack_archive_files,
)
from trainyard.sources.checkpoint import Checkpoint
from trainyard.sources.listing import list_files
from trainyard.sources.tables import load_table

# The unsafe paths and corrupt archives in this file are synthetic test data.
NESTED_ZIP = make_zip([("inner", b"stays packed")])
MEMBERS = [
    ("twice", b"first"),
    ("./.hidden", b""),
    ("././twice", b"second"),
    ("d/" + "\u00e9" * 90, b"long name"),
    ("a..b", b"dots"),
    ("empty", None),
    ("../outer", None),
    ("../climbs", b"x"),
    ("d/../inside", b"x"),
    ("/absolute", b"x"),
    ("replaced", b"x"),
    ("replaced", "twice"),
    ("nested.zip", NESTED_ZIP),
]
EXTRACTED = {
    "twice": b"second",
    ".hidden": b"",
    "d/" + "\u00e9" * 90: b"long name",
    "a..b": b"dots",
    "nested.zip": NESTED_ZIP,
}
REJECTED = ["../climbs", "d/../inside", "/absolute", "replaced"]
FORMATS = {
    "zip.tar": make_zip(MEMBERS),
    "tar.zip": make_tar(MEMBERS),
    "gzip": make_tar(MEMBERS, "w:gz"),
}


def extract_member_outcomes(spark, folder, archives):
    rows = [(name, content, timestamp_at(0)) for name, content in archives.items()]
    archives_df = load_table(
        spark, write_tables(folder, dataset_archives=rows), "dataset_archives"
    )
    members = collect_by_key(extract_archives(archives_df), "archive_name", "member")
    return {key: (row["outcome"], row["content"]) for key, row in members.items()}


def test_extraction_is_consistent_across_formats_regardless_of_extension(
    spark, tmp_path
):
    expected = {name: ("extracted", content) for name, content in EXTRACTED.items()}
    expected |= dict.fromkeys(REJECTED, ("rejected", None)) | {
        "empty/": ("directory", None)
    }
    empty_archives = {"a": make_zip([]), "b": make_tar([]), "c": make_tar([], "w:gz")}
    assert extract_member_outcomes(spark, tmp_path, FORMATS | empty_archives) == {
        (archive, member): result
        for archive in FORMATS
        for member, result in expected.items()
    }


def test_corrupt_archive_is_unreadable_and_yields_no_members(spark, tmp_path):
    members = [("a", b"1" * 600), ("b", random.Random(0).randbytes(600))]
    tar_bytes = make_tar(members)
    gzip_bytes = make_tar(members, "w:gz")
    zip_bytes = make_zip(members)
    corrupt = [
        b"",
        b"<html>not found</html>" * 40,
        gzip.compress(b"text"),
        gzip_bytes[:-1],
    ]
    corrupt += [tar_bytes[:length] for length in (100, 800, 1536, 1600, 2500, 3072)]
    corrupt += [
        zip_bytes[:-5],
        zip_bytes[:300] + b"?" + zip_bytes[301:],
        gzip_bytes[:-8] + bytes(8),
    ]
    mislabeled_zip = bytearray(zip_bytes)
    mislabeled_zip[zip_bytes.index(b"PK\x01\x02") + 10] = zipfile.ZIP_BZIP2
    archives = {
        str(index): bytes(content)
        for index, content in enumerate([*corrupt, mislabeled_zip])
    }
    expected = {(name, ""): ("unreadable", None) for name in archives}
    assert extract_member_outcomes(spark, tmp_path, archives) == expected


def test_random_corruption_does_not_fail_job(spark, tmp_path):
    rng, archives = random.Random(1), {}
    for index in range(600):
        content = bytearray(rng.choice(list(FORMATS.values())))
        for _ in range(2):
            content[rng.randrange(len(content))] = rng.randrange(256)
        archives[str(index)] = bytes(content)
    make_tree(tmp_path / "in", archives)
    report = collect_rows(unpack_archives(spark, tmp_path / "in", tmp_path / "out"))
    assert {row["archive_name"] for row in report} == archives.keys()
    assert {path.name for path in tmp_path.iterdir()} == {"in", "out"}


def test_large_archive_is_unpacked_by_multiple_tasks(spark, tmp_path):
    members = [(f"d{i % 3}/{i}", random.Random(i).randbytes(500)) for i in range(60)]
    archives = {
        "zip": make_zip(members),
        "tar": make_tar(members),
        "gzip": make_tar(members, "w:gz"),
    }
    files_df = list_files(spark, make_tree(tmp_path / "in", archives))
    report_df = unpack_archive_files(files_df, tmp_path / "out", slice_bytes=2000)
    task_rows = collect_rows(
        report_df.selectExpr("archive_name", "spark_partition_id() AS task")
    )
    for name in archives:
        assert read_tree(tmp_path / "out" / name) == with_parent_dirs(dict(members))
        assert (
            len({row["task"] for row in task_rows if row["archive_name"] == name}) > 1
        )


@pytest.mark.parametrize("slice_bytes", [300, SLICE_BYTES])
def test_extraction_from_files_matches_extraction_from_table(
    spark, tmp_path, slice_bytes
):
    gzip_bytes = FORMATS["gzip"]
    random_bytes = random.Random(0).randbytes(900)
    corrupt = {
        "cut gzip": gzip_bytes[:-1],
        "wrong checksum": gzip_bytes[:-8] + bytes(8),
        "cut tar": make_tar([("a", b"1"), ("b", random_bytes)])[:2000],
        "gzipped zip": gzip.compress(make_zip([("a", random_bytes)])),
    }
    archives = {
        "gzip": gzip_bytes,
        "zip": FORMATS["zip.tar"],
        "nothing": make_zip([]),
    } | corrupt
    files_df = list_files(spark, make_tree(tmp_path / "in", archives))
    members = collect_by_key(
        extract_archive_files(files_df, slice_bytes), "archive_name", "member"
    )
    actual = {key: (row["outcome"], row["content"]) for key, row in members.items()}
    assert actual == extract_member_outcomes(spark, tmp_path, archives)
    assert {key for key in actual if key[0] in corrupt} == {
        (name, "") for name in corrupt
    }


def test_gzip_read_parallelism_scales_with_archive_size(spark, tmp_path):
    members = [(str(i), random.Random(i).randbytes(1000)) for i in range(60)]
    files_df = list_files(
        spark, make_tree(tmp_path, {"gzip": make_tar(members, "w:gz")})
    )
    extracted_df = extract_archive_files(files_df, slice_bytes=2000)
    rows = collect_rows(
        extracted_df.selectExpr("member", "content", "spark_partition_id() AS task")
    )
    assert {row["member"]: row["content"] for row in rows} == dict(members)
    assert len({row["task"] for row in rows}) > 16


def test_classifying_tar_members_uses_bounded_memory():
    buffer = io.BytesIO(make_tar([(str(i), b"") for i in range(5000)]))
    tracemalloc.start()
    try:
        assert sum(1 for _ in _classify_members("many", _open_archive(buffer))) == 5000
        assert tracemalloc.get_traced_memory()[1] < 500_000
    finally:
        tracemalloc.stop()


def test_ingestion_stages_and_checkpoints_only_safe_members(spark, tmp_path):
    conflicting_tar = make_tar(
        [("file", b"1"), ("file/below", b"2"), ("n" * 300, b"3")]
    )
    archives_dir = make_tree(
        tmp_path / "in",
        FORMATS | {"clash": conflicting_tar, "cut": conflicting_tar[:700]},
    )
    dest = tmp_path / "dest"
    checkpoint = tmp_path / "checkpoint"
    result = ingest_archives(spark, archives_dir, dest, checkpoint)

    files = {
        f"{name}/{path}": content
        for name in FORMATS
        for path, content in EXTRACTED.items()
    }
    files["clash/file"] = b"1"
    assert read_tree(dest) == with_parent_dirs(
        files | {f"{name}/empty/": None for name in FORMATS}
    )
    assert (
        collect_by_key(Checkpoint(spark, checkpoint).read(), "rel_path").keys()
        == files.keys()
    )
    members = collect_by_key(result.members, "archive_name", "member")
    assert members["cut", ""]["outcome"] == "unreadable"
    assert members["clash", "file/below"]["outcome"] == "rejected"
    assert members["clash", "n" * 300]["outcome"] == "rejected"
    with pytest.raises(IncompleteJobError):
        unpack_archives(spark, archives_dir, tmp_path / "again", strict=True)
