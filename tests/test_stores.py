"""Tests for remote (unmounted) stores. All keys and roles are dummy values."""

import pyarrow.fs as pafs
import pytest
from pyspark import cloudpickle

from tests import stand_in_store
from tests.builders import EDGE_CASE_TREE, with_parent_dirs
from tests.support import collect_by_key, column_by_key, make_tree, read_tree
from trainyard import stores
from trainyard.jobs.transfer import CopyOptions, copy_files
from trainyard.session import overridden
from trainyard.sources import listing
from trainyard.sources.listing import list_files


@pytest.fixture
def access(tmp_path):
    cloudpickle.register_pickle_by_value(stand_in_store)
    stores.register_store("fake", stand_in_store.connect)
    credentials = {
        f"fs.fake.{bucket}.key": f"made-up key of {bucket}" for bucket in ("from", "to")
    }
    return {"fs.fake.root": str(tmp_path), **credentials}


def test_tasks_connect_to_each_store_with_session_config(spark, tmp_path, access):
    make_tree(tmp_path / "from/data", EDGE_CASE_TREE)
    with overridden(spark, access):
        copy_files(spark, "fake://from/data", "fake://to/data")
    assert read_tree(tmp_path / "to/data") == with_parent_dirs(EDGE_CASE_TREE)
    with overridden(spark, access | {"fs.fake.to.key": "wrong"}):
        with pytest.raises(Exception, match="no access to to"):
            copy_files(spark, "fake://from/data", "fake://to/data")


def test_interrupted_transfer_leaves_destination_unchanged(spark, tmp_path, access):
    make_tree(tmp_path / "source", {"known": b"new bytes", "fresh": b"new bytes"})
    make_tree(tmp_path / "to", {"known": b"old bytes"})
    with overridden(spark, access | {"fs.fake.to.faulty": "true"}):
        report = copy_files(
            spark, tmp_path / "source", "fake://to", CopyOptions(strict=False)
        )
    assert column_by_key(report, "rel_path", "outcome") == {
        "known": "failed",
        "fresh": "failed",
    }
    assert read_tree(tmp_path / "to") == {"known": b"old bytes"}


def test_store_with_hadoop_connector_uses_paginated_listing(
    spark, tmp_path, monkeypatch
):
    tree = make_tree(
        tmp_path / "data",
        EDGE_CASE_TREE | {f"flat/{index}": b"" for index in range(1200)},
    )
    expected = collect_by_key(
        list_files(spark, tree).drop("root", "full_path"), "rel_path"
    )
    stores.register_store(
        "viewfs", lambda *_, root=str(tmp_path): (pafs.LocalFileSystem(), root)
    )
    monkeypatch.setattr(listing, "_walk", None)
    with overridden(spark, {"fs.viewfs.mounttable.paged.link./data": tree.as_uri()}):
        recursive_df = list_files(spark, "viewfs://paged/data")
        top_level_df = list_files(spark, "viewfs://paged/data", recursive=False)
    assert (
        collect_by_key(recursive_df.drop("root", "full_path"), "rel_path") == expected
    )
    assert collect_by_key(top_level_df, "rel_path").keys() == {
        p for p, row in expected.items() if row["depth"] == 1
    }


def test_per_bucket_settings_override_global_settings():
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.bucket.a.access.key": "own",
        "fs.s3a.bucket.a.endpoint": "store.test:9000",
        "fs.s3a.bucket.a.connection.ssl.enabled": "false",
        "fs.s3a.bucket.b.assumed.role.arn": "role",
    }
    assert stores.get_s3_options("a", settings) == {
        "access_key": "own",
        "secret_key": "secret",
        "endpoint_override": "store.test:9000",
        "scheme": "http",
    }
    assert stores.get_s3_options("b", settings) == {"role_arn": "role"}
    assert stores.get_s3_options("c", settings) == {
        "access_key": "general",
        "secret_key": "secret",
    }
