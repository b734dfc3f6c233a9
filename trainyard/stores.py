"""Connect to stores from the driver and executors using the session's Hadoop configuration.

File jobs reuse the settings that give Spark access to a bucket, such as ``fs.s3a.access.key`` or
``fs.s3a.bucket.NAME.endpoint``. Use ``register_store`` to add other storage backends.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import pyarrow.fs as pafs
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import SparkSession

LOCAL_STORE = "file:"

Connection = tuple[pafs.FileSystem, str]
"""A file system and the store's base path within it."""

Connector = Callable[[str, Mapping[str, str]], Connection]
"""A factory that creates a connection from a URI authority and the session's ``fs.*`` settings."""

# Maps PyArrow S3 client options to the equivalent Hadoop keys under "fs.s3a.".
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "session_name": "assumed.role.session.name",
    "external_id": "assumed.role.external.id",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class StoreConfig(NamedTuple):
    """The settings and connectors that a process needs to access the session's stores."""

    settings: Mapping[str, str]
    connectors: Mapping[str, Connector]


def get_s3_options(bucket: str, settings: Mapping[str, str]) -> dict[str, str]:
    """Build PyArrow S3 client options. Per-bucket settings override global ones."""

    def get_setting(key: str) -> str | None:
        return settings.get(f"fs.s3a.bucket.{bucket}.{key}") or settings.get(
            f"fs.s3a.{key}"
        )

    options = {
        option: value
        for option, key in _S3_SETTINGS.items()
        if (value := get_setting(key))
    }
    if "role_arn" in options:
        # The client can only assume a role with the host's default credentials, not explicit keys.
        for option in ("access_key", "secret_key", "session_token"):
            options.pop(option, None)
    if get_setting("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    return options


def _connect_s3(bucket: str, settings: Mapping[str, str]) -> Connection:
    options = get_s3_options(bucket, settings)
    if options.keys().isdisjoint(["region", "endpoint_override"]):
        options["region"] = pafs.resolve_s3_region(bucket)
    return pafs.S3FileSystem(**options), bucket


def _connect_azure(authority: str, settings: Mapping[str, str]) -> Connection:
    container, _, host = authority.partition("@")
    key = settings.get(f"fs.azure.account.key.{host}") or settings.get(
        "fs.azure.account.key"
    )
    return pafs.AzureFileSystem(host.partition(".")[0], account_key=key), container


_connectors: dict[str, Connector] = {
    **dict.fromkeys(["s3", "s3a", "s3n"], _connect_s3),
    **dict.fromkeys(["abfs", "abfss", "wasb", "wasbs"], _connect_azure),
}
_settings: dict[str, str] = {}
_connections: dict[str, Connection] = {}
_lock = threading.RLock()
_LOCAL_CONNECTION = pafs.LocalFileSystem(), ""


def register_store(scheme: str, connector: Connector) -> None:
    """Register ``connector`` for a URI ``scheme``, in this process and in tasks of later jobs."""
    with _lock:
        _connectors[scheme] = connector
        _connections.clear()


def get_hadoop_conf(spark: SparkSession) -> Any:
    """Return the session's Hadoop configuration, including runtime overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def has_hadoop_connector(spark: SparkSession, store: str) -> bool:
    """Return whether Spark has a Hadoop ``FileSystem`` implementation for the store's scheme."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
    try:
        hadoop_fs.getFileSystemClass(store.partition(":")[0], get_hadoop_conf(spark))
    except Py4JJavaError:
        return False
    return True


def load_store_config(spark: SparkSession) -> StoreConfig:
    """Load the session's current store configuration, apply it to this process and return it."""
    fs_props = get_hadoop_conf(spark).getPropsWithPrefix("fs.")
    # Serialize to JSON to fetch the map in one Py4J call instead of two per entry.
    payload = (
        spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString(
            fs_props
        )
    )
    config = StoreConfig(
        {f"fs.{k}": v for k, v in json.loads(payload).items()}, _connectors
    )
    apply_store_config(config)
    return config


def apply_store_config(config: StoreConfig) -> None:
    """Apply ``config`` to this process, invalidating cached connections if the settings changed."""
    with _lock:
        _connectors.update(config.connectors)
        if config.settings != _settings:
            _settings.clear()
            _settings.update(config.settings)
            _connections.clear()


def connect(store: str) -> Connection:
    """Return a connection to a store such as ``s3a://bucket``, cached per process."""
    if store == LOCAL_STORE:
        return _LOCAL_CONNECTION
    with _lock:
        if store not in _connections:
            if TaskContext.get() is None and (spark := SparkSession.getActiveSession()):
                load_store_config(spark)
            scheme, _, authority = store.partition("://")
            if scheme in _connectors:
                filesystem, base_path = _connectors[scheme](authority, _settings)
            else:
                filesystem, base_path = pafs.FileSystem.from_uri(f"{store}/")
            _connections[store] = filesystem, base_path.rstrip("/")
        return _connections[store]


def canonicalize_store(store: str) -> str:
    """Return the canonical store URI, mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", store)
