"""Shared test helpers for building tables and directory trees and comparing results."""

import contextlib
import io
import math
import os
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from trainyard.operators.decoding import with_pixels
from trainyard.sources.tables import SCHEMAS
from trainyard.storage import Location
from trainyard.tasks import merge_schemas, create_local_dataframe

MTIME_MS = 1_700_000_000_123

# Disable AQE coalescing so that small inputs span several range partitions, like a large table.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def column_by_key(df, key, column):
    return {
        key_value: row[column] for key_value, row in collect_by_key(df, key).items()
    }


def decode_files(spark, files):
    """Decode ``{name: bytes}`` into ``{name: pixels}``, with ``None`` for undecodable files."""
    rows = [
        {"index": index, "content": content}
        for index, content in enumerate(files.values())
    ]
    images = collect_by_key(
        with_pixels(create_local_dataframe(spark, rows, "index int, content binary")),
        "index",
    )

    def to_array(row):
        shape = row["height"], row["width"], 3
        return (
            np.frombuffer(row["pixels"], np.uint8).reshape(shape)
            if row["decoded"]
            else None
        )

    return {name: to_array(images[index]) for index, name in enumerate(files)}


def physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_spark_job_ids(spark, action):
    """Call ``action`` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def approx_row(row, **tolerance):
    """Wrap the row's floats in ``pytest.approx``, leaving other values to compare exactly."""
    return {
        name: pytest.approx(value, **tolerance) if isinstance(value, float) else value
        for name, value in row.items()
    }


def read_table_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def write_tables(folder, **tables):
    """Write each list of tuples as a named Parquet table and return ``folder`` as a string."""
    for name, rows in tables.items():
        schema = to_arrow_schema(merge_schemas(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def run_sql(tables_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(df, tables_dir, sql):
    """Assert that schema and rows match DuckDB's, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _sorted_rows(table):
    sort_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    rows = zip(*table.to_pydict().values())
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def make_tree(root, entries, mtime_ms=MTIME_MS):
    """Create files from ``{rel_path: bytes}``; a trailing slash denotes a directory."""
    base = Path(Location.of(root).path)
    base.mkdir(parents=True, exist_ok=True)
    for rel_path, content in entries.items():
        target = base / rel_path
        if rel_path.endswith("/"):
            target.mkdir(parents=True, exist_ok=True)
        else:
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(content)
            os.utime(target, ns=(mtime_ms * 1_000_000,) * 2)
    return root


def read_tree(root):
    """Read a directory recursively into ``{rel_path: bytes}``, with ``None`` for directories."""
    base = Path(Location.of(root).path)
    entries = {}
    for path in base.rglob("*"):
        if path.is_dir():
            entries[f"{path.relative_to(base)}/"] = None
        else:
            entries[str(path.relative_to(base))] = path.read_bytes()
    return entries
