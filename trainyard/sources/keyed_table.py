"""A Parquet table that supports upserts, for clusters without a transactional table format."""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from trainyard.operators.ranking import get_latest_rows
from trainyard.scratch import materialize_with_totals
from trainyard.storage import Location, PathLike
from trainyard.tasks import merge_schemas, create_local_dataframe

# Number of similarly sized layers a bucket accumulates before they are compacted into one.
MERGE_LAYERS = 8

_DATA_FOLDER_PATTERN = re.compile(r"\d{10}-\w+")


@dataclass(frozen=True)
class _TableState:
    """A table snapshot: each bucket's (folder, bytes) layers, oldest first, plus open deltas."""

    version: int
    layers: list[list[tuple[str, int]]]
    open_deltas: list[str] = field(default_factory=list)


class KeyedTable:
    """A hash-bucketed table with one row per key, stored in immutable files.

    An upsert appends a layer to each affected bucket. A bucket compacts its newest layers once
    their total size reaches that of the preceding layer, so write amplification is logarithmic and
    other buckets are not rewritten. A write is committed once a versioned state file references
    it, so an interrupted write leaves the previous version readable.

    For each key the last write wins, or the row with the greatest ``newest_by`` values if set.
    Upserts are idempotent in both cases. Keys must not be null, and concurrent writers are not
    supported. For a new table, ``buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: StructType | str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = Location.of(folder)
        self.schema = merge_schemas(schema)
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def version(self) -> int:
        """Return the table version, which increases with every write, or 0 if never written."""
        return self._state().version

    def is_blank(self) -> bool:
        """Return whether the table has had no writes since it was created or cleared."""
        state = self._state()
        return not state.open_deltas and not any(state.layers)

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of the table; later writes do not affect the result.

        If ``wanted`` is given, return only rows matching its keys and prune all other buckets.
        Files are sorted by key, so a range filter on the first key column also skips row groups.
        """
        state = self._state()
        if wanted is None or self.is_blank():
            return self._rows(enumerate(state.layers), state.open_deltas)
        leading_key = col(self.keys[0])
        keys_df, key_stats = materialize_with_totals(
            wanted.select(self.keys),
            buckets=collect_set(self._bucket(state)),
            low=F.min(leading_key),
            high=F.max(leading_key),
        )
        layers = ((bucket, state.layers[bucket]) for bucket in key_stats["buckets"])
        matched_df = self._rows(layers, state.open_deltas, keys_df)
        return matched_df.filter(
            leading_key.between(key_stats["low"], key_stats["high"])
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys."""
        self._add_layer(self._close_deltas(self._state()), rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._commit(self._with_layer(self._emptied(), rows))

    def clear(self) -> None:
        """Truncate the table without deleting its data files."""
        if not self.is_blank():
            self._commit(self._emptied())

    def open_delta(self) -> Location:
        """Commit an empty delta directory to which running tasks can add complete Parquet files.

        Later writes merge its rows into the buckets.
        """
        state = self._state()
        if len(state.open_deltas) >= MERGE_LAYERS:
            state = self._close_deltas(state)
        name = _new_folder_name(state)
        (self.folder / name / "open" / "_OPENED").write_bytes(b"")
        self._commit(replace(state, open_deltas=[*state.open_deltas, name]))
        return self.folder / name / "open"

    def superseded(self) -> list[Location]:
        """Return directories that new readers no longer need, for a retention policy to delete."""
        state = self._state()
        active = {
            *state.open_deltas,
            *(name for layers in state.layers for name, _ in layers),
        }
        names = sorted(
            name
            for name, _ in self.folder.children()
            if _DATA_FOLDER_PATTERN.fullmatch(name)
        )
        return [
            self.folder / n
            for n in names
            if n not in active and int(n[:10]) <= state.version
        ]

    def _rows(
        self,
        layers: Iterable[tuple[int, list[tuple[str, int]]]],
        open_deltas: Sequence[str] = (),
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Merge layers on read, returning the latest row for each key.

        A base layer larger than all newer layers combined is only joined against their keys,
        rather than deduplicated in full.
        """
        base_dirs = []
        delta_dirs = [f"{name}/open" for name in open_deltas]
        for bucket, bucket_layers in layers:
            folders = [f"{name}/bucket={bucket}" for name, _ in bucket_layers]
            if bucket_layers and bucket_layers[0][1] > sum(
                size for _, size in bucket_layers[1:]
            ):
                base_dirs.append(folders.pop(0))
            delta_dirs += folders
        if not base_dirs and not delta_dirs:
            return create_local_dataframe(self.spark, [], self.schema)
        if not base_dirs:
            return self._newest(self._scan(delta_dirs, keys))
        base_df = self._scan(base_dirs, keys)
        if not delta_dirs:
            return base_df.select(self.schema.names)
        delta_df = self._scan(delta_dirs, keys)
        unchanged_df = base_df.join(delta_df, self.keys, "left_anti").select(
            self.schema.names
        )
        if self.newest_by:
            delta_df = delta_df.unionByName(
                base_df.join(delta_df, self.keys, "left_semi")
            )
        return self._newest(delta_df).unionByName(unchanged_df)

    def _scan(self, folders: Sequence[str], keys: DataFrame | None) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        df = reader.parquet(*((self.folder / name).literal_pattern for name in folders))
        version = expr(
            "bigint(left(substring_index(_metadata.file_path, '/', -3), 10))"
        )
        df = df.withColumn("_version", version)
        return df if keys is None else df.join(keys, self.keys, "left_semi")

    def _newest(self, rows: DataFrame) -> DataFrame:
        projected_df = rows.drop("_version") if self.newest_by else rows
        order_cols = self.newest_by or ["_version"]
        return get_latest_rows(projected_df, self.keys, order_cols).select(
            self.schema.names
        )

    def _bucket(self, state: _TableState) -> Column:
        key_cols = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(lit(0), *key_cols), lit(len(state.layers))).cast("int")

    def _close_deltas(self, state: _TableState) -> _TableState:
        if not state.open_deltas:
            return state
        return self._add_layer(
            replace(state, open_deltas=[]), self._rows([], state.open_deltas)
        )

    def _add_layer(self, state: _TableState, rows: DataFrame) -> _TableState:
        state = self._commit(self._with_layer(state, rows))
        offsets = [_find_compaction_start(layers) for layers in state.layers]
        to_compact = [layers[i:] for layers, i in zip(state.layers, offsets)]
        if not any(to_compact):
            return state
        base_state = replace(
            state, layers=[layers[:i] for layers, i in zip(state.layers, offsets)]
        )
        return self._commit(
            self._with_layer(base_state, self._rows(enumerate(to_compact)))
        )

    def _with_layer(self, state: _TableState, rows: DataFrame) -> _TableState:
        folder = self.folder / _new_folder_name(state)
        bucketed_df = rows.withColumn("bucket", self._bucket(state)).hint(
            "rebalance", "bucket"
        )
        bucketed_df = bucketed_df.sortWithinPartitions("bucket", *self.keys)
        bucketed_df.write.parquet(folder.uri, partitionBy="bucket")
        filesystem, path = folder.resolve()
        sizes = Counter()
        for file in filesystem.get_file_info(pafs.FileSelector(path, recursive=True)):
            if match := re.search(r"/bucket=(\d+)/[^/]+\.parquet$", file.path):
                sizes[int(match[1])] += file.size
        layers = [
            (
                [*bucket_layers, (folder.name, sizes[bucket])]
                if bucket in sizes
                else bucket_layers
            )
            for bucket, bucket_layers in enumerate(state.layers)
        ]
        return replace(state, layers=layers)

    def _emptied(self) -> _TableState:
        return _TableState(self.version(), [[]] * self._buckets)

    def _state(self) -> _TableState:
        """Load the latest state, using the version hint to avoid listing every state file."""
        hint_file = self.folder / "_states/hint"
        version = int(hint_file.read_bytes()) if hint_file.exists() else 0
        while self._state_file(version + 1).exists():
            version += 1
        if not version:
            return _TableState(0, [[]] * self._buckets)
        return _TableState(**json.loads(self._state_file(version).read_bytes()))

    def _commit(self, state: _TableState) -> _TableState:
        state = replace(state, version=state.version + 1)
        self._state_file(state.version).write_bytes(json.dumps(vars(state)).encode())
        (self.folder / "_states/hint").write_bytes(b"%d" % state.version)
        return state

    def _state_file(self, version: int) -> Location:
        return self.folder / f"_states/{version:010d}.json"


def _new_folder_name(state: _TableState) -> str:
    return f"{state.version + 1:010d}-{uuid.uuid4().hex[:8]}"


def _find_compaction_start(layers: Sequence[tuple[str, int]]) -> int:
    """Return the index of the oldest layer to compact, or ``len(layers)`` if none qualifies.

    A layer qualifies if it starts a run of at least ``MERGE_LAYERS`` layers and is no larger than
    all newer layers combined.
    """
    sizes = [size for _, size in layers]
    candidates = range(len(sizes) - MERGE_LAYERS + 1)
    return next((i for i in candidates if sizes[i] <= sum(sizes[i + 1 :])), len(sizes))
