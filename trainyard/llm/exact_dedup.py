"""Exact deduplication using Patricia tries to select a canonical document for each text.

Each scan task first combines its duplicates in a map-side trie, so even a text shared by a third
of the corpus is shuffled about once per task. The remaining strings are partitioned by length and
content hash, and one trie per partition compares them in full.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, length, xxhash64

from trainyard.llm import patricia
from trainyard.llm.survivors import select_retained_rows
from trainyard.llm.texts import column, map_values, to_utf8_bytes
from trainyard.operators.joins import join_lookup
from trainyard.scratch import create_scratch_folder
from trainyard.tasks import Row, map_rows

MAX_TRIE_BYTES = 64 << 20

Normalizer = Callable[[bytes], bytes]
Preference = Literal["smallest", "largest"]


def group_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = bytes,
    prefer: Preference = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return one row per distinct text with its ``text_sha256``, ``keep_id`` and ``group_size``.

    Texts are compared as UTF-8 bytes after ``normalize``; ``bytes.lower`` lowercases A-Z only.
    ``keep_id`` is the integer id selected by ``prefer``. Null text is treated as empty. All rows
    are counted, including duplicates, but a non-null id always takes precedence over a null one.
    A trie that exceeds ``trie_bytes`` spills subtrees to shared scratch storage.
    """
    if prefer not in ("smallest", "largest"):
        raise ValueError("prefer must be 'smallest' or 'largest'")
    spill_folder = create_scratch_folder(docs.sparkSession, "trie-spills")

    def apply_id_order(ids: Column) -> Column:
        # Terminal nodes store the smallest id. Bitwise NOT reverses the order and is self-inverse.
        return ids if prefer == "smallest" else bitwise_not(ids)

    def combine(rows: Iterator[Row]) -> Iterator[Row]:
        entries = ((normalize(row["key"]), row["owner"], 1) for row in rows)
        for key, keep_id, count in patricia.aggregate_entries(entries, trie_bytes):
            yield {"key": key, "owner": keep_id, "count": count}

    def resolve(rows: Iterator[Row]) -> Iterator[Row]:
        entries = ((row["key"], row["owner"], row["count"]) for row in rows)
        for key, keep_id, count in patricia.resolve(entries, trie_bytes, spill_folder):
            yield {"text_sha256": _digest(key), "keep_id": keep_id, "group_size": count}

    rows = docs.select(
        to_utf8_bytes(text_col).alias("key"),
        apply_id_order(column(id_col).cast("long")).alias("owner"),
    )
    combined = map_rows(rows, combine, "key binary, owner long, count long")
    partitioned = combined.repartition(length("key"), xxhash64("key"))
    groups = map_rows(
        partitioned, resolve, "text_sha256 string, keep_id long, group_size long"
    )
    return groups.withColumn("keep_id", apply_id_order(col("keep_id")))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = bytes,
    prefer: Preference = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``kept`` is true when the row's id equals ``keep_id``, so identical rows get the same flag.
    Texts of any length are compared in full. Other columns are ignored, and empty input gives an
    empty result. See ``group_exact_duplicates`` for the arguments and null handling.
    """
    groups = group_exact_duplicates(
        docs, normalize, prefer, id_col, text_col, trie_bytes
    )
    hash_text = functools.partial(_signature, normalize=normalize)
    digests = map_values(
        docs, to_utf8_bytes(text_col), hash_text, "text_sha256 string", keep=[id_col]
    )
    is_kept = column(id_col).eqNullSafe(col("keep_id")).alias("kept")
    joined = join_lookup(digests, groups, ["text_sha256"])
    return joined.select(
        column(id_col), "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = bytes,
    prefer: Preference = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` by text, returning each canonical row with all its columns.

    Different texts sharing an id are evaluated separately, and one row is kept among equal texts,
    regardless of row order. Rows with a null id cannot be selected and are dropped.
    """
    groups = group_exact_duplicates(docs, normalize, prefer, id_col, text_col).select(
        "keep_id", "text_sha256"
    )
    hash_text = functools.partial(_signature, normalize=normalize)
    return select_retained_rows(docs, groups, hash_text, id_col, text_col)


def _signature(text: bytes, normalize: Normalizer) -> tuple[str]:
    return (_digest(normalize(text)),)


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()
