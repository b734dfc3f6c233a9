"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``length`` bytes. A single suffix array over the corpus would make
equal windows adjacent, but would not fit on one machine. Suffixes are instead partitioned by their
window's *anchor* (minimizer): the short substring with the smallest hash. Equal windows have equal
anchors, so each task builds a suffix array for only the anchors in its partition.

Adjacent windows usually share an anchor and are shuffled together as one *segment*. Segments whose
anchor occurs only once skip the shuffle, and identical segments are combined map-side.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from trainyard.llm.suffix_array import SuffixArray
from trainyard.llm.texts import (
    mark_group_starts,
    column,
    map_group_blocks,
    split_batches_by_size,
    to_utf8_bytes,
)
from trainyard.scratch import materialize
from trainyard.session import overridden
from trainyard.tasks import merge_schemas, map_batches

MAX_LENGTH = 4096

# The memory needed to sort a segment is quadratic in the window length.
_BLOCK_AREA = 2048 * 100**2
_WINDOWS_PER_CHUNK = 1 << 17
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_ID = (1 << 63) - 1

# Documents are keyed by id and text hash. A span of windows is packed as start << 32 | count.
_DOCUMENT_KEYS = ["document", "variant"]
_SPAN_SCHEMA = "document long, variant long, span long"
_REMOVED_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Each step is materialized before the next starts, so its shuffle files can be deleted immediately.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class _Chunk(NamedTuple):
    document: int
    variant: int
    start: int
    content: bytes


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_segments: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same one.
    Substrings are matched against the original input, may overlap and never cross documents.
    For every input row, returns the id, ``n_bytes``, ``removed`` (maximal ranges as ``start`` and
    exclusive ``end``) and ``kept`` (the remaining bytes). A range may split a multi-byte character.

    Null text is treated as empty, and very long texts are searched in overlapping chunks. Rows with
    the same id and text count as one document and get the same result. Different texts that share
    an id are ordered by hash, and null ids sort last. Other columns are ignored, and empty input
    returns an empty result.

    Skewed anchors, with more than ``group_segments`` distinct segments, are split by longer
    anchors. This bounds task memory without changing the result. The default depends on ``length``.
    """
    if not 0 < length <= MAX_LENGTH:
        raise ValueError(f"length must lie between 1 and {MAX_LENGTH}")
    block_segments = _BLOCK_AREA // max(length, 32) ** 2
    texts = docs.select(
        column(id_col).cast("long").alias("id"),
        coalesce(column(id_col).cast("long"), lit(_MAX_ID)).alias("document"),
        xxhash64(to_utf8_bytes(text_col)).alias("variant"),
        to_utf8_bytes(text_col).alias("content"),
    )
    with overridden(docs.sparkSession, _LOW_DISK_USAGE_CONF):
        unique_spans = materialize(
            _group_spans_by_document(_find_unique_spans(texts, length), "unique")
        )
        candidates = materialize(
            _candidate_chunks(texts.join(unique_spans, _DOCUMENT_KEYS, "left"), length)
        )
        segments = _bounded_segments(
            candidates, length, group_segments or 2 * block_segments
        )
        search_fn = functools.partial(_find_earliest_spans, length=length)
        earliest_spans = map_group_blocks(
            segments, "anchor", search_fn, _SPAN_SCHEMA, block_segments
        )
        earliest_spans = materialize(
            _group_spans_by_document(earliest_spans, "earliest")
        )
    joined_df = texts.join(unique_spans, _DOCUMENT_KEYS, "left").join(
        earliest_spans, _DOCUMENT_KEYS, "left"
    )
    retained_spans = flatten(array_compact(array("unique", "earliest")))
    return map_batches(
        joined_df.select("id", retained_spans.alias("fresh"), "content"),
        functools.partial(_remove_duplicate_windows, length=length),
        merge_schemas(
            "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
        ),
    ).withColumnRenamed("id", id_col)


def _anchor_lengths(length: int) -> list[int]:
    """Return ascending anchor lengths. The last is the full window, so it identifies the window."""
    return sorted({max(1, length // 3), length - length // 12, length})


def _group_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy(*_DOCUMENT_KEYS).agg(collect_list("span").alias(output_col))


def _find_unique_spans(texts: DataFrame, length: int) -> DataFrame:
    """Find windows that cannot be duplicates because their anchor occurs once in the corpus."""

    def extract_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            if chunks := list(_iter_chunks(batch, length)):
                yield _build_anchor_run_batch(
                    chunks, length, _anchor_lengths(length)[0]
                )[0]

    schema = f"{_SPAN_SCHEMA}, anchor long, occurrences long"
    runs = map_batches(
        texts.select(*_DOCUMENT_KEYS, "content"), extract_anchor_runs, schema
    )
    span_aggs = [F.max(name).alias(name) for name in (*_DOCUMENT_KEYS, "span")]
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), *span_aggs
    )
    return anchor_counts.filter(col("occurrences") == 1)


def _candidate_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Return text chunks covering all windows not already marked ``unique``."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            if chunks := list(_iter_chunks(batch, length)):
                yield pa.record_batch(list(zip(*chunks)), names=_Chunk._fields)

    schema = "document long, variant long, start long, content binary"
    return map_batches(
        texts.select(*_DOCUMENT_KEYS, "unique", "content"), extract_chunks, schema
    )


def _bounded_segments(
    candidates: DataFrame, length: int, group_segments: int
) -> DataFrame:
    """Return the distinct segments, with at most ``group_segments`` per anchor."""
    bounded_dfs = []
    for anchor_length in _anchor_lengths(length):
        segments = materialize(_distinct_segments(candidates, length, anchor_length))
        anchor_counts = segments.groupBy("anchor").count()
        skewed_anchors = materialize(
            anchor_counts.filter(col("count") > group_segments)
        )
        if anchor_length == length or skewed_anchors.isEmpty():
            break
        bounded_dfs.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        candidates = segments.join(skewed_anchors, "anchor", "left_semi")
    return functools.reduce(DataFrame.unionByName, bounded_dfs, segments)


def _distinct_segments(
    candidates: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Split the candidates into segments and deduplicate them, keeping the earliest occurrence."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            if chunks := list(_iter_chunks(batch, length)):
                runs, bounds = _build_anchor_run_batch(chunks, length, anchor_length)
                contents = [
                    chunk.content[start : stop + length - 1]
                    for chunk, chunk_bounds in zip(
                        chunks, map(np.ndarray.tolist, bounds)
                    )
                    for start, stop in zip(chunk_bounds, chunk_bounds[1:])
                ]
                yield runs.append_column("content", pa.array(contents, pa.binary()))

    schema = f"{_SPAN_SCHEMA}, anchor long, occurrences long, content binary"
    first_occurrence = F.min(
        struct(*_DOCUMENT_KEYS, shiftright("span", 32).alias("start"))
    ).alias("first")
    deduped_df = (
        map_batches(candidates, extract_segments, schema)
        .groupBy("anchor", "content")
        .agg(first_occurrence)
    )
    return deduped_df.select("anchor", "first.*", "content")


def _find_earliest_spans(block: pa.Table, length: int) -> pa.RecordBatch:
    """Find the earliest occurrence of each distinct window in a block of segments."""
    block = block.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")])
    suffixes = SuffixArray(block["content"].to_pylist(), length)
    group_starts = np.flatnonzero(suffixes.common_prefixes(length) < length)
    earliest = np.minimum.reduceat(suffixes.order, group_starts)
    earliest = np.sort(earliest[suffixes.lengths(earliest) >= length])
    run_starts = np.flatnonzero(mark_group_starts(earliest - np.arange(len(earliest))))
    segment, offset = np.divmod(earliest[run_starts], suffixes.stride)
    document, variant, start = (
        block[name].to_numpy()[segment] for name in (*_DOCUMENT_KEYS, "start")
    )
    span = (start + offset) << 32 | np.diff(run_starts, append=len(earliest))
    return pa.record_batch({"document": document, "variant": variant, "span": span})


def _remove_duplicate_windows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Remove all bytes covered by any window that is not a first occurrence."""
    for batch in split_batches_by_size(batches):
        sizes, removed_ranges, deduped_texts = [], [], []
        for retained_spans, content in zip(
            batch["fresh"], batch["content"].to_pylist()
        ):
            bounds = [0]
            for start, stop in _find_gaps(retained_spans, len(content) - length + 1):
                if len(bounds) > 1 and start <= bounds[-1]:
                    bounds.pop()
                else:
                    bounds.append(start)
                bounds.append(stop + length - 1)
            bounds.append(len(content))
            sizes.append(len(content))
            removed_ranges.append(list(zip(bounds[1::2], bounds[2::2])))
            deduped_texts.append(
                b"".join(
                    content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        columns = [
            batch["id"],
            pa.array(sizes),
            pa.array(removed_ranges, _REMOVED_SPANS_TYPE),
            pa.array(deduped_texts),
        ]
        yield pa.record_batch(columns, names=["id", "n_bytes", "removed", "kept"])


def _find_gaps(spans: pa.ListScalar | None, n_windows: int) -> list[tuple[int, int]]:
    """Return the ranges of window positions not covered by the disjoint ``spans``."""
    if spans is None or not spans.is_valid:
        return [(0, n_windows)] if n_windows > 0 else []
    packed = np.sort(spans.values.to_numpy())
    starts = np.concatenate([[0], (packed >> 32) + (packed & 0xFFFFFFFF)])
    stops = np.concatenate([packed >> 32, [n_windows]])
    is_gap = starts < stops
    return list(zip(starts[is_gap].tolist(), stops[is_gap].tolist()))


def _iter_chunks(batch: pa.RecordBatch, length: int) -> Iterator[_Chunk]:
    """Yield overlapping, bounded-size chunks covering each window not marked ``unique`` once."""
    names = batch.schema.names
    offsets = batch["start"].to_pylist() if "start" in names else [0] * len(batch)
    unique_span_lists = batch["unique"] if "unique" in names else [None] * len(batch)
    columns = (batch[name].to_pylist() for name in (*_DOCUMENT_KEYS, "content"))
    for document, variant, content, offset, unique_spans in zip(
        *columns, offsets, unique_span_lists
    ):
        for gap_start, gap_stop in _find_gaps(unique_spans, len(content) - length + 1):
            for start in range(gap_start, gap_stop, _WINDOWS_PER_CHUNK):
                stop = min(start + _WINDOWS_PER_CHUNK, gap_stop) + length - 1
                yield _Chunk(document, variant, offset + start, content[start:stop])


def _build_anchor_run_batch(
    chunks: list[_Chunk], length: int, anchor_length: int
) -> tuple[pa.RecordBatch, tuple[np.ndarray, ...]]:
    """Return one row per run of windows sharing an anchor, and the run bounds within each chunk."""
    chunk_runs = (
        _find_anchor_runs(chunk.content, length, anchor_length) for chunk in chunks
    )
    bounds, anchors, occurrences = zip(*chunk_runs)
    chunk_keys = np.array([chunk[:3] for chunk in chunks], np.int64)
    document, variant, offset = np.repeat(chunk_keys, list(map(len, anchors)), axis=0).T
    starts = np.concatenate([chunk_bounds[:-1] for chunk_bounds in bounds])
    stops = np.concatenate([chunk_bounds[1:] for chunk_bounds in bounds])
    columns = {
        "document": document,
        "variant": variant,
        "span": (offset + starts) << 32 | (stops - starts),
        "anchor": np.concatenate(anchors).view(np.int64),
        "occurrences": np.concatenate(occurrences),
    }
    return pa.record_batch(columns), bounds


def _find_anchor_runs(
    content: bytes, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the run bounds, each run's anchor, and the anchor's occurrence count in that run."""
    hashes = _hash_substrings(content, anchor_length)
    hashes_per_window = length - anchor_length + 1
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, hashes_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = mark_group_starts(minimizers).nonzero()[0]
    anchors = hashes[minimizers[starts] & _POSITION_MASK]
    # Periodic text repeats the same anchor every few bytes, so merge those runs.
    group_starts = mark_group_starts(anchors, starts // hashes_per_window).nonzero()[0]
    occurrences = np.concatenate([group_starts[1:], [len(starts)]]) - group_starts
    return (
        np.concatenate([starts[group_starts], [len(minimizers)]]),
        anchors[group_starts],
        occurrences,
    )


def _hash_substrings(content: bytes, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes. Collisions affect performance, not correctness."""
    width = 8 if size >= 8 else 1
    words = np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=(1,))
    hashes = words * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> 29
    for level, step in enumerate(_doubling_steps(width, size), 2):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, level, 1 << 64))
            + hashes[step:]
        )
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step
