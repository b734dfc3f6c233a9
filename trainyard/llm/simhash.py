"""Near-duplicate detection with SimHash (Charikar, 2002).

Text is read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so even a very large group of duplicates contributes only one row.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from trainyard.llm.components import connected_components
from trainyard.llm.hamming import FINGERPRINT_BITS, link_similar_fingerprints
from trainyard.llm.survivors import select_retained_rows
from trainyard.llm.texts import (
    column,
    map_values,
    to_utf8_bytes,
    split_at_word_boundaries,
)
from trainyard.operators.joins import join_lookup
from trainyard.scratch import materialize

SEED = 42


def simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the 64-bit ``fingerprint`` of its full text.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces, or all words if there are fewer. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. Null text or text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = functools.partial(
        _compute_fingerprint, shingle_words=shingle_words
    )
    return map_values(
        docs, to_utf8_bytes(text_col), fingerprint_fn, "fingerprint long", keep
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Documents are connected if their fingerprints differ in at most ``distance`` bits; this includes
    null and empty texts. Each row is assigned by its own full, untruncated text, so duplicate rows
    get the same result. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns an empty result.
    """
    input_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    fingerprints = materialize(simhash(input_df, shingle_words, keep=["id"]))
    components = _assign_components(fingerprints, distance)
    component_ids = components.groupBy("root").agg(F.min("least").alias("component_id"))
    lookup_df = join_lookup(components, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, lookup_df, ["fingerprint"]).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Different texts that share an id are evaluated separately. Ties on the smallest id resolve to a
    single row, regardless of input order. Rows with a null id are dropped.
    """
    input_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    components = _assign_components(
        simhash(input_df, shingle_words, keep=["id"]), distance
    ).dropna(subset="least")
    retained_keys = components.groupBy("root").agg(
        F.min(struct("least", "fingerprint")).alias("first")
    )
    fingerprint_fn = functools.partial(
        _compute_fingerprint, shingle_words=shingle_words
    )
    return select_retained_rows(
        docs, retained_keys.select("first.*"), fingerprint_fn, id_col, text_col
    )


def _assign_components(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return each distinct ``fingerprint``, its smallest id (``least``) and component ``root``."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    )
    roots = connected_components(link_similar_fingerprints(distinct_df, distance)).toDF(
        "fingerprint", "root"
    )
    components = distinct_df.join(roots, "fingerprint", "left")
    return components.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> tuple[int]:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return (np.packbits(2 * bit_counts > n_shingles).view(np.int64).item(),)


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, one bounded-size chunk at a time."""
    words, is_short = [], True
    for chunk in split_at_word_boundaries(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        if len(words) >= shingle_words:
            is_short = False
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
    if is_short and words:
        yield iter([b" ".join(words)])
