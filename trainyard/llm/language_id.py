"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or language, in descending order of count. The
n-grams are one to three characters long and are extracted from lower-cased, space-padded words.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from trainyard.llm.texts import (
    PORTION_BYTES,
    column,
    map_values,
    split_batches_by_size,
    to_utf8_bytes,
)
from trainyard.scratch import materialize_with_totals
from trainyard.tasks import map_batches

UNDETERMINED = "und"
PROFILE_SIZE = 400

# Random letters and encoded data score up to about 0.25; text in a known language, 0.4 or higher.
MIN_SCORE = 0.3

# Limits the combined size of all language profiles, which are broadcast to every executor.
MAX_PROFILE_ENTRIES = 250_000

# Each n-gram is packed into one integer, with 21 bits per character.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


class LanguageProfiles:
    """The top n-grams of each language, in descending order of frequency."""

    def __init__(self, ngrams: Mapping[str, Sequence[str]], size: int = PROFILE_SIZE):
        self.ngrams = {
            language: list(ngrams[language])[:size] for language in sorted(ngrams)
        }
        self.size = size

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance.

        An n-gram's out-of-place distance is the difference between its two ranks, or ``size`` if
        it is missing from the language's profile. Ties go to the first language in code point order.
        """
        counter = _NgramCounter()
        counter.add(text)
        grams, counts = counter.totals()
        if not len(grams) or not self.ngrams:
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        languages, vocabulary, ranks = self._table
        indices = np.searchsorted(vocabulary, profile)
        indices[vocabulary[indices] != profile] = -1
        out_of_place = np.abs(ranks[:, indices] - np.arange(len(profile)))
        distances = np.minimum(out_of_place, self.size).sum(axis=1)
        nearest = distances.argmin()
        return languages[nearest], float(
            1 - distances[nearest] / (self.size * len(profile))
        )

    @functools.cached_property
    def _table(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The languages, sorted vocabulary and rank matrix; the last column is for unseen n-grams."""
        profiles = [
            [_pack_ngram(gram) for gram in grams] for grams in self.ngrams.values()
        ]
        vocabulary = np.array(sorted({np.iinfo(np.int64).max}.union(*profiles)))
        ranks = np.full(
            (len(profiles), len(vocabulary)),
            2 * self.size,
            np.min_scalar_type(2 * self.size),
        )
        for row, profile in zip(ranks, profiles):
            row[np.searchsorted(vocabulary, profile)] = np.arange(len(profile))
        return list(self.ngrams), vocabulary, ranks


def learn_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Count n-grams over the full texts, and keep the ``size`` most frequent per language.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time. Ties
    are broken by n-gram length (shortest first), then by code point. Counts are pre-aggregated in
    each task, so a dominant language does not cause skew.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = defaultdict(_NgramCounter)
            for chunk in split_batches_by_size([batch]):
                for language, text in zip(*chunk.to_pydict().values()):
                    counters[language].add(text.decode(errors="replace"))
                for counter in counters.values():
                    counter.totals()
            for language, counter in counters.items():
                grams, counts = counter.totals()
                labels = pa.repeat(language, len(grams))
                yield pa.record_batch({"lang": labels, "gram": grams, "count": counts})

    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        to_utf8_bytes(text_col).alias("text"),
    )
    partial_counts = map_batches(
        labelled.dropna(), count_ngrams, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = totals.withColumn("rank", rank).filter(col("rank") <= size)
    top_ngrams, stats = materialize_with_totals(top_ngrams, entries=count("*"))
    if stats["entries"] > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"{lang_col} has too many values for profiles of {size} n-grams"
        )
    ngrams = defaultdict(list)
    for language, _, gram in sorted(
        top_ngrams.select("lang", "rank", "gram").collect()
    ):
        ngrams[language].append(_unpack_ngram(gram))
    return LanguageProfiles(ngrams, size)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns of every row, plus ``lang_pred`` and a ``score`` from 0 to 1.

    Each row is classified independently on its full text, so duplicate rows get the same result and
    no shuffle is needed. Text that is null, empty or has no letters gets ``und`` with score 0, as
    does all text if ``profiles`` is empty. Ties go to the first language by name. The output
    columns replace ``keep`` columns of the same name. Empty input returns an empty result.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(text: bytes) -> tuple[str, float]:
        return broadcast_profiles.value.identify(text.decode(errors="replace"))

    return map_values(
        docs, to_utf8_bytes(text_col), identify, "lang_pred string, score double", keep
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows whose language is identified with at least ``min_score``."""
    rows = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
    predictions = identify_languages(rows, profiles, keep=["row"])
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_known).select("row.*")


class _NgramCounter:
    """Counts n-grams, processing texts of any length in chunks of bounded size."""

    def __init__(self) -> None:
        self._grams = self._counts = np.zeros(0, np.int64)
        self._waiting: list[np.ndarray] = []

    def add(self, text: str) -> None:
        padded = f" {text.lower()} "
        for start in range(0, len(padded) - 2, PORTION_BYTES):
            if start:
                self.totals()
            self._waiting += _extract_ngrams(padded[start : start + PORTION_BYTES + 2])

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge any buffered n-grams, and return all n-grams in ascending order with counts."""
        if self._waiting:
            grams, counts = np.unique(np.concatenate(self._waiting), return_counts=True)
            if len(self._grams):
                grams, inverse = np.unique(
                    np.concatenate([grams, self._grams]), return_inverse=True
                )
                counts = np.bincount(inverse, np.concatenate([counts, self._counts]))
            self._grams, self._counts, self._waiting = (
                grams,
                counts.astype(np.int64),
                [],
            )
        return self._grams, self._counts


def _extract_ngrams(chunk: str) -> list[np.ndarray]:
    """Extract the packed n-grams at each letter. The first and last characters are context only."""
    codes = _letter_lookup_table()[
        np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    trigrams = (
        codes[:-2] << 2 * _CODE_POINT_BITS | codes[1:-1] << _CODE_POINT_BITS | codes[2:]
    )[codes[1:-1] != _SPACE]
    char_mask = (1 << _CODE_POINT_BITS) - 1
    bigram_mask = (1 << 2 * _CODE_POINT_BITS) - 1
    bigrams = trigrams >> _CODE_POINT_BITS
    return [
        bigrams & char_mask,
        bigrams,
        trigrams[trigrams & char_mask == _SPACE] & bigram_mask,
        trigrams,
    ]


@functools.cache
def _letter_lookup_table() -> np.ndarray:
    """Build a table that maps letters to themselves and all other code points to a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(codes.view("U1")), codes, _SPACE)


def _pack_ngram(gram: str) -> int:
    return functools.reduce(
        lambda acc, char: acc << _CODE_POINT_BITS | ord(char), gram, 0
    )


def _unpack_ngram(gram: int) -> str:
    return (
        _unpack_ngram(gram >> _CODE_POINT_BITS)
        + chr(gram & (1 << _CODE_POINT_BITS) - 1)
        if gram
        else ""
    )
