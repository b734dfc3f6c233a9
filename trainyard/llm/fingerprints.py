"""Incremental document fingerprints based on a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a vector of ``NUM_LANES`` integers, and a fingerprint is the sum of
these vectors modulo 2^32. It therefore depends on paragraph counts but not their order, and a
paragraph is inserted or deleted by adding or subtracting its vector.

The values are zero-centred and small relative to the modulus, so the sum is also a random
projection of the multiset, from which ``dice_similarity`` estimates the overlap. The hash resists
accidental collisions but not adversarial ones.

Everything here is a column expression, so rows are independent and need no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

NUM_LANES = 128
LINE_BREAKS = r"[\r\n]+"

_MODULUS = 1 << 32
_VALUE_BITS = 12


def fingerprint(text: Column | str, separator: str = LINE_BREAKS) -> Column:
    """Compute a text's fingerprint as an array of ``NUM_LANES`` signed 32-bit integers.

    Paragraphs are split on ``separator`` and empty ones are ignored, so null or empty text yields
    all zeros. Long texts are not truncated. The result depends only on the text, so duplicate rows
    have the same fingerprint.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    seeds = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_vector(sums: Column, seed: Column) -> Column:
        return transform(sums, lambda total, lane: total + _lane_value(seed, lane))

    zeros = array_repeat(lit(0).cast("long"), NUM_LANES)
    return aggregate(
        seeds, zeros, add_vector, lambda sums: transform(sums, _wrap_to_int32)
    )


def add(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint of both inputs' combined paragraphs, or null if either is null."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint of ``left`` with the paragraphs of ``right`` removed."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def insert(
    existing: Column | str, text: Column | str, separator: str = LINE_BREAKS
) -> Column:
    """Update a fingerprint for newly inserted paragraphs, without reading the document."""
    return add(existing, fingerprint(text, separator))


def subtract_paragraphs(
    existing: Column | str, text: Column | str, separator: str = LINE_BREAKS
) -> Column:
    """Update a fingerprint for deleted paragraphs, without reading the document."""
    return subtract(existing, fingerprint(text, separator))


def aggregate_fingerprints(
    df: DataFrame, keys: Sequence[str], col_name: str = "fingerprint"
) -> DataFrame:
    """Compute one fingerprint per group of documents, such as a source or a shard.

    Map-side partial aggregation allows groups of any size. Null fingerprints are skipped.
    """
    lanes = [
        F.sum(col(col_name)[lane].cast("decimal(20)")) % _MODULUS
        for lane in range(NUM_LANES)
    ]
    sums = array(*(coalesce(lane.cast("long"), lit(0)) for lane in lanes))
    return (
        df.groupBy(*keys)
        .agg(sums.alias(col_name))
        .withColumn(col_name, transform(col_name, _wrap_to_int32))
    )


def dice_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two documents have in common, from 0 to 1.

    This is Dice's coefficient of their paragraph counts, with a standard error below 0.09. It is 1
    for equal fingerprints, including two empty documents, and null if either is null.
    """

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    squared_distance = sum_array(
        zip_with(left, right, lambda a, b: (a.cast("double") - b) ** 2)
    )
    sum_of_squares = sum_array(zip_with(left, right, lambda a, b: a**2 + b**2))
    similarity = 1 - squared_distance / greatest(sum_of_squares, lit(1.0))
    return when(similarity < 0, 0.0).otherwise(similarity)


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as a string with eight lowercase hexadecimal digits per lane."""
    digits = transform(lanes, lambda lane: F.right(F.hex(lane + 2 * _MODULUS), lit(8)))
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Parse a fingerprint encoded by ``to_hex``."""
    lanes = regexp_extract_all(hex_string, lit(".{8}"), 0)
    return transform(
        lanes, lambda lane: _wrap_to_int32(conv(lane, 16, 10).cast("long"))
    )


def _lane_value(seed: Column, lane: Column) -> Column:
    """Hash a seed and lane to an odd integer that is equally likely to be negative or positive."""
    return shiftright(xxhash64(lane, seed), 63 - _VALUE_BITS).bitwiseOR(1)


def _wrap_to_int32(value: Column) -> Column:
    return (pmod(value + _MODULUS // 2, lit(_MODULUS)) - _MODULUS // 2).cast("int")
