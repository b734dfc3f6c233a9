import hashlib
import re
import struct

import pytest
import xxhash
from pyspark.sql.functions import array_repeat, lit, repeat

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text
from tests.support import column_by_key, physical_plan, collect_rows
from trainyard.llm import fingerprints as fp


def brute_force_fingerprint(text):
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in re.findall("[^\r\n]+", text or "")
    ]

    def hash_lane(digest, lane):
        hash_bytes = xxhash.xxh64_digest(
            digest, xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
        )
        return int.from_bytes(hash_bytes, signed=True) >> 51 | 1

    return [
        sum(hash_lane(digest, lane) for digest in digests)
        for lane in range(fp.NUM_LANES)
    ]


def of(text):
    return fp.fingerprint(lit(text).cast("string"))


def values(spark, *columns):
    return spark.range(1).select(*columns).first()


def test_edge_case_texts_match_brute_force_without_udf_or_shuffle(odd_docs):
    fingerprints_df = odd_docs.select("doc_id", fp.fingerprint("text").alias("lanes"))
    expected = {
        doc_id: brute_force_fingerprint(text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert column_by_key(fingerprints_df, "doc_id", "lanes") == expected
    assert not re.search("Python|Arrow|Exchange", physical_plan(fingerprints_df))


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    original, reordered, with_duplicate = values(
        spark, of("a\nb\nc"), of("c\r\n\na\nb\n"), of("a\nb\nc\nc")
    )
    assert original == reordered != with_duplicate


def test_inserts_and_deletes_paragraphs_incrementally(spark):
    updated = fp.subtract_paragraphs(fp.insert(of("a\nb\nb"), lit("c\nd")), lit("b"))
    assert values(spark, updated == of("a\nb\nc\nd"))[0]


def test_sums_wrap_on_overflow_and_round_trip_through_hex(spark):
    max_fingerprint = array_repeat(lit((1 << 31) - 1), fp.NUM_LANES)
    wrapped = fp.add(max_fingerprint, of("a"))
    restored = fp.subtract(fp.from_hex(fp.to_hex(wrapped)), of("a"))
    hex_string, is_restored = values(
        spark, fp.to_hex(wrapped), restored == max_fingerprint
    )
    assert hex_string == "".join(
        f"{(lane + (1 << 31) - 1) % (1 << 32):08x}"
        for lane in brute_force_fingerprint("a")
    )
    assert is_restored


def test_counts_every_paragraph_in_long_text(spark):
    (lanes,) = values(spark, fp.fingerprint(repeat(lit("again\n"), 70_000)))
    assert lanes == [70_000 * lane for lane in brute_force_fingerprint("again")]


def test_dice_similarity_estimates_paragraph_overlap(spark):
    lines = [random_text(seed, 5) for seed in range(80)]
    texts = ["\n".join(lines[offset : offset + 40]) for offset in (0, 10, 20, 40)]
    scores = values(
        spark, *(fp.dice_similarity(of(texts[0]), of(text)) for text in texts)
    )
    assert scores[0] == 1
    assert list(scores) == pytest.approx([1, 0.75, 0.5, 0], abs=0.2)
    null_fingerprint = lit(None).cast("array<int>")
    edge_case_scores = values(
        spark,
        *(
            fp.dice_similarity(of(""), other)
            for other in (of(None), of("a"), null_fingerprint)
        ),
    )
    assert list(edge_case_scores) == [1, 0, None]


def test_aggregated_fingerprint_covers_all_paragraphs_in_group(spark):
    docs = make_df(spark, [(1, "a\nb"), (1, "b"), (1, None), (None, "c")])
    aggregated_df = fp.aggregate_fingerprints(
        docs.withColumn("fingerprint", fp.fingerprint("text")), ["doc_id"]
    )
    expected = {
        1: brute_force_fingerprint("a\nb\nb"),
        None: brute_force_fingerprint("c"),
    }
    assert column_by_key(aggregated_df, "doc_id", "fingerprint") == expected


def test_handles_duplicate_rows_and_empty_input(spark, no_docs):
    duplicates_df = make_df(spark, [(None, "a")] * 2).select(fp.fingerprint("text"))
    assert duplicates_df.collect() == [(brute_force_fingerprint("a"),)] * 2
    empty_df = no_docs.withColumn("fingerprint", fp.fingerprint("text"))
    assert collect_rows(fp.aggregate_fingerprints(empty_df, ["source"])) == []
