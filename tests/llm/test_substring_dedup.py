import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, to_utf8, make_df, random_text, load_texts
from tests.support import collect_by_key, collect_rows
from trainyard.llm import queries
from trainyard.llm.substring_dedup import remove_repeated_passages
from trainyard.llm.suffix_array import SuffixArray


def brute_force_substring_dedup(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = to_utf8(texts[doc_id])
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        spans = re.finditer(b"\1+", duplicate_mask)
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(content),
            "removed": [{"start": span.start(), "end": span.end()} for span in spans],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            ),
        }
    return results


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0\1ab\xff"), max_size=40).map(bytes), min_size=1
    ),
    st.integers(1, 6),
)
def test_two_stage_suffix_sort_matches_naive_sort(segments, min_length):
    suffix_array = SuffixArray(segments, min_length)
    suffixes = [
        segments[pos // suffix_array.stride][pos % suffix_array.stride :]
        for pos in suffix_array.order
    ]
    expected = [
        text[start:] for text in segments for start in range(len(text) - min_length + 1)
    ]
    assert suffixes == sorted(suffixes)
    assert [suffix for suffix in suffixes if len(suffix) >= min_length] == sorted(
        expected
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert suffix_array.common_prefixes(19).tolist() == [
        min(size, 19) for size in lcp_lengths
    ]


@pytest.mark.parametrize("length", [100, 600])
def test_edge_case_texts_match_brute_force(odd_docs, length):
    result_df = remove_repeated_passages(odd_docs, length)
    assert collect_by_key(result_df, "doc_id") == brute_force_substring_dedup(
        EDGE_CASE_TEXTS, length
    )


@pytest.mark.parametrize("length", [7, 24])
def test_splitting_skewed_anchors_preserves_result(spark, length):
    rng = random.Random(length)
    texts = {
        doc_id: random_text(doc_id, 4, "ab")
        + "a shared line"
        + "".join(rng.choices("ab", k=60))
        for doc_id in range(150)
    }
    result_df = remove_repeated_passages(
        make_df(spark, texts.items()), length, group_segments=3
    )
    assert collect_by_key(result_df, "doc_id") == brute_force_substring_dedup(
        texts, length
    )


def test_handles_long_text_and_match_boundaries(spark):
    long_text = random_text(3, 55_000)
    passage = random_text(4, 40)
    texts = {
        1: long_text + long_text[131_000:131_200],
        2: "<" + passage[:100],
        3: ">" + passage[:100] + "!",
        4: "#" + passage[:99] + "#",
        # These two would form a duplicate passage if concatenated; matches must not span documents.
        5: passage[:50],
        6: passage[50:100],
    }
    actual = collect_by_key(
        remove_repeated_passages(make_df(spark, texts.items())), "doc_id"
    )
    assert actual == brute_force_substring_dedup(texts, 100)
    assert (actual[3]["kept"], actual[4]["removed"], actual[6]["removed"]) == (
        b">!",
        [],
        [],
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = random_text(5, 40)
    other_text = random_text(6, 40)
    docs = make_df(spark, [(None, text), (9, text), (9, text), (9, other_text)])
    actual = [
        (row["doc_id"], row["kept"].decode())
        for row in collect_rows(remove_repeated_passages(docs))
    ]
    assert sorted(actual, key=str) == sorted(
        [(None, ""), (9, text), (9, text), (9, other_text)], key=str
    )


def test_handles_empty_input(no_docs):
    assert collect_rows(remove_repeated_passages(no_docs)) == []


def test_query_matches_brute_force(spark, small_tables):
    assert collect_by_key(queries.repeated_passages(spark, small_tables), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force_substring_dedup(
            load_texts(small_tables), 100
        ).items()
    }
