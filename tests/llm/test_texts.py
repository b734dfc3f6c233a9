import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, to_utf8, make_df
from tests.support import collect_by_key, collect_rows
from trainyard.llm.texts import (
    map_group_blocks,
    map_values,
    to_utf8_bytes,
    split_at_word_boundaries,
)


@given(st.text("ab \n"), st.integers(1, 9))
def test_chunking_is_lossless_and_respects_word_boundaries(text, chunk_size):
    chunks = list(split_at_word_boundaries(text.encode(), chunk_size))
    assert b"".join(chunks) == text.encode()
    assert [word for chunk in chunks for word in chunk.split()] == text.encode().split()


def test_output_column_overwrites_passthrough_column_with_same_name(odd_docs):
    passthrough_cols = ["doc_id", "count", "a.b"]
    result_df = map_values(
        odd_docs,
        to_utf8_bytes("text"),
        lambda text: (len(text),),
        "count long",
        passthrough_cols,
    )
    assert collect_by_key(result_df, "doc_id") == {
        doc_id: {"doc_id": doc_id, "a.b": "a.b", "count": len(to_utf8(text))}
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_groups_are_not_split_across_blocks(spark):
    df = make_df(spark, [(key,) for key in range(60) for _ in range(key)], "key long")

    def count_by_key(block):
        return pa.record_batch(block["key"].value_counts())

    counts_df = map_group_blocks(
        df, "key", count_by_key, "values long, counts long", block_rows=7
    )
    assert sorted(tuple(row.values()) for row in collect_rows(counts_df)) == [
        (n, n) for n in range(1, 60)
    ]
