import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text
from tests.support import assert_matches_sql, collect_by_key, collect_rows
from trainyard.llm import patricia, queries
from trainyard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from trainyard.storage import Location

ENTRIES = st.lists(
    st.tuples(
        st.text("ab\0", max_size=6).map(str.encode),
        st.none() | st.integers(-9, 9),
        st.just(1),
    )
)


def brute_force_dedup(entries):
    groups = defaultdict(list)
    for key, doc_id, _ in entries:
        groups[key].append(doc_id)
    return sorted(
        (
            key,
            min((doc_id for doc_id in doc_ids if doc_id is not None), default=None),
            len(doc_ids),
        )
        for key, doc_ids in groups.items()
    )


@settings(deadline=None)
@given(ENTRIES, st.sampled_from([0, 1000, 3000, 1 << 20]))
def test_trie_matches_brute_force_at_any_memory_limit(
    tmp_path_factory, entries, memory_limit
):
    spill_dir = tmp_path_factory.mktemp("spills")
    merged = patricia.resolve(
        patricia.aggregate_entries(entries, memory_limit),
        memory_limit,
        Location.of(spill_dir),
    )
    assert sorted(merged) == brute_force_dedup(entries)
    assert not list(spill_dir.iterdir())


def test_trie_spills_subtrees_when_over_memory_limit(tmp_path):
    entries = [(random_text(seed % 150, 20).encode(), seed, 1) for seed in range(400)]
    spill_files = []

    def iter_and_record_spills():
        yield from entries
        spill_files.extend(tmp_path.iterdir())

    assert sorted(
        patricia.resolve(iter_and_record_spills(), 10_000, Location.of(tmp_path))
    ) == brute_force_dedup(entries)
    assert len(spill_files) > 10


def test_case_folding_is_ascii_only_and_null_equals_empty(spark):
    long_text = "a" * 3_000_000
    texts = [
        "Same",
        "sAME",
        "É",
        "é",
        None,
        "",
        "same ",
        long_text + "x",
        long_text + "y",
        "SAME",
    ]
    actual = collect_by_key(
        find_exact_duplicates(make_df(spark, enumerate(texts)), bytes.lower, "largest"),
        "doc_id",
    )
    assert [actual[doc_id]["keep_id"] for doc_id in range(10)] == [
        9,
        9,
        2,
        3,
        5,
        5,
        6,
        7,
        8,
        9,
    ]
    assert [actual[doc_id]["group_size"] for doc_id in range(10)] == [
        3,
        3,
        1,
        1,
        2,
        2,
        1,
        1,
        1,
        3,
    ]
    assert all(
        row["kept"] == (row["keep_id"] == doc_id) for doc_id, row in actual.items()
    )


def test_handles_skewed_texts_with_low_memory_limit(spark):
    rng = random.Random(0)
    texts = {
        doc_id: random_text(rng.choice([0, doc_id, doc_id // 2]), 8)
        for doc_id in range(900)
    }
    actual = collect_by_key(
        find_exact_duplicates(make_df(spark, texts.items()), trie_bytes=20_000),
        "doc_id",
    )
    groups = {
        text: stats
        for text, *stats in brute_force_dedup(
            (text, doc_id, 1) for doc_id, text in texts.items()
        )
    }
    assert {
        doc_id: [row["keep_id"], row["group_size"]] for doc_id, row in actual.items()
    } == {doc_id: groups[text] for doc_id, text in texts.items()}


def test_drop_duplicates_preserves_all_columns(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs, bytes.lower, "largest")
    assert deduped_df.columns == odd_docs.columns
    assert EDGE_CASE_TEXTS.keys() - collect_by_key(deduped_df, "doc_id").keys() == {
        -(1 << 63),
        -5,
        3,
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, no_docs):
    docs = make_df(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    actual = [
        tuple(row.values())[:4] for row in collect_rows(find_exact_duplicates(docs))
    ]
    expected = [(1, 1, 3, True)] * 2 + [(None, 1, 3, False), (None, None, 1, True)]
    assert sorted(actual, key=str) == expected
    assert collect_rows(drop_exact_duplicates(docs)) == [{"doc_id": 1, "text": "a"}]
    assert collect_rows(find_exact_duplicates(no_docs)) == []


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    rows = [(1, "a"), (2, "A"), (2, "b"), (2, "c"), (2, "c"), (3, "B"), (3, "C")]
    rows += [(4, None), (4, "")]
    deduped_rows = collect_rows(
        drop_exact_duplicates(make_df(spark, rows), bytes.lower)
    )
    actual = sorted((row["doc_id"], row["text"] or "") for row in deduped_rows)
    assert actual == [(1, "a"), (2, "b"), (2, "c"), (4, "")]


def test_retained_row_is_independent_of_input_order(spark):
    rows = [(1, "a", f"src{index}") for index in range(20)]
    schema = "doc_id long, text string, source string"
    forward_df, reversed_df = (
        drop_exact_duplicates(make_df(spark, input_rows, schema))
        for input_rows in (rows, rows[::-1])
    )
    assert len(deduped_rows := collect_rows(forward_df)) == 1
    assert deduped_rows == collect_rows(reversed_df)


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = queries.exact_copies(spark, medium_tables)
    assert_matches_sql(result_df, medium_tables, queries.EXACT_COPIES_SQL)
