import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text, load_texts
from tests.support import collect_by_key, column_by_key, collect_rows
from trainyard.llm.queries import held_out
from trainyard.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, domain int, epoch int, score int"


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"))
    return results


def test_each_stage_drops_expected_rows(spark):
    texts = {doc_id: random_text(doc_id, 100) for doc_id in range(100)}
    texts |= {100: None, 101: "", 102: "1 + 2", 103: texts[1].upper()}
    texts |= {104: random_text(104, 3000), 105: random_text(104, 3000) + " more"}
    rows = [
        (doc_id, text, "en", f"src{doc_id % 2}", 1, 2, 3)
        for doc_id, text in texts.items()
    ]
    rows += [rows[7], (106, random_text(1, 100, "αβγδε"), None, None, None, None, None)]
    docs = make_df(spark, rows, SCHEMA)
    *filtered_dfs, tokens_df = run_stages(spark, docs).values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    known_lang_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row["doc_id"] for row in collect_rows(df)) for df in filtered_dfs
    )
    assert known_lang_ids == sorted([*range(100), 7, 103, 104, 105])
    assert exact_dedup_ids == [0, *range(2, 100), 103, 104, 105]
    assert near_dedup_ids == exact_dedup_ids[:-1]
    assert set(mixed_ids) < set(near_dedup_ids)
    assert column_by_key(tokens_df, "doc_id", "decoded_sha256") == {
        doc_id: hashlib.sha256(texts[doc_id].encode()).hexdigest()
        for doc_id in mixed_ids
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_duplicates_and_edge_case_texts(spark, name, stage):
    rows = [
        (doc_id, text, "en", None, 1, 2, 3) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    rows += [rows[-2], (None,) * 7, (None, random_text(7, 50), None, "src1", 1, 2, 3)]
    output_counts = Counter(
        row["doc_id"]
        for row in collect_rows(stage(spark, make_df(spark, rows, SCHEMA), ""))
    )
    input_counts = Counter(row[0] for row in rows)
    expected_dropped_ids = {
        "language_id": [-5, 0, 1, 2, 5, None],
        "exact_dedup": [-(1 << 63), -5, 3, 9, None, None],
        "near_dedup": [0, 1, 4, 9, (1 << 63) - 1, None, None],
        "tokenize": [],
    }
    if name in expected_dropped_ids:
        assert input_counts - output_counts == Counter(expected_dropped_ids[name])
    assert output_counts <= input_counts
    assert output_counts[9]


def test_learns_language_from_single_document_with_held_out_id(spark):
    held_out_id = spark.range(20).toDF("doc_id").filter(held_out()).first()["doc_id"]
    rows = [
        (doc_id, random_text(doc_id, 100), "en")
        for doc_id in range(20)
        if doc_id != held_out_id
    ]
    rows += [(held_out_id, random_text(1, 100, "αβγδε"), "el")]
    docs = make_df(spark, rows, "doc_id long, text string, lang string")
    assert sorted(
        collect_by_key(corpus_pipeline.language_id(spark, docs, ""), "doc_id")
    ) == [*range(20)]


def test_handles_empty_input(spark):
    assert collect_rows(run_stages(spark, make_df(spark, [], SCHEMA))["tokenize"]) == []


def test_pipeline_deduplicates_sample_corpus_and_keeps_most_documents(
    spark, small_tables
):
    texts = load_texts(small_tables)
    actual = collect_by_key(corpus_pipeline.run(spark, small_tables), "doc_id")
    assert (
        len(texts) / 2
        < len({texts[doc_id].lower() for doc_id in actual})
        == len(actual)
        < len(texts)
    )
