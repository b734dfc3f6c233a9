import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_df, random_text
from tests.support import collect_by_key, collect_rows, read_table_rows
from trainyard.llm import language_id, queries
from trainyard.llm.language_id import (
    identify_languages,
    filter_known_languages,
    learn_profiles,
)

TEST_PROFILE_SIZE = 60
# Two synthetic languages, plus duplicate rows and rows that are unusable for training.
LABELLED_DOCS = [
    *((seed, random_text(seed, 50), "latin") for seed in (1, 2, 2, 3)),
    (4, random_text(4, 90, "αβγδεΖΗΘ"), "greek"),
    (5, None, "latin"),
    (6, "123", "digits"),
    (7, "zzzz " * 500, None),
]


def ngrams(text):
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    padded = [f" {word} " for word in words]
    grams = (
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return Counter(gram for gram in grams if gram != " ")


def top_ngrams(counts):
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[
        :TEST_PROFILE_SIZE
    ]


def brute_force_language_id(text, profiles):
    doc_profile = top_ngrams(ngrams(text))
    if not doc_profile:
        return "und", 0

    def out_of_place_distance(lang_profile):
        return sum(
            (
                abs(lang_profile.index(gram) - rank)
                if gram in lang_profile
                else TEST_PROFILE_SIZE
            )
            for rank, gram in enumerate(doc_profile)
        )

    min_distance, language = min(
        (out_of_place_distance(grams), name) for name, grams in profiles.items()
    )
    return language, pytest.approx(
        1 - min_distance / (TEST_PROFILE_SIZE * len(doc_profile))
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(spark, LABELLED_DOCS, f"{DOCUMENT_SCHEMA}, lang string")


@pytest.fixture(scope="module")
def profiles(labelled):
    return learn_profiles(labelled, TEST_PROFILE_SIZE)


def test_profiles_rank_ngrams_by_frequency_per_language(profiles):
    counts = defaultdict(Counter)
    for _, text, language in LABELLED_DOCS:
        counts[language] += ngrams(text)
    assert profiles.ngrams == {
        name: top_ngrams(counts[name]) for name in ("greek", "latin")
    }


def test_edge_case_texts_are_scored_by_out_of_place_distance(odd_docs, profiles):
    actual = collect_by_key(identify_languages(odd_docs, profiles), "doc_id")
    assert {
        doc_id: (row["lang_pred"], row["score"]) for doc_id, row in actual.items()
    } == {
        doc_id: brute_force_language_id(text, profiles.ngrams)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_counts_ngrams_across_chunks_of_long_text(profiles, monkeypatch):
    monkeypatch.setattr(language_id, "PORTION_BYTES", 37)
    text = random_text(8, 30) + " " + random_text(9, 300, "αβγδεζηθ")
    assert profiles.identify(text) == brute_force_language_id(text, profiles.ngrams)


def test_breaks_ties_alphabetically():
    tied_profiles = language_id.LanguageProfiles({"b": ["a", " a"], "a": ["a", " a"]})
    assert tied_profiles.identify("a")[0] == "a"


def test_drops_unknown_scripts_and_non_alphabetic_texts(spark, odd_docs, profiles):
    filtered_df = filter_known_languages(odd_docs, profiles)
    assert filtered_df.columns == odd_docs.columns
    assert collect_by_key(filtered_df, "doc_id").keys() & {-5, 0, 1, 5, 9} == {9}
    docs = make_df(
        spark,
        [
            (1, random_text(1, 50, "джзиклмн")),
            (None, random_text(1, 50)),
            (None, random_text(1, 50)),
        ],
    )
    assert [
        row["doc_id"] for row in collect_rows(filter_known_languages(docs, profiles))
    ] == [None, None]


def test_drops_gibberish_and_keeps_real_documents(spark, small_tables):
    docs = queries.load_table(spark, small_tables, "documents")
    noise_df = make_df(
        spark,
        [
            (-num_words, random_text(1, num_words, string.ascii_lowercase))
            for num_words in (12, 200)
        ],
    )
    filtered_df = filter_known_languages(
        docs.select(noise_df.columns).union(noise_df), learn_profiles(docs)
    )
    assert (
        collect_by_key(filtered_df, "doc_id").keys()
        == collect_by_key(docs, "doc_id").keys()
    )


def test_empty_input_produces_empty_profiles(no_docs):
    empty_profiles = learn_profiles(no_docs)
    assert empty_profiles.identify("words") == ("und", 0)
    assert collect_rows(identify_languages(no_docs, empty_profiles)) == []


def test_raises_when_profile_entries_exceed_limit(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ENTRIES", TEST_PROFILE_SIZE)
    with pytest.raises(ValueError, match="too many"):
        learn_profiles(labelled, TEST_PROFILE_SIZE)


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    predictions = collect_by_key(queries.languages(spark, medium_tables), "doc_id")
    docs = read_table_rows(medium_tables, "documents")
    held_out_docs = [
        doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert len(predictions) == len(docs)
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out_docs
    }
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.97
    )
