import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text
from tests.support import collect_by_key, column_by_key, collect_rows, read_table_rows
from trainyard.llm import queries
from trainyard.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)

EXAMPLE_SCHEMA = "trusted boolean, features array<float>"


def make_two_clusters(num_samples, prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(num_samples) < prior
    features = rng.normal(0.3, 0.08, (num_samples, len(FEATURES))).astype(np.float32)
    features[is_positive, :2] += 0.4
    return is_positive, is_positive & (rng.random(num_samples) < 0.3), features


@pytest.mark.parametrize("prior", [0.25, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(spark, prior):
    is_positive, is_trusted, features = make_two_clusters(6000, prior)
    model = fit_quality_model(
        make_df(spark, zip(is_trusted.tolist(), features), EXAMPLE_SCHEMA)
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((features @ model.weights + model.bias > 0) == is_positive) > 0.98


@pytest.mark.parametrize("prior", [0.5, 0.8], ids=["unbiased", "clipped"])
def test_fit_minimizes_non_negative_pu_risk(spark, prior):
    _, is_trusted, features = make_two_clusters(400, 0.6)
    model = fit_quality_model(
        make_df(spark, zip(is_trusted.tolist(), features), EXAMPLE_SCHEMA), prior, 1e-3
    )

    def compute_risk(params):
        logits = features @ params[:-1] + params[-1]
        positive_loss = np.logaddexp(0, -logits)
        negative_loss = np.logaddexp(0, logits)
        negative_risk = max(
            0, negative_loss.mean() - prior * negative_loss[is_trusted].mean()
        )
        return (
            prior * positive_loss[is_trusted].mean()
            + negative_risk
            + 1e-3 * params @ params / 2
        )

    fitted_params = np.array([*model.weights, model.bias])
    perturbed_params = fitted_params + np.random.default_rng(1).normal(
        0, 0.1, (500, len(fitted_params))
    )
    assert (
        compute_risk(fitted_params)
        < min(
            map(
                compute_risk,
                [*perturbed_params, 0.9 * fitted_params, 1.1 * fitted_params],
            )
        )
        + 2e-5
    )


def test_handles_edge_case_texts_and_duplicate_positives(spark, odd_docs):
    positives_df = make_df(
        spark, [(9,), (9,), (8,), (-5,), (None,), (404,)], "doc_id long"
    )
    scores = column_by_key(score_quality(odd_docs, positives_df), "doc_id", "score")
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[-5] == scores[0] == scores[1] == 0
    assert scores[9] > scores[5]


def test_handles_empty_training_set(spark, no_docs):
    docs = make_df(spark, [(1, "some words"), (1, "some words"), (None, "more")])
    scores_df = score_quality(docs, docs, learn_from=lit(False))
    assert [row["score"] for row in collect_rows(scores_df)] == [0.5] * 3
    assert collect_rows(score_quality(no_docs, no_docs)) == []


def test_feature_extraction_does_not_truncate_long_text(spark):
    text = random_text(1, 200_000)
    features = extract_text_features(
        make_df(spark, [(1, text + " " + "$" * len(text))])
    ).first()["features"]
    assert features[FEATURES.index("symbols")] ** 2 == pytest.approx(0.5, abs=0.01)


def test_query_is_accurate_on_held_out_labels(spark, medium_tables):
    predictions = collect_by_key(queries.quality_scores(spark, medium_tables), "doc_id")
    assert len(predictions) == len(read_table_rows(medium_tables, "documents"))
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions.values()
    )
    held_out_rows = [
        row
        for row in read_table_rows(medium_tables, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        is_correct = [
            predictions[row["doc_id"]]["predicted"] == label
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert np.mean(is_correct) > 0.85
