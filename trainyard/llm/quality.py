"""Text quality classifier trained with positive-unlabelled (PU) learning.

No negative labels are needed: the negative risk is estimated as the risk on all documents minus
the contribution of the positives. Clamping that estimate at zero prevents overfitting (Kiryo et
al., 2017). The class prior is estimated from the purest upper tail of an initial ranking
(Garg et al., 2021).

Text is read once. Later passes only aggregate over each document's small feature vector.
"""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, exp, floor, lit

from trainyard.llm.texts import (
    column,
    map_values,
    to_utf8_bytes,
    split_at_word_boundaries,
)
from trainyard.operators.joins import join_lookup
from trainyard.operators.sums import sum_partitions
from trainyard.scratch import materialize

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "other_punctuation": b"!?:;'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)

# All features are in the range [0, 1].
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "commonest_word",
    "stutter",
    "repeated_lines",
    "compressibility",
    "brevity",
)

_RANKING_PRIOR = 0.5
_PRIOR_MARGIN = 0.01
_SCORE_BINS = 1000
_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model over ``FEATURES``, with the class prior used to train it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return the positive-class probability, or 0 for a text with no words."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return coalesce(1 / (1 + exp(-sum(terms, lit(self.bias)))), lit(0.0))


def score_quality(
    docs: DataFrame,
    positives: DataFrame,
    learn_from: Column | None = None,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train with the ids in ``positives`` as labels and give every row a ``score`` in [0, 1].

    All rows of ``docs``, or those matching ``learn_from``, are used as unlabelled data without
    sampling. Scores are computed from the full text alone, with no truncation. Null texts and texts
    with no words score 0 and are excluded from training. Duplicate rows each count, a null id is
    never a positive, and other columns are ignored. If there are no positives, every text with at
    least one word scores 0.5. Empty input returns an empty result.
    """
    train_filter = lit(True) if learn_from is None else learn_from
    input_df = docs.select(
        column(id_col).alias("id"),
        train_filter.alias("learns"),
        to_utf8_bytes(text_col).alias("text"),
    )
    positive_ids = positives.select(
        column(id_col).alias("id"), lit(True).alias("trusted")
    )
    features_df = extract_text_features(input_df, keep=["id", "learns"])
    examples = materialize(
        join_lookup(features_df, positive_ids.dropna().distinct(), ["id"])
    )
    model = fit_quality_model(examples.filter("learns"), prior)
    return examples.select(
        col("id").alias(id_col), model.score(col("features")).alias("score")
    )


def extract_text_features(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each full text's ``features`` (null if it has no words)."""
    return map_values(
        docs, to_utf8_bytes(text_col), _featurize_text, "features array<float>", keep
    )


def fit_quality_model(
    examples: DataFrame, prior: float | None = None, l2_penalty: float = 1e-4
) -> QualityModel:
    """Fit a model on ``features`` by minimising the non-negative PU risk.

    Rows flagged ``trusted`` are assumed to be a random sample of the positive class. ``prior``, the
    fraction of positive rows, is estimated if omitted. ``l2_penalty`` is the regularisation weight.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    train_df = examples.filter(col("features").isNotNull())
    train_df = train_df.select(
        col("trusted").eqNullSafe(True).alias("trusted"), "features"
    )
    model = QualityModel((0.0,) * len(FEATURES), 0.0, prior or _RANKING_PRIOR)
    if train_df.filter("trusted").isEmpty():
        return model
    if prior is None:
        model = _minimise_risk(train_df, model, _RANKING_PRIOR, l2_penalty)
        prior = estimate_prior(
            train_df.select("trusted", model.score(train_df["features"]).alias("score"))
        )
    return _minimise_risk(train_df, model, prior, l2_penalty)


def estimate_prior(scored_df: DataFrame) -> float:
    """Estimate the class prior from a ``score`` in [0, 1], assuming the top rows are all positive.

    Above a threshold that only positives pass, the fraction of all rows equals the prior times the
    fraction of ``trusted`` rows. Lower thresholds overestimate the prior and higher ones are noisy,
    so the one with the smallest upper confidence bound is used. The estimate is deliberately biased
    low, because an inflated prior lets low-quality text through.
    """
    bins = floor(col("score") * _SCORE_BINS).alias("bin")
    counts = scored_df.groupBy(bins).agg(count_if("trusted"), count("*")).collect()
    cum_positive, cum_total = np.cumsum(sorted(counts, reverse=True), axis=0)[:, 1:].T
    recall = cum_positive / cum_positive[-1]
    coverage = (cum_total / cum_total[-1])[recall > 0]
    recall = recall[recall > 0]
    # Sum of the 90% confidence bounds on the error of both fractions, valid at any threshold.
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * total[-1])) for total in (cum_positive, cum_total)
    )
    best_index = np.argmin((coverage + error_bound) / recall)
    return float(
        coverage[best_index] / (recall[best_index] + error_bound / 4 + _PRIOR_MARGIN)
    )


def _minimise_risk(
    train_df: DataFrame, initial_model: QualityModel, prior: float, l2_penalty: float
) -> QualityModel:
    """Minimise the risk with damped Newton steps, making one pass over the data per step.

    With the logistic loss, the non-negative risk is the maximum of two convex functions: the
    unbiased risk and the positive-class risk. It therefore has a single minimum.
    """
    params = np.array([*initial_model.weights, initial_model.bias])
    risks = _compute_risks(train_df, params, prior, l2_penalty)
    step, expected_decrease = _newton_step(risks)
    for _ in range(_MAX_ITERATIONS):
        if expected_decrease < 1e-5:
            break
        trial_risks = _compute_risks(train_df, params + step, prior, l2_penalty)
        if trial_risks[:, 0, 0].max() < risks[:, 0, 0].max():
            params, risks = params + step, trial_risks
            step, expected_decrease = _newton_step(risks)
        else:
            step = step / 2
            expected_decrease = expected_decrease / 2
    return QualityModel(tuple(params[:-1].tolist()), float(params[-1]), prior)


def _compute_risks(
    train_df: DataFrame, params: np.ndarray, prior: float, l2_penalty: float
) -> np.ndarray:
    """Return the positive-class and unbiased risks, each in the ``_pack_taylor_terms`` layout."""

    def compute_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            features = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(FEATURES))
            )
            inputs = np.column_stack([features, np.ones(len(batch))])
            positives = inputs[batch["trusted"].to_numpy(zero_copy_only=False)]
            losses = [
                _logistic_loss(x, params).ravel()
                for x in (positives, -positives, -inputs)
            ]
            yield np.column_stack(
                [[len(positives), len(positives), len(inputs)], losses]
            )

    size = len(params) + 1
    sums = sum_partitions(train_df, compute_batch_losses, (3, 1 + size * size))
    pos_loss, pos_as_neg_loss, all_as_neg_loss = (sums[:, 1:] / sums[:, :1]).reshape(
        3, size, size
    )
    ridge = l2_penalty * _pack_taylor_terms(
        params @ params / 2, params, np.eye(len(params))
    )
    positive_risk = prior * pos_loss + ridge
    return np.array(
        [positive_risk, positive_risk + all_as_neg_loss - prior * pos_as_neg_loss]
    )


def _logistic_loss(inputs: np.ndarray, params: np.ndarray) -> np.ndarray:
    losses = np.logaddexp(0, -(inputs @ params))
    residuals = -np.expm1(-losses)
    hessian = (inputs.T * (residuals * (1 - residuals))) @ inputs
    return _pack_taylor_terms(losses.sum(), -(residuals @ inputs), hessian)


def _pack_taylor_terms(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack the terms into the block matrix ``[[value, gradient], [gradient.T, hessian]]``."""
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _newton_step(risks: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step minimising the maximum of both quadratic models, and the expected decrease."""
    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        weighted_risk = (1 - alpha) * risks[0] + alpha * risks[1]
        step = -np.linalg.solve(weighted_risk[1:, 1:], weighted_risk[0, 1:])
        expected = (
            risks[:, 0, 0] + (risks[:, 0, 1:] + risks[:, 1:, 1:] @ step / 2) @ step
        )
        low, high = (alpha, high) if expected[1] > expected[0] else (low, alpha)
    return step, risks[:, 0, 0].max() - expected.max()


def _featurize_text(text: bytes) -> tuple[np.ndarray | None]:
    """Compute the feature vector, using a size-weighted mean over chunks for very long texts."""
    total, size = 0.0, 0
    for chunk in split_at_word_boundaries(text):
        if words := chunk.split():
            total = total + len(chunk) * _feature_ratios(chunk, words)
            size = size + len(chunk)
    return (np.sqrt(total / size).astype(np.float32) if size else None,)


def _feature_ratios(text: bytes, words: list[bytes]) -> np.ndarray:
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = text.splitlines()
    word_counts = [
        np.count_nonzero((lengths >= 2) & (lengths <= 3)),
        np.count_nonzero(lengths > 20),
        max(Counter(words).values()) - 1,
        sum(map(operator.eq, words, words[1:])),
    ]
    text_ratios = [
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        max(0.0, 1 - len(zlib.compress(text, 1)) / len(text)) ** 2,
        1 / len(words),
    ]
    return np.concatenate(
        [class_counts / len(text), np.divide(word_counts, len(words)), text_ratios]
    )
