"""Column expressions for feature vectors, class labels and logits."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    exp,
    get,
    lit,
    ln,
)

# Unroll sums for up to this many classes so that they stay in whole-stage codegen.
_UNROLLED_CLASSES = 32


def is_label(label_col: str, num_classes: int) -> Column:
    """Check whether the value is a valid class index. Never returns null."""
    return coalesce(col(label_col).between(0, num_classes - 1), lit(False))


def is_finite_vector(vector_col: str, length: int) -> Column:
    """Check whether the array holds exactly ``length`` finite numbers. Never returns null."""
    # array_contains returns null, not false, for an array that contains a null but no NaN.
    is_complete = (array_size(vector_col) == length) & ~array_contains(
        vector_col, math.nan
    )
    is_bounded = (array_min(vector_col) > -math.inf) & (
        array_max(vector_col) < math.inf
    )
    return coalesce(is_complete & is_bounded, lit(False))


def predicted_class(logits_col: str, max_logit_col: str) -> Column:
    """Return the argmax: the zero-based index of the first logit equal to ``max_logit_col``."""
    return (array_position(logits_col, col(max_logit_col)) - 1).cast("int")


def cross_entropy(
    logits_col: str, max_logit_col: str, label_col: str, num_classes: int
) -> Column:
    """Compute ``ln(sum(exp(z))) - z[label]``, subtracting the max logit to avoid overflow."""
    shift = col(max_logit_col).cast("double")
    if 0 < num_classes <= _UNROLLED_CLASSES:
        first, *rest = (
            exp(get(logits_col, index) - shift) for index in range(num_classes)
        )
        sum_exp = sum(rest, first)
    else:
        sum_exp = aggregate(
            logits_col, lit(0.0), lambda acc, logit: acc + exp(logit - shift)
        )
    return ln(sum_exp) + (shift - get(logits_col, col(label_col)))
