"""Softmax and loss expressions.

Class vectors are passed as one column per class. Unlike higher-order array functions, these
expressions support whole-stage code generation.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, get, greatest, least, lit, log

from spanlab.schemas import N_CLASSES, SCORE_COLUMNS

# Clip probabilities to [EPSILON, 1 - EPSILON] so confident mispredictions have a finite loss.
EPSILON = 1e-15


def is_finite(value: Column | str) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, values)


def class_values(vector: Column | str) -> list[Column]:
    """Split an array ordered by class index into one column per class."""
    return [get(vector, label) for label in range(N_CLASSES)]


def probability_columns(values: Sequence[Column]) -> list[Column]:
    """Alias the per-class columns with the names in ``SCORE_COLUMNS``."""
    return [
        value.alias(name) for value, name in zip(values, SCORE_COLUMNS, strict=True)
    ]


def normalize_scores(scores: Sequence[Column]) -> list[Column]:
    """Divide scores by their sum."""
    score_sum = total(scores)
    return [score / score_sum for score in scores]


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert logits to probabilities, subtracting the maximum logit for numerical stability."""
    max_logit = greatest(*logits)
    return normalize_scores([exp(logit - max_logit) for logit in logits])


def cross_entropy(logits: Sequence[Column], label: Column | str) -> Column:
    """Compute unclipped cross-entropy loss, using log-sum-exp to stay finite for large logits."""
    max_logit = greatest(*logits)
    log_sum_exp = log(total(exp(logit - max_logit) for logit in logits))
    return log_sum_exp + (max_logit - get(array(*logits), label))


def log_loss(scores: Sequence[Column | str], label: Column | str) -> Column:
    """Compute the label's negative log probability from scores clipped to (0, 1) and normalized."""
    low, high = lit(EPSILON), lit(1 - EPSILON)
    clipped = [least(greatest(score, low), high) for score in scores]
    return -log(get(array(*clipped), label) / total(clipped))
