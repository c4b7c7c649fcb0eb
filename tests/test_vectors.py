"""Tests for feature extraction, pooling, logits and loss functions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spanlab.execution import create_local_df
from spanlab.functions.probabilities import cross_entropy, log_loss, softmax
from spanlab.functions.tokens import PIECE_BPE
from spanlab.operators.pooling import attention_pool, mean_pool
from spanlab.queries import evaluation, vectors
from spanlab.schemas import TABLE_SCHEMAS
from spanlab.sources.tables import read_table
from spanlab.sources.weights import Heads, load_embeddings, load_heads
from tests import plain
from tests.support import assert_same_rows


def test_encode_features(spark, tables):
    expected = [
        (s.id, plain.compute_mean_embedding(tables, s), len(s.framed()), s.label)
        for s in set(plain.samples(tables))
    ]
    assert_same_rows(vectors.encode_features(spark, tables.folder), expected)


def test_token_count_features(spark, tables):
    expected = []
    for sample in set(plain.samples(tables)):
        indices = [*sample.prompt, *(32000 + token for token in sample.essay)][:1022]
        expected.append(
            (sample.id, *zip(*sorted(Counter(indices).items())), sample.label)
        )
    assert_same_rows(vectors.token_count_features(spark, tables.folder), expected)


def test_attention_pool(spark, tables):
    def compute_pooled_vector(head, states):
        if len(states) == 0:
            return np.zeros(16)
        weight = np.array(head["attention_weight"])
        bias = head["attention_bias"]
        hidden = [np.tanh(weight @ state + bias) for state in states]
        return (
            plain.softmax(np.dot(hidden, head["score_weight"]) + head["score_bias"])
            @ states
        )

    expected = [
        (key, head["fold"], compute_pooled_vector(head, states))
        for head in tables["head_weights"]
        for key, (states, _) in plain.get_valid_hidden_states(tables).items()
    ]
    assert_same_rows(vectors.attention_pool(spark, tables.folder), expected)


def test_linear_logits(spark, tables):
    expected = [
        (
            key,
            head["fold"],
            logits := plain.compute_logits(head, vector),
            *plain.softmax(logits),
        )
        for head in tables["head_weights"]
        for key, vector in plain.mean_pool_states(tables).items()
    ]
    assert_same_rows(vectors.linear_logits(spark, tables.folder), expected)


def test_evaluate_stored_heads(spark, tables):
    folds = plain.assign_essay_folds(tables)
    losses = defaultdict(list)
    for sample, fold, scores in plain.compute_head_scores(tables, "train"):
        losses[fold, folds[sample.essay_id]].append(
            -math.log(max(scores[sample.label], 1e-15))
        )
    expected = [(*key, len(values), np.mean(values)) for key, values in losses.items()]
    assert_same_rows(evaluation.evaluate_stored_heads(spark, tables.folder), expected)


def test_pooling_matches_hand_computed_values(spark):
    rows = [
        ("plain", [[1, 2], [3, 4]], [1, 1]),
        ("padded", [[9, 9], [1, 2], [3, 4], [9, 9]], [0, 1, 1, 0]),
        ("masked", [[1, 2], [3, 4]], [0, 0]),
        ("empty", [], []),
    ]
    states_df = create_local_df(spark, rows, TABLE_SCHEMAS["token_states"])
    assert_same_rows(
        mean_pool(states_df, 2),
        [
            ("plain", [2, 3], 2),
            ("padded", [2, 3], 2),
            ("masked", [0, 0], 0),
            ("empty", [0, 0], 0),
        ],
    )
    head_params = [
        np.zeros((1, 3, 2)),
        np.zeros((1, 3)),
        [[[1.0, 0.0]]],
        [[0.0]],
        [[1.0]],
        [0.0],
    ]
    pooled_df = attention_pool(states_df, Heads([4], *map(np.array, head_params)))
    weighted_mean = [2.116203, 3.116203]
    assert_same_rows(
        pooled_df.filter("discourse_id != 'padded'"),
        [
            ("plain", 4, weighted_mean),
            ("masked", 4, weighted_mean),
            ("empty", 4, [0, 0]),
        ],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("shift", [0.0, 1000.0, -1000.0])
def test_softmax_and_cross_entropy_are_shift_invariant(spark, shift):
    logits = [lit(value + shift) for value in (1, 2, 3)]
    result_df = spark.range(1).select(*softmax(logits), cross_entropy(logits, lit(2)))
    assert_same_rows(
        result_df, [(0.090031, 0.244728, 0.665241, 0.407606)], tolerance=1e-6
    )


def test_log_loss_is_finite_when_true_class_probability_is_zero(spark):
    loss = log_loss([lit(1.0), lit(0.0), lit(0.0)], lit(2))
    assert spark.range(1).select(loss).first()[0] == pytest.approx(34.538776)


def test_rejects_invalid_weight_tables(spark):
    with pytest.raises(ValueError, match="no stored heads"):
        load_heads(create_local_df(spark, [], TABLE_SCHEMAS["head_weights"]))
    duplicate_ids_df = create_local_df(
        spark, [(5, [1.0]), (5, [2.0])], TABLE_SCHEMAS["token_embeddings"]
    )
    with pytest.raises(ValueError, match="each once"):
        load_embeddings(duplicate_ids_df, PIECE_BPE)
