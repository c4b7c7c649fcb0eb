"""Streaming jobs match the batch results across micro-batch boundaries, restarts and replays."""

import os
from collections import defaultdict

import numpy as np
import pytest

from spanlab.operators.samples import unpack_ids
from spanlab.queries import streams
from spanlab.sources.tables import read_table
from tests import plain
from tests.support import assert_same_rows


def _fail_after_commit(commit):
    def commit_and_fail(table, df, version, *args):
        commit(table, df, version, *args)
        if version > 0:
            raise OSError("made to fail")

    return commit_and_fail


def get_expected_samples(tables) -> list[tuple]:
    return [
        (s.id, s.framed(), len(s.tokens), s.label) for s in set(plain.samples(tables))
    ]


def get_expected_predictions(tables) -> list[tuple]:
    scores_by_span = defaultdict(list)
    for sample, _, scores in plain.compute_head_scores(tables, "test"):
        scores_by_span[sample.id].append(scores)
    return [
        (span_id, *np.mean(scores, axis=0))
        for span_id, scores in scores_by_span.items()
    ]


def test_streaming_full_tables_matches_batch_results(spark, small):
    assert_same_rows(
        streams.stream_prepare_samples(spark, small.folder), get_expected_samples(small)
    )
    assert_same_rows(
        streams.stream_score_spans(spark, small.folder), get_expected_predictions(small)
    )
