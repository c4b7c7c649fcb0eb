"""Tests for size-balanced and stratified fold assignment."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlab.operators import stratified_folds
from spanlab.operators.folds import (
    group_kfold,
    plan_assignments,
    compute_training_steps,
)
from spanlab.operators.stratified_folds import stratified_group_kfold
from spanlab.queries import splits
from spanlab.schemas import CLASS_NAMES, SPAN_COLUMNS
from spanlab.sources.tables import read_table
from tests import plain
from tests.support import assert_same_rows, create_spans_df


def make_spans_from_essay_sizes(sizes: dict) -> list[tuple]:
    return [
        (f"{essay}/{n}", essay, "text", "Claim", "Adequate")
        for essay, size in sizes.items()
        for n in range(size)
    ]


def collect_essay_folds(fold_table) -> dict[str, int]:
    return {row.essay_id: row.kfold for row in fold_table.collect()}


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.integers(1, 12) | st.integers(1, 400), st.integers(1, 60)),
    st.lists(st.just(0) | st.integers(0, 900), min_size=2, max_size=7),
)
def test_histogram_assignment_matches_greedy_assignment(histogram, loads):
    sizes = {
        (size, -rank): size
        for size, count in histogram.items()
        for rank in range(count)
    }
    assignments = {
        (step.size, -rank): step.folds[(rank - step.start) % len(step.folds)]
        for step in plan_assignments(histogram, loads)
        for rank in range(step.start, step.stop)
    }
    assert assignments == plain.assign_folds_greedily(sizes, loads=loads)


def test_assignment_plan_stays_small_for_large_essay_counts():
    assert (
        len(list(plan_assignments({10**9: 1, 10**7: 2, 9: 10**10, 1: 10**10}, [0] * 5)))
        < 20
    )


def test_group_kfold_matches_hand_computed_folds(spark):
    spans = create_spans_df(
        spark,
        make_spans_from_essay_sizes(
            {"a": 5, "b": 4, "c": 3, "d": 2, "e": 1, None: 9, "": 9}
        ),
    )
    assert collect_essay_folds(group_kfold(spans, 2)) == {
        "a": 0,
        "b": 1,
        "c": 1,
        "d": 0,
        "e": 0,
    }


def test_training_steps_match_hand_computed_values(spark):
    spans = create_spans_df(
        spark, make_spans_from_essay_sizes({"a": 98, "b": 30, None: 2})
    )
    training_steps = compute_training_steps(spans, group_kfold(spans, 2), n_folds=2)
    assert_same_rows(training_steps, [(0, 32, 98, 20, 4.0), (1, 100, 30, 62, 12.5)])


@pytest.mark.parametrize("split", [group_kfold, stratified_group_kfold])
def test_rejects_too_few_essays_or_folds(spark, split):
    spans = create_spans_df(
        spark, make_spans_from_essay_sizes({"a": 9, "b": 9, "": 9, None: 9})
    )
    with pytest.raises(ValueError, match="fewer essays than folds"):
        split(spans, 3)
    with pytest.raises(ValueError, match="fewer essays than folds"):
        split(spans.limit(0), 3)
    with pytest.raises(ValueError, match="at least 2 folds"):
        split(spans, 1)


@pytest.mark.parametrize("name", ["awkward", "medium"])
def test_stratified_folds_are_balanced(spark, request, name):
    tables = request.getfixturevalue(name)
    result = splits.stratified_group_kfold(spark, tables.folder)
    sizes = Counter(
        span["essay_id"] for span in tables["train_spans"] if span["essay_id"]
    )
    assert_same_rows(result.select("essay_id", "n_rows"), sizes.items())
    plain.assert_stratified(tables["train_spans"], collect_essay_folds(result))


def test_stratified_folds_depend_on_seed_not_row_order(spark, medium):
    spans = read_table(spark, medium.folder, "train_spans")
    folds = collect_essay_folds(stratified_group_kfold(spans))
    assert folds == collect_essay_folds(
        stratified_group_kfold(spans.repartition(7, "discourse_text"))
    )
    assert folds != collect_essay_folds(stratified_group_kfold(spans, seed=1))


def test_folds_stay_balanced_with_oversized_essay_and_many_rare_strata(spark):
    rng = random.Random(3)
    discourse_types = ["Claim"] * 3000 + [
        f"rare {n}" for n in range(60) for _ in range(1 + n % 9)
    ]
    rows = [
        (
            str(n),
            str(n // 6) if n % 7 else "hot",
            "",
            rng.choice(discourse_types),
            rng.choice(CLASS_NAMES),
        )
        for n in range(60_000)
    ]
    folds = collect_essay_folds(stratified_group_kfold(create_spans_df(spark, rows)))
    plain.assert_stratified([dict(zip(SPAN_COLUMNS, row)) for row in rows], folds)


def make_random_spans(n_rows: int) -> list[tuple]:
    rng = random.Random(4)
    discourse_types = ["Claim", "Evidence", "Lead", "Closing"]
    return [
        (str(k), str(k // 5), "", rng.choice(discourse_types), rng.choice(CLASS_NAMES))
        for k in range(n_rows)
    ]


def test_skewed_stratum_does_not_unbalance_other_strata(spark):
    rows = (
        make_random_spans(20_000) + [("copy", "hot", "", "Claim", "Adequate")] * 10_000
    )
    folds = collect_essay_folds(stratified_group_kfold(create_spans_df(spark, rows)))
    plain.assert_stratified([dict(zip(SPAN_COLUMNS, row)) for row in rows], folds)


def test_oversized_essay_with_skewed_strata_is_offset_across_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(stratified_folds, "BUCKET_ESSAYS", 1000)
    rows = make_random_spans(100_000)
    rows += [
        (f"h{span_id}", "hot", *rest)
        for span_id, _, *rest in rows[:16_000]
        if rest[1] != "Lead"
    ]
    folds = collect_essay_folds(stratified_group_kfold(create_spans_df(spark, rows)))
    plain.assert_stratified([dict(zip(SPAN_COLUMNS, row)) for row in rows], folds)


def test_no_empty_folds_when_essay_count_equals_fold_count(spark, monkeypatch):
    monkeypatch.setattr(stratified_folds, "BUCKET_ESSAYS", 2)
    spans = create_spans_df(
        spark, make_spans_from_essay_sizes({essay: 2 for essay in "abcdefgh"})
    )
    for seed in range(4):
        assert sorted(
            collect_essay_folds(stratified_group_kfold(spans, 8, seed)).values()
        ) == list(range(8))


def test_folds_stay_balanced_with_one_stratum_per_row(spark):
    rows = [(str(n), str(n // 4), "", f"type {n}", "Adequate") for n in range(4000)]
    folds = collect_essay_folds(stratified_group_kfold(create_spans_df(spark, rows)))
    plain.assert_stratified([dict(zip(SPAN_COLUMNS, row)) for row in rows], folds)


@pytest.mark.parametrize(
    "essay_rows, bucket_essays", [(1, 2**14), (1, 500), (9, 2**14), (9, 200)]
)
def test_folds_stay_balanced_with_many_strata(
    spark, monkeypatch, essay_rows, bucket_essays
):
    monkeypatch.setattr(stratified_folds, "BUCKET_ESSAYS", bucket_essays)
    strata = random.Random(5).sample(range(400), 24_000, counts=[60] * 400)
    rows = [
        (str(n), str(n // essay_rows), "", str(k), "Adequate")
        for n, k in enumerate(strata)
    ]
    folds = collect_essay_folds(stratified_group_kfold(create_spans_df(spark, rows)))
    plain.assert_stratified([dict(zip(SPAN_COLUMNS, row)) for row in rows], folds)
