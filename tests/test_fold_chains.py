"""Stratified folds meet the balance tolerance whenever it is feasible, and raise otherwise."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from spanlab.execution import create_local_df
from spanlab.operators import stratified_folds
from spanlab.operators.fold_chains import MoveChainSearch, StratumLoad
from spanlab.operators.stratified_folds import (
    BalanceTolerance,
    UnbalancedFoldsError,
    stratified_group_kfold,
)
from tests.support import assert_same_rows, create_spans_df

ZERO_TOLERANCE = BalanceTolerance(stratum=0, total=0, essays=0, lopsided=100)


def compute_fold_loads(
    counts: np.ndarray, folds: np.ndarray, n_folds: int
) -> np.ndarray:
    """Aggregate (essay, stratum) row counts to (fold, stratum) for one or more fold assignments."""
    return np.swapaxes(np.eye(n_folds, dtype=int)[folds], -1, -2) @ counts


def is_within_bounds(
    loads: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return ((low <= loads) & (loads <= high)).all(axis=(-1, -2))


def is_feasible(
    counts: np.ndarray, n_folds: int, low: np.ndarray, high: np.ndarray
) -> bool:
    assignments = np.array(list(product(range(n_folds), repeat=len(counts))))
    return is_within_bounds(
        compute_fold_loads(counts, assignments, n_folds), low, high
    ).any()


def make_chain_search(
    counts: np.ndarray, folds: np.ndarray, n_folds: int, low, high
) -> MoveChainSearch:
    loads = compute_fold_loads(counts, folds, n_folds).T.tolist()
    cells = [
        tuple((stratum, n) for stratum, n in enumerate(row) if n)
        for row in counts.tolist()
    ]
    return MoveChainSearch(
        cells, folds.tolist(), dict(enumerate(map(StratumLoad, loads, low, high)))
    )


def make_spans_from_counts(counts: np.ndarray) -> list[tuple]:
    cells = np.ndenumerate(counts)
    return [
        ("", str(essay), "", str(stratum), "Adequate")
        for (essay, stratum), n in cells
        for _ in range(n)
    ]


def make_cycle_counts(n_essays: int) -> np.ndarray:
    """Build a cycle where adjacent essays share a two-row stratum, so two folds must alternate."""
    return np.eye(n_essays, dtype=int) + np.roll(np.eye(n_essays, dtype=int), 1, axis=1)


def test_chain_search_matches_brute_force_feasibility():
    rng = np.random.default_rng(1)
    outcomes = Counter()
    for _ in range(600):
        n_folds = rng.integers(2, 4)
        counts = rng.choice(
            [0, 0, 1, 1, 2, 5], (rng.integers(3, 9), rng.integers(1, 5))
        )
        targets = counts.sum(axis=0) / n_folds
        slack = rng.choice([0.5, 1, 2])
        bounds = np.ceil(targets - slack).astype(int), np.floor(targets + slack).astype(
            int
        )
        search = make_chain_search(
            counts, rng.integers(0, n_folds, len(counts)), n_folds, *bounds
        )
        outcomes[repaired := search.repair()] += 1
        assert repaired == is_feasible(counts, n_folds, *bounds)
        assert repaired == is_within_bounds(
            compute_fold_loads(counts, np.array(search.folds), n_folds), *bounds
        )
    assert min(outcomes[True], outcomes[False]) > 100


def test_finds_100_move_chain_when_no_single_move_improves_balance():
    folds = np.array([0, 1] * 50 + [1, 0] * 50)
    search = make_chain_search(make_cycle_counts(200), folds, 2, [1] * 200, [1] * 200)
    assert search.repair() and search.folds in ([0, 1] * 100, [1, 0] * 100)


@pytest.mark.parametrize("seed", range(6))
def test_stratified_group_kfold_matches_brute_force_feasibility(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(stratified_folds, "PATIENCE", 0)
    rng = np.random.default_rng(seed)
    expect_feasible = seed % 3 > 0
    while True:
        counts = rng.integers(1, 6, (9, 4))
        with_total = np.column_stack([counts, counts.sum(axis=1)])
        targets = with_total.sum(axis=0) / 2
        if (
            is_feasible(
                with_total, 2, *(bounds := (targets * 15 / 16, targets * 17 / 16))
            )
            == expect_feasible
        ):
            break
    spans = create_spans_df(spark, make_spans_from_counts(counts))
    tolerance = BalanceTolerance(1 / 16, 1 / 16, 0, 100)
    if not expect_feasible:
        with pytest.raises(UnbalancedFoldsError, match="rows per fold instead of"):
            stratified_group_kfold(spans, 2, tolerance=tolerance)
        return
    assignments = sorted(
        stratified_group_kfold(spans, 2, tolerance=tolerance).collect()
    )
    assert is_within_bounds(
        compute_fold_loads(with_total, np.array([row.kfold for row in assignments]), 2),
        *bounds,
    )


def test_chain_search_fallback_balances_folds_regardless_of_row_order(spark, caplog):
    rows = make_spans_from_counts(make_cycle_counts(120))
    with caplog.at_level("INFO"):
        assignments = stratified_group_kfold(
            create_spans_df(spark, rows), 2, tolerance=ZERO_TOLERANCE
        ).collect()
    assert "searching chains" in caplog.text
    assert len({(int(row.essay_id) + row.kfold) % 2 for row in assignments}) == 1
    random.Random(1).shuffle(rows)
    assert_same_rows(
        stratified_group_kfold(
            create_spans_df(spark, rows), 2, tolerance=ZERO_TOLERANCE
        ),
        assignments,
    )


def test_large_table_is_searched_only_near_unbalanced_strata(spark, monkeypatch):
    monkeypatch.setattr(stratified_folds, "SEARCHED_ESSAYS", 400)
    n_essays, flipped = 5000, range(100, 106)
    essays = [
        (
            str(n),
            2,
            [(0, 2), (n + 1, 1), ((n + 1) % n_essays + 1, 1)],
            (n + (n in flipped)) % 2,
        )
        for n in range(n_essays)
    ]
    essays_df = create_local_df(spark, essays, stratified_folds._ESSAY_SCHEMA)
    rebalanced = stratified_folds._rebalance_with_move_chains(
        essays_df, 2, ZERO_TOLERANCE
    ).select("essay_id", "kfold")
    assert_same_rows(rebalanced, [(str(n), n % 2) for n in range(n_essays)])


def test_conflicting_stratum_constraints_raise(spark):
    pairs = enumerate(combinations("abc", 2))
    rows = [
        ("", essay, "", str(stratum), "Adequate")
        for stratum, pair in pairs
        for essay in pair
    ]
    with pytest.raises(UnbalancedFoldsError):
        stratified_group_kfold(
            create_spans_df(spark, rows), 2, tolerance=BalanceTolerance(0, 1, 0, 100)
        )
