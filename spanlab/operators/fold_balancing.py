"""Per-task logic for assigning a bucket of essays to folds so that every stratum is balanced.

An essay's ``cells`` hold its row count ``n`` for each ``stratum`` it appears in.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOTAL_STRATUM = 0
# A fold's row count, per stratum or overall, may deviate from its target by this fraction of the
# target, plus ESSAY_SLACK times the size of the stratum's second-largest essay.
STRATUM_SLACK = 0.2
TOTAL_SLACK = 0.1
ESSAY_SLACK = 3
# A stratum is too skewed to balance if one essay exceeds this fraction of the per-fold target. Its
# slack is then LOPSIDED_SLACK times its size.
LOPSIDED_ABOVE, LOPSIDED_SLACK = 0.75, 4
# Essays are moved until strata use at most AIM of their slack. Strata above URGENT are upweighted.
AIM, URGENT = 0.25, 0.75
MAX_SWEEPS = 20
# A balanced stratum's slack is never split across buckets into less than this many essays' rows.
FEW_ESSAYS = 8


def assign_bucket_folds(essays: pa.Table, n_folds: int) -> pa.Table:
    """Greedily assign essays, by descending weighted size, to the fold with least stratum overlap."""
    balancer = _BucketBalancer(essays.sort_by("draw"))
    totals = balancer.totals
    max_essay_rows = balancer.largest
    targets = totals / n_folds
    slack = (
        np.where(balancer.keys == TOTAL_STRATUM, TOTAL_SLACK, STRATUM_SLACK) * targets
        + ESSAY_SLACK
    )
    slack = np.where(
        max_essay_rows > LOPSIDED_ABOVE * targets, LOPSIDED_SLACK * totals, slack
    )
    loads = np.zeros((len(totals), n_folds))
    folds = np.zeros(len(essays), np.int32)
    weights = slack**-2
    weighted_sizes = np.add.reduceat(
        balancer.counts**2 * weights[balancer.strata], balancer.starts
    )
    for essay_idx in np.argsort(-weighted_sizes, kind="stable").tolist():
        strata, counts = balancer.cells_of(essay_idx)
        folds[essay_idx] = fold = ((weights[strata] * counts) @ loads[strata]).argmin()
        loads[strata, fold] += counts
    return balancer.improved(folds, loads, slack, AIM)


def rebalance_bucket(essays: pa.Table, n_folds: int) -> pa.Table:
    """Reassign essays to correct imbalanced strata while keeping the others balanced.

    For each cell, ``strata`` holds the stratum's ``per_fold`` row counts, ``slack`` and ``excess``.
    """
    balancer = _BucketBalancer(essays.sort_by("draw"))
    stratum_stats = (
        pc.list_flatten(balancer.essays["strata"])
        .combine_chunks()
        .take(balancer.first_cells)
    )
    loads = stratum_stats.field("per_fold").flatten().to_numpy().reshape(-1, n_folds)
    slack = stratum_stats.field("slack").to_numpy()
    folds = balancer.essays["kfold"].to_numpy().copy()
    is_imbalanced = stratum_stats.field("excess").to_numpy() > 0
    # Other buckets also move rows, so scale the deviations and slack to this bucket's share.
    share = balancer.totals / loads.sum(axis=1)
    share = np.where(
        is_imbalanced, share, np.clip(FEW_ESSAYS * balancer.largest / slack, share, 1)
    )
    slack = np.maximum(slack * share, ESSAY_SLACK)
    return balancer.improved(
        folds, loads * share[:, None], slack, np.where(is_imbalanced, AIM, 1)
    )


class _BucketBalancer:
    def __init__(self, essays: pa.Table):
        cells = pc.list_flatten(essays["cells"]).combine_chunks()
        self.essays = essays
        self.counts = cells.field("n").to_numpy().astype(float)
        self.keys, self.first_cells, self.strata = np.unique(
            cells.field("stratum").to_numpy(), return_index=True, return_inverse=True
        )
        self._offsets = [0, *np.cumsum(pc.list_value_length(essays["cells"])).tolist()]
        self.starts = self._offsets[:-1]
        self.totals, self.largest = np.bincount(self.strata, self.counts), np.zeros(
            len(self.keys)
        )
        np.maximum.at(self.largest, self.strata, self.counts)

    def cells_of(self, essay_idx: int) -> tuple[np.ndarray, np.ndarray]:
        cell_slice = slice(self._offsets[essay_idx], self._offsets[essay_idx + 1])
        return self.strata[cell_slice], self.counts[cell_slice]

    def improved(
        self,
        folds: np.ndarray,
        loads: np.ndarray,
        slack: np.ndarray,
        slack_ratios: np.ndarray | float,
    ) -> pa.Table:
        """Move essays in out-of-tolerance strata whenever that lowers the weighted squared deviation."""
        deviations = loads - loads.mean(axis=1, keepdims=True)
        weights = slack**-2
        tolerances = slack_ratios * slack
        for _ in range(MAX_SWEEPS):
            max_deviations = np.abs(deviations).max(axis=1)
            previous_folds = folds.copy()
            is_urgent = max_deviations > np.maximum(URGENT * slack, tolerances)
            # Upweight the strata being balanced faster, so that competing strata cannot deadlock.
            weights *= np.where(slack_ratios == AIM, 4, 2) ** is_urgent
            is_candidate = np.logical_or.reduceat(
                (max_deviations > tolerances)[self.strata], self.starts
            )
            for essay_idx in np.flatnonzero(is_candidate).tolist():
                (strata, counts), old_fold = self.cells_of(essay_idx), folds[essay_idx]
                weighted_counts = weights[strata] * counts
                costs = weighted_counts @ deviations[strata]
                if (
                    costs[old_fold] - costs[new_fold := costs.argmin()]
                    > weighted_counts @ counts
                ):
                    if (
                        np.abs(deviations[strata]).max(axis=1) > tolerances[strata]
                    ).any():
                        deviations[strata, old_fold] -= counts
                        deviations[strata, new_fold] += counts
                        folds[essay_idx] = new_fold
            if not is_urgent.any() and (folds == previous_folds).all():
                break
        output_table = self.essays.select(["essay_id", "n_rows", "cells"])
        return output_table.append_column("kfold", pa.array(folds))
