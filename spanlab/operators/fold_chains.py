"""Rebalance folds with chains of moves when no single essay move helps.

Moving an essay to fix one stratum can violate the bounds of another of its strata. Fixing that
takes a second move, which may violate a third stratum, and so on. This forms an augmenting path
through the strata that ends when a move causes no violation. A swap is the shortest such path.

A best-first search tries every move that could fix a violated bound. Within its budget, it
therefore fails only if no assignment of the given essays satisfies all bounds.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# Maximum number of chains evaluated per search, and of failed searches per task.
SEARCH_BUDGET = 300_000
MAX_FAILURES = 4

StratumCounts = tuple[tuple[int, int], ...]
# Place is a (stratum, fold) key. Move is an (essay index, destination fold) pair.
Place = Move = tuple[int, int]


class StratumLoad(NamedTuple):
    """A stratum's table-wide row count in each fold, with the allowed lower and upper bounds."""

    per_fold: Sequence[int]
    low: int
    high: int


class MoveChainSearch:
    """Reassigns a subset of essays, each described by its (stratum, row count) pairs in ``cells``."""

    def __init__(
        self,
        cells: Sequence[StratumCounts],
        folds: Sequence[int],
        strata: Mapping[int, StratumLoad],
    ):
        self.folds = list(folds)
        self._cells = cells
        self._strata = strata
        self._loads = {
            (stratum, fold): load
            for stratum in strata
            for fold, load in enumerate(strata[stratum].per_fold)
        }
        self._members: dict[Place, dict[int, None]] = defaultdict(dict)
        for essay_idx, fold in enumerate(folds):
            for stratum, _ in cells[essay_idx]:
                self._members[stratum, fold][essay_idx] = None

    def repair(self) -> bool:
        """Apply move chains until no more are found, and return whether all bounds are satisfied.

        Each chain moves one count closer to its bounds without creating or worsening a violation.
        """
        n_failures = 0
        for key in self._loads:
            while self._misses(key) and n_failures < MAX_FAILURES:
                if (chain := self._find_chain(key)) is None:
                    n_failures += 1
                    break
                self._apply(chain)
        return not any(map(self._misses, self._loads))

    def _misses(self, key: Place) -> bool:
        stratum = self._strata[key[0]]
        return not stratum.low <= self._loads[key] <= stratum.high

    def _find_chain(self, target: Place) -> frozenset[Move] | None:
        queue = [(0, 0, 0, frozenset())]
        seen_chains = set()
        visit_counts = Counter()
        while queue and len(seen_chains) < SEARCH_BUDGET:
            *_, chain = heapq.heappop(queue)
            deltas = self._shifts(chain)
            violations = self._broken({target: 0} | deltas, target)
            branch_key = min(
                violations, key=lambda key: (self._n_choices(key, violations[key]), key)
            )
            for move in self._mending_moves(
                branch_key, violations[branch_key], dict(chain)
            ):
                if (extended_chain := chain | {move}) in seen_chains:
                    continue
                seen_chains.add(extended_chain)
                updated_deltas = {
                    key: deltas.get(key, 0) + delta
                    for key, delta in self._shifts([move]).items()
                }
                unresolved = {
                    key: excess
                    for key, excess in violations.items()
                    if key not in updated_deltas
                }
                unresolved |= self._broken(updated_deltas, target)
                if not unresolved:
                    return extended_chain
                # Deprioritize chains that reach an already visited state, so that long paths are
                # explored as in a breadth-first search without pruning any chain.
                visit_counts[state_hash := hash(frozenset(unresolved.items()))] += 1
                cost = sum(map(abs, unresolved.values())) + visit_counts[state_hash]
                heapq.heappush(
                    queue, (cost, len(extended_chain), len(seen_chains), extended_chain)
                )
        return None

    def _broken(self, deltas: Mapping[Place, int], target: Place) -> dict[Place, int]:
        """Return the excess rows (negative for a deficit) of each key in violation after ``deltas``."""
        violations = {}
        for key, delta in deltas.items():
            load, (_, low, high) = self._loads[key], self._strata[key[0]]
            min_improvement = key == target
            low = min(low, load + min_improvement)
            high = max(high, load - min_improvement)
            if excess := max(load + delta - high, 0) or min(load + delta - low, 0):
                violations[key] = excess
        return violations

    def _shifts(self, chain: Sequence[Move] | frozenset[Move]) -> dict[Place, int]:
        deltas = defaultdict(int)
        for essay_idx, fold in chain:
            for stratum, n_rows in self._cells[essay_idx]:
                deltas[stratum, self.folds[essay_idx]] -= n_rows
                deltas[stratum, fold] += n_rows
        return deltas

    def _ways(self, key: Place, excess: int) -> list[tuple[int, int]]:
        """Return the (source fold, destination fold) pairs that would reduce a violation."""
        stratum, fold = key
        other_folds = [
            other
            for other in range(len(self._strata[stratum].per_fold))
            if other != fold
        ]
        other_folds.sort(
            key=lambda other: self._loads[stratum, other], reverse=excess < 0
        )
        return [(fold, other) if excess > 0 else (other, fold) for other in other_folds]

    def _n_choices(self, key: Place, excess: int) -> int:
        return sum(
            len(self._members[key[0], old_fold])
            for old_fold, _ in self._ways(key, excess)
        )

    def _mending_moves(
        self, key: Place, excess: int, moved_essays: Mapping[int, int]
    ) -> Iterator[Move]:
        """Yield candidate moves that reduce the violation at ``key``.

        Essays in the same fold with identical cells are interchangeable, so only one is tried.
        """
        for old_fold, new_fold in self._ways(key, excess):
            seen_cells = set()
            for essay_idx in self._members[key[0], old_fold]:
                if (
                    essay_idx not in moved_essays
                    and self._cells[essay_idx] not in seen_cells
                ):
                    seen_cells.add(self._cells[essay_idx])
                    yield essay_idx, new_fold

    def _apply(self, chain: frozenset[Move]) -> None:
        for key, delta in self._shifts(chain).items():
            self._loads[key] += delta
        for essay_idx, fold in chain:
            for stratum, _ in self._cells[essay_idx]:
                del self._members[stratum, self.folds[essay_idx]][essay_idx]
                self._members[stratum, fold][essay_idx] = None
            self.folds[essay_idx] = fold
