"""First-fit decreasing bin packing, using a tournament tree of each bin's remaining capacity."""

from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of ``item`` that spans ``length`` units from offset ``start``."""

    item: int
    start: int
    length: int


class TournamentTree:
    """Leaves store each bin's remaining capacity; internal nodes, the max of their children."""

    def __init__(self, capacities: Sequence[int]):
        self._first_leaf = 1 << max(len(capacities) - 1, 0).bit_length()
        self._room = [0] * (2 * self._first_leaf)
        self._room[self._first_leaf : self._first_leaf + len(capacities)] = capacities
        for node in reversed(range(1, self._first_leaf)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    @property
    def most_room(self) -> int:
        return self._room[1]

    def place(self, length: int) -> int:
        """Allocate ``length`` units in the first bin with enough capacity and return its index."""
        if length > self.most_room:
            raise ValueError(f"no bin has room for {length}")
        free, leaf = self._room, 1
        while leaf < self._first_leaf:
            leaf = 2 * leaf + (free[2 * leaf] < length)
        free[leaf] -= length
        node = leaf >> 1
        while node and free[node] != (
            max_free := max(free[2 * node], free[2 * node + 1])
        ):
            free[node] = max_free
            node >>= 1
        return leaf - self._first_leaf


def pack(
    sizes: Sequence[int], capacity: int, max_waste: float = 1.0
) -> list[list[Piece]]:
    """Pack items and return each bin's pieces. By default, only items larger than a bin are split.

    If the unused fraction of total capacity exceeds ``max_waste``, the least-filled bins are
    removed and their pieces split across the others, until the limit is met or less than one
    bin's capacity is unused.
    """
    pieces = [
        Piece(item, start, min(capacity, size - start))
        for item, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    bins = [[] for _ in pieces]
    _fill_bins(bins, pieces, capacity)
    bins, total_size = [bin_ for bin_ in bins if bin_], sum(sizes)
    if total_size >= (1 - max_waste) * capacity * len(bins):
        return bins
    n_bins = max(
        int(total_size / (1 - max_waste)) // capacity, -(-total_size // capacity)
    )
    bins.sort(key=_total_length, reverse=True)
    _fill_bins(
        bins[:n_bins], [piece for bin_ in bins[n_bins:] for piece in bin_], capacity
    )
    return bins[:n_bins]


def _fill_bins(bins: list[list[Piece]], pieces: list[Piece], capacity: int) -> None:
    """Assign pieces to ``bins`` by first-fit decreasing, splitting a piece only if no bin fits."""
    tree = TournamentTree([capacity - _total_length(bin_) for bin_ in bins])
    for item, start, length in sorted(pieces, key=attrgetter("length"), reverse=True):
        while length:
            allocated = min(length, tree.most_room)
            bins[tree.place(allocated)].append(Piece(item, start, allocated))
            start = start + allocated
            length = length - allocated


def _total_length(held: list[Piece]) -> int:
    return sum(piece.length for piece in held)
