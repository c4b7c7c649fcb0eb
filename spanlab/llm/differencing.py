"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

import heapq
from collections.abc import Sequence
from operator import itemgetter


def partition(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return a bin index for each size, balancing the bin totals given their initial ``loads``.

    Each size starts as a partial partition with one non-empty bin, and the initial loads form one
    more. The two partial partitions with the largest spread are merged repeatedly, pairing the
    largest bin of one with the smallest bin of the other.
    """
    # A bin is (sum, content), where content is an item index, None or a pair of contents.
    # The initial load of bin b is encoded as item -1 - b.
    empty_bins = [(0, None)] * (len(loads) - 1)
    initial_bins = sorted((load, -1 - bin_idx) for bin_idx, load in enumerate(loads))
    partials = [[*empty_bins, (size, item)] for item, size in enumerate(sizes)] + [
        initial_bins
    ]
    heap = [
        (bins[0][0] - bins[-1][0], tiebreak, bins)
        for tiebreak, bins in enumerate(partials)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreak, popped_bins = heapq.heappop(heap)
        bin_pairs = zip(popped_bins, reversed(heap[0][2]))
        bins = [
            (
                size + other_size,
                content if other_content is None else (content, other_content),
            )
            for (size, content), (other_size, other_content) in bin_pairs
        ]
        bins.sort(key=itemgetter(0))
        heapq.heapreplace(heap, (bins[0][0] - bins[-1][0], tiebreak, bins))

    assignments = [0] * len(sizes)
    for _, content in heap[0][2]:
        encoded_bin, *items = sorted(_flatten_items(content))
        for item in items:
            assignments[item] = -1 - encoded_bin
    return assignments


def _flatten_items(content: tuple | int | None) -> list[int]:
    items, stack = [], [content]
    while stack:
        content = stack.pop()
        if isinstance(content, tuple):
            stack += content
        elif content is not None:
            items.append(content)
    return items
