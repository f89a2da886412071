"""Balanced bin packing using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
from bisect import insort
from collections.abc import Sequence
from operator import itemgetter

Window = tuple[int, list[int]]
_load = itemgetter(0)


def pack_windows(
    sizes: Sequence[int], capacity: int, min_windows: int = 1
) -> list[list[int]]:
    """Pack items into balanced windows of at most ``capacity`` and return each window's indices into ``sizes``.

    The window count starts at its lower bound or ``min_windows``, whichever is larger. Exponential search finds
    a count at which no window exceeds the capacity, and binary search then reduces it.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("An item is larger than a window")
    low = max((sum(sizes) - 1) // capacity, min_windows - 1)
    step = 1
    while not _fits_capacity(
        best_windows := partition_by_differencing(sizes, low + step), capacity
    ):
        low, step = low + step, 2 * step
    while step := step // 2:
        if _fits_capacity(
            windows := partition_by_differencing(sizes, low + step), capacity
        ):
            best_windows = windows
        else:
            low += step
    return [items for _, items in best_windows]


def partition_by_differencing(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most ``n_windows`` windows, returned as ``(load, items)`` in ascending load order.

    Each item starts as its own partial partition. The two partitions with the largest difference between their
    maximum and minimum load are merged repeatedly until one remains. Empty windows are not stored.
    """
    partitions = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, first = heapq.heappop(partitions)
        merged = _merge_partitions(first, partitions[0][2], n_windows)
        min_load = _load(merged[0]) if len(merged) == n_windows else 0
        heapq.heapreplace(
            partitions, (min_load - _load(merged[-1]), tiebreaker, merged)
        )
    return partitions[0][2] if partitions else []


def _fits_capacity(windows: Sequence[Window], capacity: int) -> bool:
    return all(load <= capacity for load, _ in windows)


def _merge_partitions(
    first: list[Window], second: list[Window], n_windows: int
) -> list[Window]:
    """Merge two partitions by pairing their windows in opposite load order to balance the result.

    Only the ``n_paired`` least loaded windows of each side are combined. The rest pair with implicit empty
    windows and are unchanged.
    """
    small, large = sorted((first, second), key=len)
    n_paired = max(len(small) + len(large) - n_windows, 0)
    pairs = zip(large[:n_paired], reversed(small[:n_paired]))
    combined = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in pairs
    ]
    del large[:n_paired]
    for window in combined + small[n_paired:]:
        insort(large, window, key=_load)
    return large
