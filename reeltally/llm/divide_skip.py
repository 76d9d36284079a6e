"""T-occurrence search over the sets within a single task.

A set is similar to a query only if it appears in at least T of the posting lists of the query's elements. DivideSkip
(Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008) separates out the
longest lists, merges the short ones with a heap that skips ahead, and probes the long ones for each candidate found.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

# Cost of probing relative to merging, from the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to the sorted ids of the sets that contain it. All posting lists are stored in one array."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = [len(elements) for elements in sets]
        elements = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(elements, kind="stable")
        sorted_elements = elements[order]
        starts = np.flatnonzero(
            np.append(True, sorted_elements[1:] != sorted_elements[:-1])
        )
        lengths = np.diff(starts, append=len(order))

        self._count = len(sets)
        self._postings = set_ids[order]
        self._list_start = np.repeat(starts, lengths)
        self._probe_keys = self._list_start * self._count + self._postings
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        self._places = np.split(positions, np.cumsum(sizes)[:-1])
        # Upper bound on each set's overlap: the number of its elements that also appear in another set.
        self.shared = np.bincount(
            self._postings[np.repeat(lengths > 1, lengths)], minlength=self._count
        )

    def search(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each set before `query` that is in `candidate_mask` and meets `min_overlaps`.

        The caller may clear entries of `candidate_mask` while iterating; the merge then skips those sets.
        """
        if 1 not in candidate_mask:
            return
        threshold = int(min_overlaps[np.frombuffer(candidate_mask, bool)].min())
        stops = self._places[query]
        lengths = stops - self._list_start[stops]
        by_length = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
        if len(by_length) < threshold:
            return
        num_long_lists = min(
            int(threshold / (_PROBE_COST * log2(lengths.max()) + 1)), threshold - 1
        )
        short_stops, long_stops = np.split(
            stops[by_length], [len(by_length) - num_long_lists]
        )
        long_keys = self._list_start[long_stops] * self._count
        for candidate, occurrences in self._merge_skip(
            short_stops, threshold - num_long_lists, candidate_mask
        ):
            probes = long_keys + candidate
            occurrences += np.count_nonzero(
                self._probe_keys[self._probe_keys.searchsorted(probes)] == probes
            )
            if occurrences >= min_overlaps[candidate]:
                yield candidate, occurrences

    def _merge_skip(
        self, stops: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, list count) for each candidate in at least `threshold` of the lists ending before `stops`."""
        postings = memoryview(self._postings)
        heap = [
            (postings[cursor], cursor, stop)
            for cursor, stop in zip(self._list_start[stops].tolist(), stops.tolist())
        ]
        heapify(heap)
        while (
            len(heap) >= threshold
            and (target := candidate_mask.find(1, heap[0][0])) >= 0
        ):
            at_target = heap[0][0] == target
            popped = []
            while heap and heap[0][0] < target + at_target:
                popped.append(heappop(heap))
            if at_target and len(popped) >= threshold:
                yield target, len(popped)
                target += 1
            elif at_target:
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            for _, cursor, stop in popped:
                if (cursor := bisect_left(postings, target, cursor, stop)) < stop:
                    heappush(heap, (postings[cursor], cursor, stop))


class _SelfJoin:
    """Similarity self-join over labelled, non-empty sets in ascending size. Each is queried against earlier ones."""

    def __init__(
        self, sets: Sequence[np.ndarray], labels: Sequence[int], min_percent: int
    ):
        by_size = sorted(range(len(sets)), key=lambda position: len(sets[position]))
        sorted_sets = [sets[position] for position in by_size]
        self.labels = np.asarray(labels)[by_size]
        self.index = InvertedIndex(sorted_sets)
        self._sizes = np.array([len(elements) for elements in sorted_sets])
        self._parities = _parity_bitmaps(sorted_sets)
        self._min_percent = min_percent

    def needs(self, query: int, groups: np.ndarray) -> tuple[np.ndarray, bytearray]:
        """Return the minimum overlap for each earlier set, and a mask of those in other `groups` that may reach it."""
        size_sums = self._sizes[:query] + self._sizes[query]
        min_overlaps = -(-self._min_percent * size_sums // (100 + self._min_percent))
        candidate_mask = groups[:query] != groups[query]
        candidate_mask &= (
            np.minimum(self.index.shared[:query], self.index.shared[query])
            >= min_overlaps
        )
        differing_bits = np.bitwise_count(
            self._parities[:query][candidate_mask] ^ self._parities[query]
        )
        candidate_mask[candidate_mask] = (
            differing_bits.sum(axis=1, dtype=np.int64)
            <= (size_sums - 2 * min_overlaps)[candidate_mask]
        )
        return min_overlaps, bytearray(candidate_mask.tobytes())


def similar_pairs(
    sets: Sequence[np.ndarray], labels: Sequence[int], min_percent: int
) -> set[tuple[int, int, int]]:
    """Return (lower label, higher label, overlap) for all pairs with a Jaccard similarity of at least `min_percent`."""
    join = _SelfJoin(sets, labels, min_percent)
    return {
        (*sorted(join.labels[[match_id, query]].tolist()), int(overlap))
        for query in range(1, len(sets))
        for match_id, overlap in join.index.search(
            query, *join.needs(query, join.labels)
        )
    }


def connect_similar(
    sets: Sequence[np.ndarray], labels: Sequence[int], min_percent: int
) -> set[tuple[int, int]]:
    """Pair each label with the smallest label in its component of the `similar_pairs` graph, omitting self-pairs.

    Sets that share a label count as connected. Already connected sets are never compared, so a cluster of
    near-duplicates costs about one comparison per set.
    """
    join = _SelfJoin(sets, labels, min_percent)
    component = join.labels.copy()
    for query in range(1, len(sets)):
        min_overlaps, candidate_mask = join.needs(query, component)
        for match_id, _ in join.index.search(query, min_overlaps, candidate_mask):
            merge_mask = (component == component[match_id]) | (
                component == component[query]
            )
            component[merge_mask] = min(component[match_id], component[query])
            np.frombuffer(candidate_mask, bool)[merge_mask[:query]] = False
    return {
        pair
        for pair in zip(join.labels.tolist(), component.tolist())
        if pair[0] != pair[1]
    }


def _parity_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a parity bitmap for each set, in which every element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. This lets
    the merge skip near-duplicates that fall just below the threshold, which appear in almost every posting list.
    """
    num_bits = 64 * (len(sets[len(sets) // 2]) // 16 + 1)
    parities = (
        np.bincount(elements % (num_bits - 1), minlength=num_bits) & 1
        for elements in sets
    )
    return np.array([np.packbits(bits).view(np.uint64) for bits in parities])
