"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading bytes, and each has a pointer to its bucket. A bucket
with a common prefix of ``n`` bytes is refined by sorting on the pointers of the suffixes ``n`` bytes
later. Pointers are updated in place, so each finished bucket reduces the work for later ones.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import read_uint64_windows, low_bytes, run_start_mask

_GRAM_BYTES = 8

# Buckets are refined in this many vectorised batches. Each batch is fully refined before the next starts.
_BATCHES = 24


class SuffixArray:
    """Suffix array of ``data``, stored in ``order``. Only suffixes sharing at least ``depth`` bytes may remain tied."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        size = len(data)
        self._depth = depth
        self._eights = read_uint64_windows(data)
        prefix_keys = self._eights[:size].byteswap()
        self.order = np.argsort(prefix_keys)
        # A pointer is the first slot of its bucket. Decreasing sentinels past the end sort shorter suffixes first.
        self._pointers = np.concatenate(
            [np.zeros(size, np.int64), -1 - np.arange(_GRAM_BYTES)]
        )
        self._shared = np.full(size + _GRAM_BYTES, _GRAM_BYTES, np.int32)

        tied_slots = self._split(np.arange(size), prefix_keys[self.order])
        batch_ids = self._pointers[self.order[tied_slots]] * _BATCHES // max(size, 1)
        for slots in np.split(
            tied_slots, np.flatnonzero(run_start_mask(batch_ids))[1:]
        ):
            while len(slots):
                slots = self._refine(slots)

    def repeated(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the positions whose ``depth``-byte substring occurs more than once.

        ``counts`` is the multiplicity of each position. It must be 0 where fewer than ``depth`` bytes may be read.
        """
        suffixes = self.order[counts[self.order] > 0]
        left, right = suffixes[:-1], suffixes[1:]
        is_equal = self._pointers[left] == self._pointers[right]
        # Pointer reuse can separate suffixes that differ only beyond ``depth``, so compare the remaining pairs directly.
        candidate_pairs = np.flatnonzero(~is_equal)
        for offset in range(0, self._depth, 8):
            diff = (
                self._eights[left[candidate_pairs] + offset]
                ^ self._eights[right[candidate_pairs] + offset]
            )
            candidate_pairs = candidate_pairs[
                low_bytes(diff, self._depth - offset) == 0
            ]
        is_equal[candidate_pairs] = True
        is_repeated = counts > 1
        is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
        return is_repeated

    def _refine(self, slots: np.ndarray) -> np.ndarray:
        """Run one refinement step on the buckets in ``slots``. Return the slots that need further refinement."""
        suffixes = self.order[slots]
        successors = suffixes + self._shared[suffixes]
        keys = (self._pointers[suffixes] << 32) + self._pointers[successors]
        self._shared[suffixes] += self._shared[successors]
        sort_order = np.argsort(keys)
        self.order[slots] = suffixes[sort_order]
        tied_slots = self._split(slots, keys[sort_order])
        return tied_slots[self._shared[self.order[tied_slots]] < self._depth]

    def _split(self, slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys. Return the slots of buckets with more than one suffix."""
        is_bucket_start = run_start_mask(sorted_keys)
        self._pointers[self.order[slots]] = np.maximum.accumulate(
            slots * is_bucket_start
        )
        return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]
