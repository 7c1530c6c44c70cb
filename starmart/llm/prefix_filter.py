"""Per-task prefix filtering and candidate verification for the Jaccard join.

Under any global token ordering, two sets that meet the threshold share a token in their prefixes.
Candidate pairs must pass this filter under several orderings in turn before their exact similarity
is computed (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    span_indexes,
    rebatch_by_key,
)

# A set's side determines its candidates within a tile: LEADER and WITHIN probe all later sets,
# LEFT probes only the RIGHT sets, and RIGHT probes none.
LEADER, WITHIN, LEFT, RIGHT = range(4)

_BLOCK_SHINGLES = 1 << 17


class _PrefixSets:
    """Shingle sets for a block of tiles, with prefixes under the rarest-first ordering and ``orders`` - 1 others."""

    def __init__(self, block: pa.RecordBatch, threshold: Fraction, orders: int) -> None:
        shingles = RaggedArray.from_arrow(block["shingles"])
        rare_prefixes = RaggedArray.from_arrow(block["prefix"])
        tokens, token_ids = np.unique(shingles.values, return_inverse=True)
        self._part, self._whole = threshold.as_integer_ratio()
        self._marked = np.zeros(len(tokens), bool)
        self._sets = shingles.holding(token_ids)
        self._sizes = shingles.lengths
        self._prefixes = [
            rare_prefixes.holding(np.searchsorted(tokens, rare_prefixes.values))
        ]
        lengths = self._sizes * (self._whole - self._part) // self._whole + 1
        for seed in range(1, orders):
            ranks = np.argsort(
                np.argsort(mix64(tokens.view(np.uint64) + np.uint64(seed)))
            )
            keys = np.sort(shingles.rows * len(tokens) + ranks[token_ids])
            self._prefixes.append(
                RaggedArray.of(
                    keys[span_indexes(shingles.starts, lengths)] % len(tokens), lengths
                )
            )

    def similar_to(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the threshold against ``probe``, and their Jaccard similarities."""
        size = self._sizes[probe]
        sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(size, sizes) * self._whole
            >= np.maximum(size, sizes) * self._part
        ]
        for prefixes in self._prefixes:
            candidates = candidates[self._common(prefixes, probe, candidates) > 0]
        overlap = self._common(self._sets, probe, candidates)
        union = size + self._sizes[candidates] - overlap
        is_match = overlap * self._whole >= union * self._part
        return candidates[is_match], (overlap / union)[is_match]

    def _common(
        self, sets: RaggedArray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        if not len(candidates):
            return np.zeros(0, np.int64)
        probe_set = sets.values[sets.offsets[probe] : sets.offsets[probe + 1]]
        candidate_sets = sets.take(candidates)
        self._marked[probe_set] = True
        overlap = candidate_sets.sums(self._marked[candidate_sets.values])
        self._marked[probe_set] = False
        return overlap


def all_links(
    threshold: Fraction, orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every pair within a tile that meets the threshold, with its Jaccard similarity."""
    for block in rebatch_by_key(batches, "tile", "shingles", _BLOCK_SHINGLES):
        sets = _PrefixSets(block, threshold, orders)
        ids = block["id"].to_numpy()
        for probe, candidates in _iter_candidates(block):
            matches, similarity = sets.similar_to(probe, candidates)
            if len(matches):
                edges = {
                    "one": np.minimum(ids[probe], ids[matches]),
                    "other": np.maximum(ids[probe], ids[matches]),
                }
                yield pa.record_batch(edges | {"similarity": similarity})


def spanning_links(
    threshold: Fraction, orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking each set to the first set of its connected component within the tile.

    Pairs that are already in the same component are not compared.
    """
    for block in rebatch_by_key(batches, "tile", "shingles", _BLOCK_SHINGLES):
        sets = _PrefixSets(block, threshold, orders)
        ids = block["id"].to_numpy()
        roots = np.arange(len(block))
        for probe, candidates in _iter_candidates(block):
            matches, _ = sets.similar_to(
                probe, candidates[roots[candidates] != roots[probe]]
            )
            if len(matches):
                merge_mask = np.zeros(len(block), bool)
                merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        is_non_root = ids[roots] != ids
        yield pa.record_batch(
            {"one": ids[roots][is_non_root], "other": ids[is_non_root]}
        )


def _iter_candidates(block: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row's index with its candidate indexes. ``block`` must be sorted by tile and side."""
    sides = block["side"].to_numpy()
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(block["tile"].to_numpy())), len(block)]
    ):
        right_start = start + np.searchsorted(sides[start:end], RIGHT)
        for probe in range(start, min(right_start, end - 1)):
            yield probe, np.arange(
                right_start if sides[probe] == LEFT else probe + 1, end
            )
