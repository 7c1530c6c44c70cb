"""A log-frequency Bloom filter, based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

A count is quantized to a level on a logarithmic scale, and its key is inserted once for each level up
to that one. A lookup probes successive levels until the first miss, so it never underestimates the level.

The filter is partitioned by key into segments that tasks build independently, each sized to its own
keys. The upper 32 bits of a key select the segment and the lower 32 bits, its fingerprint, select the
entries within it, so only four bytes per key need to be sent to a segment. All bits of an entry lie in
one 64-bit block, so a probe costs one memory access.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import RaggedArray, mix64

_LEVEL_RATIO = 1.5
_NUM_HASHES = 5

# The minimum count of each level, starting at level 1.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(_LEVEL_RATIO ** np.arange(100))).astype(
    np.int64
)

# The estimated count of each level, starting at level 0: the geometric mean of its minimum and maximum.
COUNT_BY_LEVEL = np.concatenate(
    [[0], np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1.0))]
)

_HALF_WIDTH_BITS = np.uint64(32)


def get_segment_ids(keys: np.ndarray, segments: int) -> np.ndarray:
    """Range-partition the keys into segments, so sorted keys are also grouped by segment."""
    return _scale_to_range(keys, np.uint64(segments))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key, which are all that a segment needs.

    With a million keys, a collision is far less likely than a Bloom filter false positive.
    """
    return keys.astype(np.uint32)


def build_segment(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    levels = np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right")
    blocks = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(blocks, *_locate_entries(keys, level, np.uint64(len(blocks))))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return blocks


def probe(segments: RaggedArray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or 0 if it is absent. A single-segment filter also accepts fingerprints."""
    levels = np.zeros(len(keys), np.uint8)
    seg_ids = get_segment_ids(keys, len(segments))
    active = np.arange(len(keys))
    starts = segments.offsets[seg_ids]
    sizes = segments.lengths.astype(np.uint64)[seg_ids]
    for level in range(1, len(COUNT_BY_LEVEL)):
        block_indexes, bitmasks = _locate_entries(keys, level, sizes)
        hits = np.flatnonzero(
            segments.values[starts + block_indexes] & bitmasks == bitmasks
        )
        if not len(hits):
            break
        active = active[hits]
        keys = keys[hits]
        starts = starts[hits]
        sizes = sizes[hits]
        levels[active] = level
    return levels


def _locate_entries(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask of each key's entry at the given level."""
    hashes = mix64(keys << _HALF_WIDTH_BITS | np.uint64(level))
    bitmasks = np.zeros(len(keys), np.uint64)
    for i in range(_NUM_HASHES):
        bitmasks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return _scale_to_range(hashes, sizes), bitmasks


def _scale_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return ((hashes >> _HALF_WIDTH_BITS) * sizes >> _HALF_WIDTH_BITS).view(np.int64)
