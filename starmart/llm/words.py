"""Compute 64-bit hashes of the words and word shingles in a batch of UTF-8 texts.

Words are delimited by ASCII whitespace: the space and the characters from tab to carriage return.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    hash_spans,
    run_start_mask,
    mix64,
    span_indexes,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def lower_case(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters A to Z, leaving other characters unchanged."""
    return texts.holding(
        texts.values | between(texts.values, "A", "Z") * np.uint8(0x20)
    )


def hash_words(texts: RaggedArray) -> RaggedArray:
    starts, lengths = find_true_runs(texts.holding(is_word_byte(texts.values)))
    return starts.holding(hash_spans(texts.values, starts.values, lengths))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles in order. A shorter text has one shingle, or none if it has no words."""
    shingle_counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    padded_starts = words.starts + np.arange(len(words)) * (width - 1)
    padded = np.zeros(len(words.values) + (len(words) + 1) * (width - 1), np.uint64)
    padded[span_indexes(padded_starts, words.lengths)] = words.values
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    return RaggedArray.of(
        mix64(hashes[span_indexes(padded_starts, shingle_counts)]), shingle_counts
    )


def flag_distinct_and_duplicates(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value per row, and all values duplicated within their row."""
    keys = hashes.values + hashes.rows.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    distinct_mask = np.empty_like(is_run_start)
    duplicate_mask = np.empty_like(is_run_start)
    distinct_mask[order] = is_run_start
    duplicate_mask[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return distinct_mask, duplicate_mask
