"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

END_SENTINEL = object()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]


def remove_repeated_spans(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[dict], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_bytes]
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, removed in zip(data, mask, strict=True)
                    if not removed
                ),
            )
        )
    return results


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_similar_pairs(
    texts: list[str | None], shingle_size: int, threshold: str
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    pairs = {}
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and Fraction(intersection_size, union_size) >= Fraction(
            threshold
        ):
            pairs[left, right] = intersection_size / union_size
    return pairs


def groups(
    texts: list[str | None], shingle_size: int, threshold: str
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the lowest index in its connected component."""
    component_ids = list(range(len(texts)))
    for left, right in find_similar_pairs(texts, shingle_size, threshold):
        merged_ids = (component_ids[left], component_ids[right])
        component_ids = [
            min(merged_ids) if component in merged_ids else component
            for component in component_ids
        ]
    return [
        (len(shingle_set(text, shingle_size)), component)
        for text, component in zip(texts, component_ids, strict=True)
    ]


def find_contamination(
    texts: list[str | None], items: list[str | None], shingle_size: int, threshold: str
) -> list[list[dict]]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_shingles = {
        i: set(word_ngrams(words, min(shingle_size, len(words))))
        for i, words in enumerate(map(tokenize, items))
        if words
    }
    results = []
    for words in map(tokenize, texts):
        doc_ngrams = {
            ngram
            for size in range(1, shingle_size + 1)
            for ngram in word_ngrams(words, size)
        }
        containment = {
            i: Fraction(len(shingles & doc_ngrams), len(shingles))
            for i, shingles in item_shingles.items()
        }
        results.append(
            [
                {"item_id": i, "containment": float(score)}
                for i, score in containment.items()
                if score >= Fraction(threshold)
            ]
        )
    return results


def tokens_of(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), END_SENTINEL]


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and smoothed log10 probability."""
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[t] + 0.5) / total) for t in tokens),
        )
        for tokens in map(tokens_of, texts)
    ]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeated_positions = {
        i + k
        for i, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def base_licenses(
    text: str | None,
) -> tuple[int, int, int | None, int | None, list[str]]:
    """Return the word count, base phrase match count, first and last match positions, and matched labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = {
        i: label
        for label, phrase in phrases.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    }
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        sorted(set(matches.values())),
    )
