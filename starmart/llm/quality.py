"""Document quality filtering with two fixed rules and gradient-boosted trees over full-text statistics.

Monotonic constraints ensure that more symbols, capitals, exclamation marks or repetition never raise
a score. Only the statistics of a bounded, labelled sample are collected to the driver. Scoring
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.arrays import RaggedArray, hash_spans, span_indexes, find_true_runs
from starmart.llm.boosting import Forest, fit_forest
from starmart.llm.corpus import (
    Columns,
    sample_labelled_documents,
    text_bytes,
    with_computed_columns,
)
from starmart.llm.words import (
    between,
    hash_shingles,
    hash_words,
    is_word_byte,
    flag_distinct_and_duplicates,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_stops",
)

# Model features as (numerator, optional denominator, monotonic constraint).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_stops", "n_words", 0),
)

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns. Words are split on ASCII whitespace; null text has no words.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by repeated word trigrams, including the first occurrence.
    """
    return with_computed_columns(
        docs, text_bytes(), _compute_statistics, _STATISTICS_SCHEMA
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 10_000, trees: int = 100
) -> Forest:
    """Train a classifier for ``labels.quality`` on at most ``rows_per_class`` documents per class.

    See `sample_labelled_documents` for how the sample is drawn.
    """
    sample = text_statistics(
        sample_labelled_documents(docs, labels, "quality", rows_per_class)
    )
    table = sample.select("doc_id", "label", *STATISTICS).toArrow().sort_by("doc_id")
    features = _build_features({name: table[name].to_numpy() for name in STATISTICS})
    return fit_forest(
        features,
        table["label"].to_numpy(),
        np.array([direction for *_, direction in FEATURES]),
        trees,
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the `text_statistics` columns, ``base_failed``, the model's ``quality_score`` and ``kept``.

    A text fails the base rules if it has too few words (including null or empty text) or too many
    words in repeated trigrams. It is kept if it passes both rules and scores at least ``min_score``,
    so only the base rules apply when the model was trained without labels. Each row is scored on its
    text alone. Existing columns with the output names are overwritten.
    """

    def score_chunk(texts: RaggedArray) -> Columns:
        stats = _compute_statistics(texts)
        word_counts = stats["n_words"]
        failed = (word_counts < min_words) | (
            100 * stats["n_repeat_words"] > max_repeat_percent * word_counts
        )
        scores = model.probabilities(_build_features(stats))
        return stats | {
            "base_failed": failed,
            "quality_score": scores,
            "kept": ~failed & (scores >= min_score),
        }

    schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, quality_score double, kept boolean"
    )
    return with_computed_columns(docs, text_bytes(), score_chunk, schema)


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            stats[num] / (np.maximum(stats[denom], 1) if denom else 1)
            for num, denom, _ in FEATURES
        ],
        axis=1,
    )


def _compute_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    data = texts.values
    words = hash_words(texts)
    lines = _hash_lines(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return texts.where(mask).lengths

    return {
        "n_words": words.lengths,
        "word_chars": texts.lengths
        - count_bytes(~is_word_byte(data) | (data & 0xC0 == 0x80)),
        "n_symbols": count_bytes(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": lines.sums(~flag_distinct_and_duplicates(lines)[0]),
        "n_repeat_words": words.sums(_in_repeated_window(words)),
        "n_lines": lines.lengths,
        "n_distinct_words": words.sums(flag_distinct_and_duplicates(words)[0]),
        "n_capitals": count_bytes(between(data, "A", "Z")),
        "n_digits": count_bytes(between(data, "0", "9")),
        "n_exclamations": count_bytes(data == ord("!")),
        "n_stops": count_bytes(data == ord(".")),
    }


def _hash_lines(texts: RaggedArray) -> RaggedArray:
    """Hash the non-blank lines of each text."""
    starts, lengths = find_true_runs(texts.holding(texts.values != ord("\n")))
    has_word = np.logical_or.reduceat(is_word_byte(texts.values), starts.values)
    return starts.holding(hash_spans(texts.values, starts.values, lengths)).where(
        has_word
    )


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    windows = hash_shingles(words, _WINDOW_WORDS)
    repeat_starts = span_indexes(words.starts, windows.lengths)[
        flag_distinct_and_duplicates(windows)[1]
    ]
    covered = np.zeros(len(words.values), bool)
    covered[repeat_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return covered
