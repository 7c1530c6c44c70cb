"""Count tokens without materializing them, using dynamic programming over a trie. No shuffle is required.

Each task inserts a chunk's distinct pre-tokens into a trie, level by level. A node represents a prefix
shared by any number of pre-tokens. Its forward score and token count are computed once, from those of
its nearest ancestors. A pre-token's terminal node holds its token count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.arrays import RaggedArray
from starmart.llm.corpus import (
    MEGABYTE,
    Columns,
    valid_utf8_text,
    with_computed_columns,
)
from starmart.llm.vocabulary import Vocabulary, utf8_lengths

_CHUNK_BYTES = 3 * MEGABYTE
_NUM_CODE_POINTS = 0x110000


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in the full text.

    Null or empty text has 0 tokens, and invalid UTF-8 bytes are treated as U+FFFD. Rows are counted
    independently, regardless of id. An existing ``n_tokens`` column is replaced.
    """

    def count_batch(texts: RaggedArray) -> Columns:
        pre_tokens, indexes = vocabulary.pre_tokens(texts)
        return {
            "n_tokens": indexes.sums(
                _terminal_counts(vocabulary, pre_tokens)[indexes.values]
            )
        }

    return with_computed_columns(
        docs, valid_utf8_text(), count_batch, "n_tokens long", _CHUNK_BYTES
    )


def _terminal_counts(vocabulary: Vocabulary, pre_tokens: RaggedArray) -> np.ndarray:
    token_counts = np.zeros(len(pre_tokens), np.int64)
    active_rows = np.arange(len(pre_tokens))
    cursors = pre_tokens.starts
    nodes = np.zeros(len(pre_tokens), np.int64)

    # One column per node at the current level: its nearest ancestors' values, followed by its own.
    scores, counts = np.zeros((1, 1)), np.zeros((1, 1), np.int32)
    pieces = np.full((1, 1), vocabulary.unknown, np.int32)
    hashes = np.zeros((0, 1), np.uint64)
    while len(active_rows):
        edges, nodes = np.unique(
            nodes * _NUM_CODE_POINTS + pre_tokens.values[cursors], return_inverse=True
        )
        parents, characters = np.divmod(edges, _NUM_CODE_POINTS)
        hashes = vocabulary.extend(hashes.take(parents, axis=1), characters)
        scores, counts, pieces = (
            state[-len(hashes) :].take(parents, axis=1)
            for state in (scores, counts, pieces)
        )

        best_rows, piece, score = vocabulary.best_last(hashes, scores, pieces)
        count = counts[best_rows, np.arange(len(edges))]
        count += np.where(piece == vocabulary.unknown, utf8_lengths(characters), 1)
        scores, counts, pieces = (
            np.vstack([scores, score]),
            np.vstack([counts, count]),
            np.vstack([pieces, piece]),
        )

        has_next = cursors + 1 < pre_tokens.offsets[active_rows + 1]
        token_counts[active_rows[~has_next]] = count[nodes[~has_next]]
        active_rows = active_rows[has_next]
        cursors = cursors[has_next] + 1
        nodes = nodes[has_next]
    return token_counts
