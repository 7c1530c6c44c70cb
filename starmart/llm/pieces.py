"""SentencePiece encoding with batched Viterbi search, and decoding. Neither requires a shuffle.

Each task segments the distinct words of a chunk once. Words of equal length are processed as a batch,
one character at a time: their suffix hashes are looked up in the sorted piece keys, and a vectorised
argmax selects the backpointer for each prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import RaggedArray, run_start_mask, span_indexes
from starmart.llm.corpus import (
    MEGABYTE,
    Columns,
    valid_utf8_text,
    with_computed_columns,
)
from starmart.llm.vocabulary import SPACE, Vocabulary, utf8_lengths

_CHUNK_BYTES = 3 * MEGABYTE

# Number of ids to expand and decode at a time, sized so that the index arrays fit in the CPU cache.
_IDS_PER_CHUNK = 1 << 16


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Add an ``ids`` column matching SentencePiece's encoding of the full text, without BOS or EOS tokens.

    If ``verify`` is set, also add ``round_trip``, which is true when the ids decode back to the text.
    It is false only when the model's normalisation changes the text, as it treats U+2581 as a space.
    Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently. Existing columns with the output names are overwritten.
    """
    decode_table = _DecodeTable(vocabulary) if verify else None

    def encode_chunk(texts: RaggedArray) -> Columns:
        words, word_indexes = vocabulary.pre_tokens(texts)
        ids_per_word = _segment_words(vocabulary, words).take(word_indexes.values)
        ids = RaggedArray(
            ids_per_word.values, ids_per_word.offsets[word_indexes.offsets]
        )
        if decode_table is None:
            return {"ids": ids.to_lists()}
        return {
            "ids": ids.to_lists(),
            "round_trip": pc.equal(decode_table.of(ids).to_binary(), texts.to_binary()),
        }

    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return with_computed_columns(
        docs, valid_utf8_text(), encode_chunk, schema, _CHUNK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``.

    Null arrays and control pieces decode to an empty string. Null or out-of-range ids are treated as
    the unknown piece. Byte pieces that do not form valid UTF-8 decode to U+FFFD.
    """
    decode_table = _DecodeTable(vocabulary)
    valid_ids = F.transform(
        "ids",
        lambda x: F.when(x.between(0, vocabulary.size - 1), x).otherwise(
            vocabulary.unknown
        ),
    )
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>")
    decoded = with_computed_columns(
        df,
        ids,
        lambda chunk: {"text": decode_table.of(chunk).to_binary()},
        "text binary",
    )
    return decoded.withColumn("text", valid_utf8_text())


def _segment_words(vocabulary: Vocabulary, words: RaggedArray) -> RaggedArray:
    """Return the piece ids of each word, using byte fallback for unknown characters."""
    end_piece_ids = np.full(len(words.values), -1, np.int32)
    length_order = np.argsort(words.lengths)
    lengths = words.lengths[length_order]
    group_starts = np.flatnonzero(run_start_mask(lengths))
    for length, group in zip(
        lengths[group_starts], np.split(length_order, group_starts)[1:], strict=True
    ):
        positions = words.offsets[group] + np.arange(length)[:, None]
        end_piece_ids[positions] = _viterbi(vocabulary, words.values[positions])

    unknown_positions = np.flatnonzero(end_piece_ids == vocabulary.unknown)
    counts = (end_piece_ids >= 0).astype(np.int64)
    counts[unknown_positions] = utf8_lengths(words.values[unknown_positions])
    ids = RaggedArray.of(np.repeat(end_piece_ids, counts), counts)
    fallback = np.frombuffer(
        words.values[unknown_positions].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids.values[
        span_indexes(ids.offsets[unknown_positions], counts[unknown_positions])
    ] = vocabulary.byte_ids[fallback]
    return RaggedArray(ids.values, ids.offsets[words.offsets])


def _viterbi(vocabulary: Vocabulary, characters: np.ndarray) -> np.ndarray:
    """Return the best-path piece id ending at each character, or -1, for equal-length words (one per column)."""
    length, num_words = characters.shape
    scores = np.zeros((length + 1, num_words))
    pieces = np.full((length + 1, num_words), vocabulary.unknown, np.int32)
    backpointers = np.zeros((length + 1, num_words), np.int32)
    hashes = np.zeros((0, num_words), np.uint64)
    for end in range(1, length + 1):
        hashes = vocabulary.extend(hashes, characters[end - 1])
        start = end - len(hashes)
        best, pieces[end], scores[end] = vocabulary.best_last(
            hashes, scores[start:end], pieces[start:end]
        )
        backpointers[end] = start + best

    path = np.full((length + 1, num_words), -1, np.int32)
    ends = np.full(num_words, length)
    words = np.arange(num_words)
    while len(words):
        path[ends, words] = pieces[ends, words]
        ends = backpointers[ends, words]
        ends, words = ends[ends > 0], words[ends > 0]
    return path[1:]


class _DecodeTable:
    """Lookup table from piece id to decoded bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        processor = vocabulary.processor
        # The first piece of a text is decoded without the dummy prefix space that the model prepends.
        initial = [processor.decode([i]).encode() for i in range(vocabulary.size)]
        inner = [
            (
                decoded
                if processor.is_control(i) or i == vocabulary.unknown
                else _piece_to_bytes(processor.id_to_piece(i))
            )
            for i, decoded in enumerate(initial)
        ]
        for byte, i in enumerate(vocabulary.byte_ids):
            initial[i] = inner[i] = bytes([byte])
        self._size = vocabulary.size
        self._visible = np.array(list(map(bool, inner)))
        self._bytes = RaggedArray.of(
            np.frombuffer(b"".join(inner + initial), np.uint8),
            list(map(len, inner + initial)),
        )

    def of(self, ids: RaggedArray) -> RaggedArray:
        texts = [self._of_chunk(chunk) for _, chunk in ids.chunks(_IDS_PER_CHUNK)]
        return RaggedArray.of(
            np.concatenate([t.values for t in texts]),
            np.concatenate([t.lengths for t in texts]),
        )

    def _of_chunk(self, ids: RaggedArray) -> RaggedArray:
        visible_ids = ids.where(self._visible[ids.values])
        visible_ids.values[visible_ids.starts[visible_ids.lengths > 0]] += self._size
        decoded = self._bytes.take(visible_ids.values)
        return RaggedArray(decoded.values, decoded.offsets[visible_ids.offsets])


def _piece_to_bytes(piece: str) -> bytes:
    return piece.replace(SPACE, " ").encode()
