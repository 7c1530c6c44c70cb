"""NumPy lookup tables for a SentencePiece model, and the Viterbi forward step used for encoding and counting.

The best segmentation of a prefix ends in one of a few candidate pieces, and extends the best
segmentation of the text before that piece. For a unigram model, best means the highest total score.
BPE scores are merge ranks and cannot be meaningfully summed, so for BPE the lattice only allows
adjacent pieces that BPE would leave unmerged. Exactly one path remains, the one that BPE produces
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from starmart.llm.arrays import HASH_MULTIPLIER, RaggedArray, mix64, span_indexes

# SentencePiece's whitespace marker.
SPACE = "▁"

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_SLOT_BITS = 18
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)


@cache
def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the model at ``model_path``, or the default model from the ``TOKENIZER_DIR`` directory."""
    return Vocabulary(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


class Vocabulary:
    """A unigram or BPE model with byte fallback, and without user-defined symbols."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if self.unknown in self.byte_ids:
            raise ValueError(
                "The model needs byte fallback, so that every text can be encoded without loss"
            )

        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(i): i
            for i in range(self.size)
            if not any(check(i) for check in special_checks)
        }
        scores = {piece: processor.get_score(i) for piece, i in ids.items()}
        merges = None if _is_unigram(processor) else _derive_bpe_merges(scores)
        if merges is not None:
            ids = {
                piece: i
                for piece, i in ids.items()
                if len(piece) == 1 or piece in merges
            }
        pieces = RaggedArray.of_characters(list(ids))
        piece_ids = np.array(list(ids.values()))

        # Every lookup table uses ``size`` as the sentinel id for a missing piece.
        self.longest = int(pieces.lengths.max())
        self._scores = self._table(piece_ids, [scores[piece] for piece in ids], -np.inf)
        self._scores[self.unknown] = min(scores.values()) - _UNKNOWN_PENALTY
        exponents = -span_indexes(1 - pieces.lengths, pieces.lengths)
        hashes = np.add.reduceat(
            _hash_characters(pieces.values)
            * HASH_MULTIPLIER ** exponents.astype(np.uint64),
            pieces.starts,
        )
        self._hashes = self._table(piece_ids, hashes, np.uint64(0))
        self._shifts = self._table(
            piece_ids, HASH_MULTIPLIER ** pieces.lengths.astype(np.uint64), np.uint64(0)
        )

        hash_order = np.argsort(hashes)
        self._keys = np.append(hashes[hash_order], ~np.uint64(0))
        self._key_ids = np.append(piece_ids[hash_order], self.size).astype(np.int32)
        slots = np.arange(1 << _SLOT_BITS, dtype=np.uint64) << _SLOT_SHIFT
        self._directory = np.searchsorted(self._keys, slots).astype(np.int32)

        self._inside_a_piece = np.zeros(1 << _SLOT_BITS, bool)
        self._inside_a_piece[
            _hash_bigram_slots(pieces.values)[
                span_indexes(pieces.starts, pieces.lengths - 1)
            ]
        ] = True

        self._is_bpe = merges is not None
        merged_ids = [ids[piece] for piece in merges or ()]
        self._ranks = self._table(merged_ids, -self._scores[merged_ids], -np.inf)
        self._lefts, self._rights = (
            self._table(
                merged_ids,
                [ids[pair[side]] for pair in (merges or {}).values()],
                self.size,
            )
            for side in (0, 1)
        )
        self._verdicts = np.full(1 << _SLOT_BITS, -1)

    def pre_tokens(self, texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the distinct pre-tokens of UTF-8 ``texts`` as code points, and each text as pre-token indexes.

        Each text is normalized by the model's rules, then split between characters that are not adjacent in any piece.
        """
        characters = RaggedArray.of_characters(
            [
                self.processor.normalize(t.decode())
                for t in texts.to_binary().to_pylist()
            ]
        )
        is_boundary = np.ones(len(characters.values) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[_hash_bigram_slots(characters.values)]
        is_boundary[characters.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        distinct, indexes = RaggedArray(characters.values, boundaries).distinct()
        return distinct, RaggedArray(
            indexes, np.searchsorted(boundaries, characters.offsets)
        )

    def extend(self, hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Extend the rolling hashes by one character. Columns are prefixes; rows hash their suffixes, longest first."""
        extended = np.zeros(
            (min(len(hashes) + 1, self.longest), len(characters)), np.uint64
        )
        np.multiply(
            hashes[len(hashes) + 1 - len(extended) :],
            HASH_MULTIPLIER,
            out=extended[:-1],
        )
        extended += _hash_characters(characters)
        return extended

    def best_last(
        self, hashes: np.ndarray, prev_scores: np.ndarray, prev_pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select each prefix's best final piece. Return its row in ``hashes``, its id, and the forward score.

        ``prev_scores`` and ``prev_pieces`` hold the forward score and final piece of the text before each suffix.
        A pre-token starts with a score of 0 and the unknown piece.
        """
        pieces = self._find(hashes.ravel()).reshape(hashes.shape)
        pieces[-1, pieces[-1] == self.size] = self.unknown
        path_scores = prev_scores + self._scores[pieces]
        if self._is_bpe:
            pair_indexes = np.flatnonzero(
                (pieces != self.size)
                & (pieces != self.unknown)
                & (prev_pieces != self.unknown)
            )
            is_valid_pair = self._stay_apart(
                prev_pieces.ravel()[pair_indexes], pieces.ravel()[pair_indexes]
            )
            np.put(path_scores, pair_indexes[~is_valid_pair], -np.inf)
        best = (path_scores.argmax(axis=0), np.arange(path_scores.shape[1]))
        return best[0], pieces[best], path_scores[best]

    def _table(
        self, ids: np.ndarray | list[int], values: np.ndarray | list, fill_value: float
    ) -> np.ndarray:
        table = np.full(self.size + 1, fill_value)
        table[ids] = values
        return table

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash, probing the sorted keys from the first key with the same leading bits."""
        positions = self._directory[(hashes >> _SLOT_SHIFT).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < hashes[pending]]
        return np.where(
            self._keys[positions] == hashes, self._key_ids[positions], self.size
        )

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as the same two pieces. Recent results are cached."""
        pair_keys = left_ids.astype(np.int64) * self.size + right_ids
        slots = (pair_keys.view(np.uint64) * HASH_MULTIPLIER >> _SLOT_SHIFT).view(
            np.int64
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = self._verdicts[slots[misses]] = 2 * pair_keys[
                misses
            ] + self._never_merge(left_ids[misses], right_ids[misses])
        return (entries & 1).astype(bool)

    def _never_merge(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check that no merge across a pair's boundary takes priority, by undoing adjacent merges, latest first."""
        is_valid_pair = np.ones(len(left_ids), bool)
        rows = np.arange(len(left_ids))
        left_rank_limit = right_rank_limit = np.full(len(left_ids), np.inf)
        while len(rows):
            cross_rank = -self._scores[
                self._find(
                    self._hashes[left_ids] * self._shifts[right_ids]
                    + self._hashes[right_ids]
                )
            ]
            # When ranks tie, the leftmost merge is applied first.
            is_valid_pair[rows] = (cross_rank >= left_rank_limit) | (
                cross_rank > right_rank_limit
            )
            left_rank = self._ranks[left_ids]
            right_rank = self._ranks[right_ids]
            undo_left = left_rank > right_rank
            is_active = is_valid_pair[rows] & (
                np.maximum(left_rank, right_rank) > -np.inf
            )
            left_rank_limit = np.where(undo_left, left_rank, left_rank_limit)[is_active]
            right_rank_limit = np.where(undo_left, right_rank_limit, right_rank)[
                is_active
            ]
            left_ids = np.where(undo_left, self._rights[left_ids], left_ids)[is_active]
            right_ids = np.where(undo_left, right_ids, self._lefts[right_ids])[
                is_active
            ]
            rows = rows[is_active]
        return is_valid_pair


def utf8_lengths(characters: np.ndarray) -> np.ndarray:
    return np.searchsorted([0, 0x80, 0x800, 0x10000], characters, "right")


def _hash_characters(characters: np.ndarray) -> np.ndarray:
    return mix64(characters.astype(np.uint64) + HASH_MULTIPLIER)


def _hash_bigram_slots(characters: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a table slot. Collisions only make some pre-tokens longer."""
    bigrams = characters[:-1] * np.uint32(0x110001) + characters[1:]
    return bigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _SLOT_BITS)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _derive_bpe_merges(scores: dict[str, float]) -> dict[str, tuple[str, str]]:
    """Map each piece that BPE can build to the pair of pieces merged to form it."""
    merges = {}
    for piece in scores:
        symbols = list(piece)
        while len(symbols) > 2:
            pair_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            if max(pair_scores) == -np.inf:
                break
            best_index = pair_scores.index(max(pair_scores))
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        if len(symbols) == 2:
            if any(
                part not in scores or len(part) > 1 and scores[part] < scores[piece]
                for part in symbols
            ):
                raise ValueError(
                    f"The piece {piece!r} is not built from pieces that rank before it"
                )
            merges[piece] = (symbols[0], symbols[1])
    return merges
