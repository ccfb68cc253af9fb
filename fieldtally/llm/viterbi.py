"""Vectorized Viterbi segmentation of words into the pieces of a SentencePiece model.

Words of equal length are stacked into a matrix and processed one character at a time. The hashes of
all substrings ending at that position are looked up in the sorted piece hashes, and a single argmax
selects each word's best final piece, which also serves as the backpointer.

For a unigram model, the best path maximizes the sum of scores. BPE scores only rank merges, so
summing them would not reproduce the model's segmentation. However, a sequence of pieces is the BPE
output if and only if every adjacent pair, encoded in isolation, yields that same pair. For BPE,
all other transitions are therefore masked out, and the only remaining path is the model's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fieldtally.llm.piece_model import NORMAL, PieceModel

NO_PIECE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
# Out-of-vocabulary characters score this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_MEMO_BITS = 20
_DIRECTORY_BITS = 18
_WINDOW_SIZE = 256


class Segmenter:
    def __init__(self, model: PieceModel):
        vocab = {model.pieces[i]: int(i) for i in np.flatnonzero(model.kinds == NORMAL)}
        self._unknown = model.unknown_id
        self._merges = _BpeMergeStates(model, vocab) if model.is_bpe else None
        self._index = _PieceIndex(
            model, self._merges.reachable if self._merges else vocab
        )

    def piece_ends(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece id ending at each code point, or `NO_PIECE`. ``offsets`` delimits the words."""
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        split_points = [
            offsets[word_idx] + split_point
            for word_idx in np.flatnonzero(np.diff(offsets) > _WINDOW_SIZE)
            for split_point in self._sure_cuts(
                code_points[offsets[word_idx] : offsets[word_idx + 1]]
            )
        ]
        offsets = np.sort(np.append(offsets, split_points)) if split_points else offsets
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            positions = np.arange(length)[:, None] + offsets[:-1][lengths == length]
            piece_ids[positions] = self._trace_back(
                self._last_pieces(code_points[positions])
            )
        return piece_ids

    def _sure_cuts(self, word: np.ndarray) -> Iterator[int]:
        """Scan a very long word in windows, yielding piece boundaries that later text cannot change.

        Such words usually repeat a single pattern, so results are cached by window content.
        """
        position = 0
        window_size = _WINDOW_SIZE
        convergence_cache = {}
        while position + window_size < len(word):
            window = word[position : position + window_size]
            if (key := window.tobytes()) not in convergence_cache:
                convergence_cache[key] = self._where_paths_meet(window)
            if 2 * convergence_cache[key] < window_size:
                window_size *= 2
            else:
                position = position + convergence_cache[key]
                window_size = _WINDOW_SIZE
                yield position

    def _where_paths_meet(self, prefix: np.ndarray) -> int:
        """Return the last position shared by all best paths that one more piece could extend past ``prefix``."""
        backpointers = self._last_pieces(prefix[:, None])[:, 0]
        ends = set(
            range(max(0, len(prefix) + 1 - self._index.longest), len(prefix) + 1)
        )
        while len(ends) > 1:
            end = max(ends)
            ends = ends - {end} | {
                end - int(self._index.lengths[backpointers[end - 1]])
            }
        return ends.pop()

    def _last_pieces(self, words: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning the last piece of each prefix's best path. Each word is a column."""
        index, (length, n_words) = self._index, words.shape
        columns = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), self._unknown, np.int32)
        hashes = np.zeros((length, n_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(0, end - index.longest), end)
            hashes[starts] += words[end - 1] + 1
            hashes[starts] *= np.uint64(_HASH_BASE)
            pieces = index.probe(hashes[starts].ravel())
            single_char_pieces = pieces[-n_words:]
            single_char_pieces[single_char_pieces == NO_PIECE] = self._unknown
            edges = np.flatnonzero(pieces != NO_PIECE)
            if self._merges:
                edges = edges[
                    self._merges.stay_apart(
                        backpointers[starts].take(edges), pieces[edges], index
                    )
                ]
            path_scores = np.full(len(pieces), -np.inf)
            path_scores[edges] = (
                best_scores[starts].take(edges) + index.scores[pieces[edges]]
            )
            best_edges = (
                path_scores.reshape(-1, n_words).argmax(axis=0) * n_words + columns
            )
            best_scores[end], backpointers[end] = (
                path_scores[best_edges],
                pieces[best_edges],
            )
        return backpointers[1:]

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        path = np.full_like(backpointers, NO_PIECE)
        columns = np.arange(backpointers.shape[1])
        positions = np.full(len(columns), len(backpointers) - 1)
        while len(columns):
            path[positions, columns] = pieces = backpointers[positions, columns]
            positions = positions - self._index.lengths[pieces]
            columns = columns[positions >= 0]
            positions = positions[positions >= 0]
        return path


class _PieceIndex:
    """Index of pieces keyed by the polynomial hash of their code points."""

    def __init__(self, model: PieceModel, vocab: dict[str, int]):
        ids = np.fromiter(vocab.values(), np.int32)
        self.hashes = np.array([_hash(piece) for piece in model.pieces], np.uint64)
        self.lengths = np.array([len(piece) for piece in model.pieces], np.int32)
        self.longest = int(self.lengths[ids].max())
        # Append a sentinel score for NO_PIECE, which indexes the last element.
        self.scores = np.append(model.scores, -np.inf)
        self.scores[model.unknown_id] = model.scores[ids].min() - _UNKNOWN_PENALTY
        # Hash unknown characters as an invalid code point so they never merge with another piece.
        self.hashes[model.unknown_id], self.lengths[model.unknown_id] = (
            0x200000 * _HASH_BASE % (1 << 64),
            1,
        )
        self._shifts = np.array(
            [pow(_HASH_BASE, int(n), 1 << 64) for n in self.lengths], np.uint64
        )
        self._ids = ids[np.argsort(self.hashes[ids])]
        self._keys = self.hashes[self._ids]
        if (self._keys[1:] == self._keys[:-1]).any():
            raise ValueError("two pieces of the model have the same hash")
        leading_bits = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << np.uint64(
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys[:-1], leading_bits).astype(
            np.int32
        )

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's piece id, or `NO_PIECE`. Indexing by leading bits avoids most binary searches."""
        positions = self._directory.take(
            (hashes >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        )
        unresolved = np.flatnonzero(self._keys.take(positions) < hashes)
        positions[unresolved] = np.searchsorted(self._keys[:-1], hashes[unresolved])
        return np.where(
            self._keys.take(positions) == hashes, self._ids.take(positions), NO_PIECE
        )

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.probe(self.hashes[left] * self._shifts[right] + self.hashes[right])


class _BpeMergeStates:
    """The sequence of BPE merge states that builds each piece from its characters.

    Each state holds the current first and last symbols and the score of the next merge.
    """

    def __init__(self, model: PieceModel, vocab: dict[str, int]):
        if not set("".join(vocab)) <= set(vocab):
            raise ValueError(
                "the model has pieces with characters that are no pieces themselves"
            )
        piece_scores = {piece: float(model.scores[i]) for piece, i in vocab.items()}
        states = [(model.unknown_id, model.unknown_id, -np.inf)]
        self._start = np.zeros(len(model.pieces), np.int32)
        self.reachable = {}
        for piece, piece_id in vocab.items():
            self._start[piece_id] = len(states)
            symbols = list(piece)
            while True:
                scores = [
                    piece_scores.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=-np.inf)
                states.append((vocab[symbols[0]], vocab[symbols[-1]], best_score))
                if best_score == -np.inf:
                    break
                merge_idx = scores.index(best_score)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id
        first_symbols, last_symbols, next_merge_scores = zip(*states)
        self._first = np.array(first_symbols, np.int32)
        self._last = np.array(last_symbols, np.int32)
        self._upcoming = np.array(next_merge_scores, np.float32)
        self._memo = None

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, index: _PieceIndex
    ) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as that same pair. Caches recent results."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1)
        pair_keys = left.astype(np.int64) * len(self._start) + right
        slots = (
            pair_keys.view(np.uint64) * np.uint64(_HASH_BASE)
            >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        cache_entries = self._memo[slots]
        misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        if len(misses):
            distinct_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_valid_pair = self._replay(
                *np.divmod(distinct_keys, len(self._start)), index
            )
            cache_entries[misses] = self._memo[slots[misses]] = (
                pair_keys[misses] << 1 | is_valid_pair[inverse]
            )
        return cache_entries & 1 == 1

    def _replay(
        self, left: np.ndarray, right: np.ndarray, index: _PieceIndex
    ) -> np.ndarray:
        """Replay merges best first, leftmost on ties, rejecting pairs where a cross-boundary merge wins."""
        is_valid_pair = np.ones(len(left), bool)
        rows = np.arange(len(left))
        a = self._start[left]
        b = self._start[right]
        while len(rows):
            cross_score = index.scores[index.joined(self._last[a], self._first[b])]
            left_score = self._upcoming[a]
            right_score = self._upcoming[b]
            crosses_boundary = (cross_score > left_score) & (cross_score >= right_score)
            is_valid_pair[rows[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            rows = rows[active]
            a = (a + (left_score >= right_score))[active]
            b = (b + (left_score < right_score))[active]
        return is_valid_pair


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * _HASH_BASE % (1 << 64)
    return value
