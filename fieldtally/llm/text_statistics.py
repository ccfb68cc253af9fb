"""Vectorized word, line and hashed n-gram statistics for a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldtally.llm.batches import buffer_to_texts, texts_to_buffer, splitmix64_finalize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACES = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")
PUNCTUATION = list(string.punctuation.encode())

# Byte class lookup tables. A run is a maximal span of bytes with the same nonzero class.
_WORD_KINDS = np.isin(np.arange(256), _SPACES, invert=True).astype(np.uint8)
_TOKEN_KINDS = _WORD_KINDS + np.isin(np.arange(256), PUNCTUATION).astype(np.uint8)
_LINE_KINDS = (np.arange(256) != ord("\n")).astype(np.uint8)


@dataclass(frozen=True)
class _Runs:
    """Dictionary-encoded runs of all texts, in order. ``owners`` holds each run's text index."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


class TextBatch:
    """One chunk of a batch of texts, as split by `parts`. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        self.size = len(texts)
        self._data, self._offsets = texts_to_buffer(texts)

    def measures(self) -> dict[str, np.ndarray]:
        """Compute the `MEASURES` for each text."""
        words = self._runs(_WORD_KINDS)
        n_excluded_bytes = self.count_bytes([*_SPACES, *range(0x80, 0xC0)])
        return {
            "n_words": self.total(words.owners),
            "word_chars": np.diff(self._offsets) - n_excluded_bytes,
            "n_symbols": self.count_bytes(_SYMBOLS),
            "n_dup_lines": self._repeated_lines(),
            "n_repeat_words": self.total(
                words.owners[_repeated_trigram_mask(words, self.size)]
            ),
        }

    def hashed_ngrams(
        self, n_buckets: int, longest: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every n-gram. Punctuation is tokenized separately."""
        tokens = self._runs(_TOKEN_KINDS)
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens.distinct.to_numpy(False)), np.uint64
        )
        ngrams = unigrams = digests[tokens.codes]
        text_indices, hashes = [tokens.owners], [unigrams]
        for shift in range(1, longest):
            ngrams = splitmix64_finalize(ngrams[:-1]) + unigrams[shift:]
            within_text = tokens.owners[:-shift] == tokens.owners[shift:]
            text_indices.append(tokens.owners[shift:][within_text])
            hashes.append(ngrams[within_text])
        return np.concatenate(text_indices), (
            np.concatenate(hashes) % np.uint64(n_buckets)
        ).view(np.int64)

    def count_bytes(self, byte_values: list[int]) -> np.ndarray:
        """Count the bytes in each text that match any of ``byte_values``."""
        positions = np.flatnonzero(
            self._translate(np.isin(np.arange(256), byte_values)).view(bool)
        )
        return np.diff(np.searchsorted(positions, self._offsets))

    def total(
        self, text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count items per text, or sum their ``values`` if given."""
        return np.bincount(text_indices, values, minlength=self.size)

    def _translate(self, table: np.ndarray) -> np.ndarray:
        return np.frombuffer(self._data.tobytes().translate(table.tobytes()), np.uint8)

    def _runs(self, class_table: np.ndarray) -> _Runs:
        byte_classes = self._translate(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self._offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_run = byte_classes[boundaries[:-1]] != 0
        runs = (
            buffer_to_texts(self._data, boundaries).filter(is_run).dictionary_encode()
        )
        runs_per_text = np.diff(np.searchsorted(boundaries[:-1][is_run], self._offsets))
        codes = runs.indices.to_numpy().astype(np.int64)
        return _Runs(
            np.repeat(np.arange(self.size), runs_per_text), codes, runs.dictionary
        )

    def _repeated_lines(self) -> np.ndarray:
        lines = self._runs(_LINE_KINDS)
        has_word = pc.match_substring_regex(lines.distinct, r"[^ \t-\r]").to_numpy(
            False
        )[lines.codes]
        text_indices = lines.owners[has_word]
        distinct_keys = np.unique(lines.codes[has_word] * self.size + text_indices)
        return self.total(text_indices) - self.total(distinct_keys % self.size)


def _repeated_trigram_mask(words: _Runs, n_texts: int) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    codes = words.codes
    text_indices = words.owners
    n_codes = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_keys = codes[starts] * n_codes + codes[starts + 1]
    if n_codes**3 * n_texts >= 1 << 63:
        bigram_keys = np.unique(bigram_keys, return_inverse=True)[1]
    trigram_keys = (bigram_keys * n_codes + codes[starts + 2]) * n_texts + text_indices[
        starts
    ]
    order = np.argsort(trigram_keys)
    duplicates = np.flatnonzero(np.diff(trigram_keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
