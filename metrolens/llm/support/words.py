"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from metrolens.llm.support.arrays import lengths_to_offsets, pack_binary, unpack_binary

_SPACE, _TAB, _RETURN = b" \t\r"
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class WordIndex:
    """Index of words split on ASCII whitespace and numbered consecutively across texts. Null texts have no words.

    ``counts`` holds each text's word count and ``firsts`` the index of its first word.
    ``spelled`` holds every word followed by one space.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        data, self._sizes = unpack_binary(texts)
        self._data = np.insert(data, np.cumsum(self._sizes), _SPACE)
        self._bounds = lengths_to_offsets(self._sizes + 1)
        word_mask = (self._data != _SPACE) & (
            (self._data < _TAB) | (self._data > _RETURN)
        )
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False)).astype(np.int32)
        self._starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        word_offsets = np.searchsorted(self._starts, self._bounds)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

        word_mask[ends] = True
        widths = ends - self._starts + 1
        self._spaced = self._data[word_mask]
        self._offsets = lengths_to_offsets(widths)
        self._spaced[self._offsets[1:] - 1] = _SPACE
        self.spelled = pack_binary(self._spaced, widths)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word span, in constant time per span."""
        dict_encoded = self.spelled.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(False)),
            np.uint64,
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.multiply(
            word_hashes[dict_encoded.indices.to_numpy()],
            self._powers(_HASH_BASE),
            out=prefix_sums[1:],
        )
        hashes = np.cumsum(prefix_sums, out=prefix_sums)[starts + lengths]
        hashes -= prefix_sums[starts]
        hashes *= self._powers(_HASH_BASE_INVERSE)[starts]
        return hashes

    def digests(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Compute a 128-bit digest of each word span's whitespace-normalized text."""
        text = memoryview(self._spaced)
        spans = zip(
            self._offsets[starts].tolist(),
            self._offsets[starts + lengths].tolist(),
            strict=True,
        )
        return pa.array(
            [xxhash.xxh3_128_digest(text[start:end]) for start, end in spans],
            pa.binary(),
        )

    def matching(
        self, text_index: int, pattern: re.Pattern[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield the half-open range of word indices overlapped by each match of ``pattern`` in one text."""
        start = self._bounds[text_index]
        end = self._bounds[text_index + 1] - 1
        word_starts = (
            self._starts[self.firsts[text_index] :][: self.counts[text_index]] - start
        )
        for match in pattern.finditer(self._data[start:end].tobytes()):
            first, last = np.searchsorted(
                word_starts, [match.start(), match.end() - 1], side="right"
            )
            yield self.firsts[text_index] + max(first - 1, 0), self.firsts[
                text_index
            ] + last

    def texts_without(self, removed: np.ndarray) -> pa.Array:
        """Return the texts without the masked words and their trailing whitespace, preserving all other bytes."""
        text_ends = self._bounds[1:] - 1
        word_indices = np.flatnonzero(removed)
        text_indices = self.text_of(word_indices)
        starts = self._starts[word_indices]
        stops = np.minimum(
            np.append(self._starts, np.int32(len(self._data)))[word_indices + 1],
            text_ends[text_indices],
        )
        deltas = np.zeros(len(self._data), np.int8)
        deltas[starts] += 1
        deltas[stops] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[text_ends] = False
        removed_bytes = np.bincount(
            text_indices, stops - starts, len(text_ends)
        ).astype(np.int64)
        return pack_binary(self._data[keep_mask], self._sizes - removed_bytes).cast(
            pa.string()
        )

    def _powers(self, base: int) -> np.ndarray:
        powers = np.full(len(self), base, np.uint64)
        return np.cumprod(powers, out=powers)
