"""Per-task tokenization cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metrolens.llm.support.arrays import lengths_to_offsets

MAX_CACHE_BYTES = 32 << 20


class WordCache:
    """Cache of token ids by word. When full, it evicts the newer half, since common words tend to be seen first."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        words: pa.Array,
        word_counts: np.ndarray,
        encode_misses: Callable[[pa.Array], pa.ListArray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``words``, grouped into texts by ``word_counts``. Return flat token ids and counts per text."""
        dict_encoded = words.dictionary_encode()
        # Look up cached words in the batch's dictionary, so the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays(
            [self._words, new_words := dict_encoded.dictionary.take(misses)]
        )
        self._ids = pa.concat_arrays([self._ids, encode_misses(new_words)])
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return token_ids.flatten().to_numpy(), np.diff(
            token_ids.offsets.to_numpy()[lengths_to_offsets(word_counts)]
        )
