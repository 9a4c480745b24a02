"""Tokenize text columns using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from metrolens.llm.support.arrays import as_lists, pack_binary, unpack_binary
from metrolens.llm.support.frames import column, with_kernel_columns
from metrolens.llm.support.word_cache import WordCache
from metrolens.llm.support.words import WordIndex

TOKEN_BYTES = 4
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Add a ``tokens`` column with each text's untruncated token IDs plus ``end_id``, packed as little-endian uint32.

    Set ``by_word`` if the tokenizer discards whitespace. It produces the same IDs but encodes each distinct word only
    once per task. The tokenizer file is read on the driver only. Null text is treated as empty. All rows (including
    duplicates) and other columns are preserved; an existing ``tokens`` column is overwritten. Empty input returns
    an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    text_expr = column(text_col).cast("string")
    return with_kernel_columns(
        docs,
        text_expr,
        lambda: _Encoder(tokenizer_json, end_id, by_word).encode,
        "tokens binary",
    )


class _Encoder:
    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordCache()
        self._stems = WordCache()
        self._spellings = _build_normalization_table(self._tokenizer) if by_word else {}

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        if self._by_word:
            words = WordIndex(texts)
            ids, counts = self._words.encode(
                words.spelled, words.counts, self._encode_words
            )
        else:
            id_lists = self._encode_texts(texts.fill_null(""))
            ids = id_lists.flatten().to_numpy()
            counts = id_lists.value_lengths().to_numpy()
        return {
            "tokens": pack_binary(
                np.insert(ids.astype("<u4"), np.cumsum(counts), self._end_id),
                counts + 1,
            )
        }

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_numpy(False)
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting simple ones into a lowercase stem and punctuation so variants share a cache entry."""
        words = words.cast(pa.string())
        if not self._spellings:
            return self._encode_texts(words)
        is_simple = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]? $"
        ).to_numpy(False)
        simple_words = pc.utf8_lower(pc.ascii_rtrim(words.filter(is_simple), " "))
        (data, sizes), stem_sizes = (
            unpack_binary(simple_words),
            pc.binary_length(pc.ascii_rtrim(simple_words, _PUNCTUATION)).to_numpy(),
        )
        parts = pack_binary(
            data, np.stack([stem_sizes, sizes - stem_sizes], axis=1).ravel()
        )
        encoded = as_lists(
            *self._stems.encode(
                parts, np.full(len(simple_words), 2), self._encode_stems
            )
        )
        combined = pa.concat_arrays(
            [encoded, self._encode_texts(words.filter(~is_simple))]
        )
        return combined.take(
            np.where(
                is_simple,
                np.cumsum(is_simple),
                len(simple_words) + np.cumsum(~is_simple),
            )
            - 1
        )

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems directly with the tokenizer's model, skipping the preprocessing that dominates runtime."""
        tokenize_stem = self._tokenizer.model.tokenize
        normalization_table = self._spellings
        ids = []
        offsets = [0]
        for stem in stems.cast(pa.string()).to_numpy(False):
            ids += [
                token.id for token in tokenize_stem(stem.translate(normalization_table))
            ]
            offsets.append(len(ids))
        return as_lists(np.array(ids, np.int32), np.diff(offsets))


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin-1 letter and supported punctuation mark to its normalized, pre-tokenized form.

    Returns an empty dict unless the tokenizer is case-insensitive, normalizes words character by character, and
    splits off trailing punctuation.
    """

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not tokenizer.pre_tokenizer or any(
        set(token) <= {*_LETTERS, *_PUNCTUATION} for token in added_tokens
    ):
        return {}
    table = {ord(char): "".join(preprocess(char)) for char in _LETTERS + _PUNCTUATION}
    test_word = _LETTERS + _LETTERS[::-1]
    stem = test_word.lower().translate(table)
    return (
        table
        if all(
            preprocess(test_word + punct) == [stem, table[ord(punct)]]
            for punct in _PUNCTUATION
        )
        else {}
    )
