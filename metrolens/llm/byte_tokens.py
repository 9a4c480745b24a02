"""Token ids from a byte-level vocabulary of the ``tokenizers`` package, with each distinct word encoded once."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from metrolens.llm.support.arrays import (
    as_lists,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from metrolens.llm.support.frames import column, with_kernel_columns
from metrolens.llm.support.word_cache import WordCache

_WORDS_PER_CALL = 256
# The letter that stands for a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"


def tokenize_bytes(
    docs: DataFrame, tokenizer_path: str, end_id: int, *, text_col: str = "text"
) -> DataFrame:
    """Add ``tokens``: the ids of each whole text and then ``end_id``, as little-endian unsigned 32-bit integers.

    They are those of the package's ``encode`` without special tokens added. Only this process needs to see the file.
    A null text counts as empty, and a text of any length is encoded whole. Every row stays, repeated or not, with
    its other columns, of which one named ``tokens`` is replaced. No rows give no rows.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _supports_word_level_encoding(json.loads(definition)):
        raise ValueError(
            f"{tokenizer_path} is no plain byte-level vocabulary; use tokenize() for it."
        )
    source = column(text_col).cast("string")
    return with_kernel_columns(
        docs, source, lambda: _Encoder(definition, end_id).encode, "tokens binary"
    )


def _supports_word_level_encoding(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    _, words = _words(pa.array([token["content"] for token in added], pa.string()))
    return (
        [splitter.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and not definition["normalizer"]
        and not any(
            definition["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["content"].strip().isalpha()
            for token in added
        )
        and all(words == 1)
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts, cut only where the byte-level pattern always cuts, and the number of parts of each.

    That is before white space that follows a visible character of one or two bytes, and between a letter and a mark.
    """
    data, sizes = unpack_binary(texts)
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    letter = (data >= ord("a")) & (data <= ord("z"))
    blank, mark = ((data == one) | (data == other) for one, other in (b" \n", b".,"))
    begins = np.zeros(len(data) + 1, bool)
    bounds = lengths_to_offsets(sizes)
    begins[1:-1] = (blank[1:] & visible[:-1]) | (mark[1:] & letter[:-1])
    begins[bounds] = True
    starts = np.flatnonzero(begins)
    return pack_binary(data, np.diff(starts)), np.diff(np.searchsorted(starts, bounds))


class _Encoder:
    def __init__(self, definition: str, end_id: int) -> None:
        # Every core runs a task of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._cache = WordCache()
        self._whole.no_truncation()
        self._whole.no_padding()
        self._merges_only = Tokenizer(self._whole.model)
        vocabulary = self._whole.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for number, token in self._whole.get_added_tokens_decoder().items():
            self._token_bytes[number] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids, counts = self._cache.encode(*_words(texts), self._encode_new)
        return {
            "tokens": pack_binary(
                np.insert(ids.astype("<u4"), np.cumsum(counts), self._end_id),
                counts + 1,
            )
        }

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Plain words go straight to the merges, as the steps before those take half of the time."""
        sizes, is_plain = pc.binary_length(words).to_numpy(), pc.match_substring_regex(
            words, r"\A ?[A-Za-z]+\z"
        )
        plain = pc.replace_substring(
            words.filter(is_plain).cast(pa.string()), " ", _BYTE_LEVEL_SPACE
        )
        is_plain = is_plain.to_numpy(False)
        others = [
            word.decode(errors="replace")
            for word in words.filter(~is_plain).to_numpy(False)
        ]
        both = [
            self._encode_each(
                self._merges_only, plain.to_numpy(False).tolist(), sizes[is_plain]
            ),
            self._encode_each(
                self._whole,
                others,
                np.array([len(word.encode()) for word in others], np.int64),
            ),
        ]
        places = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays(both).take(places)

    def _encode_each(
        self, tokenizer: Tokenizer, words: list[str], sizes: np.ndarray
    ) -> pa.ListArray:
        """Many words share a call, and their ids are told apart again by the bytes that they stand for."""
        calls = (
            [words[start : start + _WORDS_PER_CALL]]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            tokenizer.encode_batch_fast(
                call, is_pretokenized=True, add_special_tokens=False
            )
            for call in calls
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encoded), np.int32
        )
        return as_lists(
            ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]),
                    lengths_to_offsets(sizes),
                )
            ),
        )
