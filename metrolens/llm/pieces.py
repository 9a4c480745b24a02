"""SentencePiece encoding and decoding of text columns.

The ``sentencepiece`` package is used only to load the model file and apply its normalization rules. Segmentation
uses the automaton-driven Viterbi search in ``piece_lattice`` and runs once per distinct word in each task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from metrolens.llm.piece_lattice import UNKNOWN, PieceLattice
from metrolens.llm.support.arrays import (
    as_lists,
    run_start_mask,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    lengths_to_row_indices,
    unpack_binary,
)
from metrolens.llm.support.frames import Kernel, column, with_kernel_columns
from metrolens.llm.support.word_cache import WordCache

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_MARK = " \N{DOUBLE QUESTION MARK} "


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with the ``ids`` and ``scores`` of its normal pieces and, optionally, 256 byte-fallback ids.

    Scores are log-probabilities, or BPE merge ranks if ``by_merges``. Without a ``normalizer``, spaces are replaced
    with the space marker and one marker is prepended. Unlisted ids are control ids and decode to an empty string.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    unknown_id: int = 0
    byte_ids: Sequence[int] = ()
    by_merges: bool = False
    normalizer: SentencePieceProcessor | None = None

    def normalize(self, text: str) -> str:
        """Normalize text to the form used by the vocabulary."""
        return (
            self.normalizer.normalize(text)
            if self.normalizer
            else f" {text}".replace(" ", SPACE_MARK)
        )


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model file. The file only needs to be accessible on the driver.

    A model whose scores are all integers is treated as BPE. User-defined symbols are treated like any other piece.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    all_ids = range(model.get_piece_size())
    ids = {
        model.id_to_piece(piece_id): piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_checks)
    }
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
    byte_ids = sorted(filter(model.is_byte, all_ids), key=model.id_to_piece)
    return PieceModel(
        ids,
        scores,
        model.unk_id(),
        byte_ids,
        all(map(float.is_integer, scores.values())),
        model,
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``piece_ids`` for each full text and, with ``verify``, a ``round_trip`` flag for lossless decoding.

    Out-of-vocabulary characters use byte fallback if available, or else one unknown id per consecutive run. Null text
    yields null and empty text an empty array. Rows are encoded independently without a shuffle, so duplicate rows and
    other columns are preserved. Existing columns with the output names are replaced. Score ties are broken in favour
    of the longer last piece. Empty input yields an empty result.
    """

    def make_kernel() -> Kernel:
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def kernel(texts: pa.Array) -> dict[str, pa.Array]:
            ids = encoder.encode(texts)
            return {"piece_ids": ids} | (
                {"round_trip": pc.equal(decoder.decode(ids), texts)} if verify else {}
            )

        return kernel

    schema = "piece_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_kernel_columns(
        docs, column(text_col).cast("string"), make_kernel, schema
    )


def decode_pieces(
    encoded: DataFrame, model: PieceModel, *, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each array of ids into a ``decoded`` text column, replacing any existing column of that name.

    A null array yields null and an empty array an empty string. Null and out-of-vocabulary ids are treated as the
    unknown id, and invalid UTF-8 bytes become U+FFFD. As in SentencePiece, a space marker in the original text decodes
    to a space. All rows, including duplicates, and other columns are preserved. Empty input yields an empty result.
    """

    def make_kernel() -> Kernel:
        decoder = _Decoder(model)
        return lambda ids: {"decoded": decoder.decode(ids)}

    return with_kernel_columns(
        encoded, column(ids_col).try_cast("array<int>"), make_kernel, "decoded string"
    )


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model, self._cache = model, WordCache()
        self._lattice = PieceLattice(model.ids, model.scores, model.by_merges)
        self._has_phrases = any(
            map(re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search, model.ids)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, sizes = unpack_binary(
            pa.array(
                [
                    self._model.normalize(text) if text else ""
                    for text in texts.to_pylist()
                ]
            )
        )
        is_word_start = (
            np.zeros(len(data), bool) if self._has_phrases else self._first_marks(data)
        )
        is_word_start[lengths_to_offsets(sizes[sizes > 0])[:-1]] = True
        words = pack_binary(
            data, np.diff(np.flatnonzero(is_word_start), append=len(data))
        )
        return as_lists(
            *self._cache.encode(
                words, row_sums(is_word_start, sizes), self._encode_words
            ),
            texts.is_null(),
        )

    @staticmethod
    def _first_marks(data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a run of space markers starts."""
        marker = SPACE_MARK.encode()
        is_marker = np.logical_and.reduce(
            [np.roll(data, -offset) == byte for offset, byte in enumerate(marker)]
        )
        return is_marker & ~np.roll(is_marker, len(marker))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, sizes = unpack_binary(words)
        is_lead_byte = (data & 0xC0) != 0x80
        lengths = row_sums(is_lead_byte, sizes)
        pieces = self._lattice.cut(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"), lengths
        )
        if self._model.byte_ids:
            pieces = pieces[np.cumsum(is_lead_byte) - 1]
            emit_mask = (pieces == UNKNOWN) | (is_lead_byte & (pieces >= 0))
            fallback = np.take(self._model.byte_ids, data)
            counts = row_sums(emit_mask, sizes)
        else:
            emit_mask = (pieces >= 0) | (
                (pieces == UNKNOWN)
                & (
                    run_start_mask(pieces)
                    | run_start_mask(lengths_to_row_indices(lengths))
                )
            )
            fallback = self._model.unknown_id
            counts = row_sums(emit_mask, lengths)
        return as_lists(
            np.where(pieces == UNKNOWN, fallback, pieces)[emit_mask].astype(np.int32),
            counts,
        )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in model.ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
        }
        surfaces[model.unknown_id] = UNKNOWN_MARK.encode()
        vocab_size = (
            model.normalizer.get_piece_size() if model.normalizer else max(surfaces) + 1
        )
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(vocab_size)]
        )
        self._unknown_id = model.unknown_id
        self._added_space = " " if model.normalize("a").startswith(SPACE_MARK) else ""

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = pc.binary_join(
            as_lists(self._surfaces.take(valid_ids), counts, id_lists.is_null()), b""
        ).to_pylist()
        texts = [
            text and text.decode(errors="replace").removeprefix(self._added_space)
            for text in texts
        ]
        return pa.array(texts, pa.string())
