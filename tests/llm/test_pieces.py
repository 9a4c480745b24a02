"""Test SentencePiece encoding against the reference encoder, optimal segmentation and round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from metrolens.llm.pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.comparing import assert_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, create_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


def test_bpe_model_matches_reference_ids_and_round_trips(spark, model):
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices("aeinst  -=.\n0é中😀\U000e0041", k=rng.randrange(400)))
        for _ in range(200)
    ]
    long_texts = [
        "a" * 30_001,
        " " * 99,
        "".join(rng.choices("abcdeXYZ01+/", k=20_000)),
        "Some longer words. " * 40_000,
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *long_texts, "<s> </s> <unk> <0x41>"]
    decoded_df = decode_pieces(
        encode_pieces(create_df(spark, enumerate(texts)), model, verify=True), model
    )
    for row in decoded_df.collect():
        assert row.piece_ids == (
            None if row.text is None else model.normalizer.encode(row.text)
        )
        assert row.decoded == row.text and row.round_trip in (True, None)


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(10)
    pieces = sorted(
        {"▁", "a", "b", "▁a"}
        | {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    texts = ["".join(rng.choices("aaabbb ", k=30)) for _ in range(60)] + [
        "".join(rng.choices("ab", k=500))
    ]
    model = PieceModel(
        {piece: piece_id for piece_id, piece in enumerate(pieces, 1)}, scores
    )
    for row in encode_pieces(
        create_df(spark, enumerate(texts)), model, verify=True
    ).collect():
        text, best_scores = model.normalize(row.text), [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[end - len(piece)] + scores[piece]
                    for piece in pieces
                    if text.endswith(piece, 0, end)
                )
            )
        assert row.round_trip and sum(
            scores[pieces[piece_id - 1]] for piece_id in row.piece_ids
        ) == pytest.approx(best_scores[-1])


def test_handles_ties_multiword_pieces_and_consecutive_unknown_characters(spark):
    scores = {"▁": -1.5, "a": -1.5, "aa": -1.5, "b▁b": -1.5}
    model = PieceModel(
        {piece: piece_id for piece_id, piece in enumerate(scores, 1)}, scores
    )
    encoded_df = encode_pieces(
        create_df(spark, enumerate(["aaa", "a??a", "b b"])), model
    )
    assert_rows(encoded_df.drop("text"), enumerate([[1, 2, 3], [1, 2, 0, 2], [1, 4]]))


def test_handles_duplicate_rows_column_collisions_and_special_or_invalid_ids(
    spark, model
):
    docs_df = create_df(
        spark,
        [(None, "the", "old", 1)] * 2,
        f"{DOCUMENT_SCHEMA}, piece_ids string, computed int",
    )
    assert_rows(encode_pieces(docs_df, model), [(None, "the", 1, [272])] * 2)
    id_sequences = [[], [1, 272, 2], [272, None, -5, 10**6], [model.byte_ids[0xC3]]]
    decoded_df = decode_pieces(
        create_df(spark, enumerate(id_sequences), "doc_id long, piece_ids array<long>"),
        model,
    )
    assert_rows(
        decoded_df.drop("piece_ids"), enumerate(["", "the", "the" + " ⁇ " * 3, "�"])
    )


def test_handles_empty_input_and_empty_text(spark, model):
    assert decode_pieces(encode_pieces(create_df(spark, []), model), model).count() == 0
    assert_rows(
        encode_pieces(create_df(spark, [(1, "")]), model, verify=True),
        [(1, "", [], True)],
    )
