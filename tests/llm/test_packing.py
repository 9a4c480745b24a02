"""Test tokenization against the reference tokenizer's full-text encoding, and packing by reassembling the pieces."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from metrolens.llm.packing import bucket_sequences, decompose, write_buckets
from metrolens.llm.tokens import tokenize
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df

TOKENIZED_SCHEMA = "doc_id long, tokens binary"


def serialize_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_tokens_match_full_text_encoding(spark, name, by_word):
    rng = random.Random(12)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    fragments = [
        *map(chr, range(1, 256)),
        *"  ..,,\n",
        "'s",
        "ΟΣ",
        "İ",
        "é",
        " ",
        "中",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments + [" The", "ing "] * 60, k=300))
        for _ in range(100)
    ]
    texts += [*EDGE_CASE_TEXTS, "Many Words, again. " * 30_000, "xyz" * 20_000]
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    tokens = tokenize(
        create_df(spark, enumerate(texts)), path, 2, by_word=by_word
    ).drop("text")
    assert_rows(
        tokens,
        enumerate(serialize_token_ids([*encoding.ids, 2]) for encoding in encodings),
    )


def test_piece_lengths_match_binary_decomposition(spark):
    sizes = [*range(70), 100_003]
    pieces = decompose(
        create_df(
            spark,
            [(size, serialize_token_ids(range(size))) for size in sizes],
            TOKENIZED_SCHEMA,
        ),
        16,
    ).collect()
    for size in sizes:
        doc_pieces = sorted(piece for piece in pieces if piece.doc_id == size)
        assert [piece.length for piece in doc_pieces] == [16] * (size // 16) + [
            bit for bit in (8, 4, 2, 1) if size & bit
        ]
        assert all(
            piece.tokens
            == serialize_token_ids(range(piece.start, piece.start + piece.length))
            for piece in doc_pieces
        )
        assert b"".join(piece.tokens for piece in doc_pieces) == serialize_token_ids(
            range(size)
        )


def test_batches_have_uniform_sequence_length_and_are_independent_of_partitioning(
    spark, output_dir
):
    pieces = decompose(
        create_df(
            spark,
            [(size, serialize_token_ids(range(size))) for size in range(100)],
            TOKENIZED_SCHEMA,
        ),
        16,
    )
    sequences = bucket_sequences(pieces, 32, lanes=3)
    rows = sequences.collect()
    batch_sizes = Counter((row.batch_id, row.length) for row in rows)
    partial_batch_counts = Counter(
        length for (_, length), count in batch_sizes.items() if count * length != 32
    )
    assert len({row.sequence_id for row in rows}) == len(rows) == pieces.count()
    assert (
        len({batch_id for batch_id, _ in batch_sizes}) == len(batch_sizes)
        and max(partial_batch_counts.values()) <= 3
    )
    assert_rows(bucket_sequences(pieces.repartition(5), 32, lanes=3), rows)
    write_buckets(sequences, output_dir)
    assert_rows(spark.read.parquet(output_dir).select(*sequences.columns), rows)


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, serialize_token_ids([5]), "x"),
        (1, None, "x"),
        (2, serialize_token_ids([6, 7]), None),
        (2, serialize_token_ids([6, 7]), None),
    ]
    sequences = bucket_sequences(
        decompose(create_df(spark, rows, f"{TOKENIZED_SCHEMA}, length string"))
    )
    assert_rows(sequences.select("doc_id", "length"), [(None, 1), (2, 2), (2, 2)])
    assert sequences.select("sequence_id").distinct().count() == 3


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark):
    assert (
        bucket_sequences(decompose(create_df(spark, [], TOKENIZED_SCHEMA))).count() == 0
    )
    with pytest.raises(ValueError, match="power of two"):
        decompose(create_df(spark, [], TOKENIZED_SCHEMA), 1000)
