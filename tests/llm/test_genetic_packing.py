"""Test genetic bin packing with exact round trips, known optima and a best-fit decreasing baseline."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrolens.llm.byte_tokens import tokenize_bytes
from metrolens.llm.genetic_packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from metrolens.llm.island import Island
from metrolens.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    build_best_fit_manifest,
)
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, prose


@pytest.fixture(scope="module")
def vocabulary():
    return str(Path(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def get_sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            (
                capacity
                if best_fit is None
                else free_space.pop(free_space.index(best_fit))
            )
            - length
        )
    return len(free_space)


def generate_triplet_lengths(num_sequences, seed=4):
    """Generate piece lengths that exactly fill ``num_sequences`` sequences of 1,000 tokens, three per sequence."""
    rng = random.Random(seed)
    first_lengths = [rng.randint(380, 490) for _ in range(num_sequences)]
    pairs = [(first, rng.randint(250, (1000 - first) // 2)) for first in first_lengths]
    return [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]


def create_lengths_df(spark, lengths):
    return create_df(spark, enumerate(lengths), "doc_id long, length long")


def test_token_ids_match_reference_tokenizer(spark, vocabulary, encode):
    rng = random.Random(5)
    fragments = [
        *"ab Z 1.,'st \n\t\r!é\xa0\x85\u2003\u3000я中😀\x00\x1c\x7f",
        "  ",
        "<|endoftext|>",
        "'ll",
        "Ġ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)],
    ]
    tokenized = tokenize_bytes(
        create_df(spark, enumerate(texts)).withColumn("Tokens", F.lit(1)), vocabulary, 0
    )
    assert_rows(
        tokenized, [(doc_id, text, encode(text)) for doc_id, text in enumerate(texts)]
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_bytes(
            create_df(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)),
            0,
        )


def test_manifest_covers_all_documents_with_minimum_sequence_count(
    spark, sample_dir, encode
):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_bytes = encode(doc["text"])
        for piece, end in enumerate(sorted(range(len(token_bytes) // 4, 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_bytes[4 * start : 4 * end]),
                )
            )
    manifest = build_best_fit_manifest(spark, sample_dir)
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert manifest.dtypes == [
        (name, "int" if name == "piece" else "bigint") for name in columns
    ]
    assert_rows(manifest.drop("sequence_id", "offset"), expected)
    sequence_lengths = get_sequence_lengths(manifest.collect(), 2048)
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 2048)


def test_edge_case_long_and_duplicate_documents_round_trip(spark, vocabulary, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(prose(random.Random(6), 40_000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(99, "again")] * 40]
    docs = create_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("Piece", "offset", "serial", "end")}
    )
    pieces = chunk_documents(tokenize_bytes(docs, vocabulary, 0).drop("text"), 64)
    packed = pack_pieces(
        pieces.withColumn("notes", F.create_map(F.lit(1), F.lit(2))),
        64,
        EvolutionConfig(island_pieces=16),
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    reconstructed = defaultdict(bytes)
    for piece in (packed_rows := packed.orderBy("start").collect()):
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert (piece.serial, piece.end) == ("mine", "mine") and (
            piece.piece == 0 or piece.length == 64
        )
        reconstructed[piece.doc_id] += sequence.tokens[4 * piece.offset :][
            : 4 * piece.length
        ]
    assert reconstructed == {
        doc_id: encode(text) * rows.count((doc_id, text)) for doc_id, text in rows
    }
    assert sorted(get_sequence_lengths(packed_rows, 64)) == sorted(
        row.length for row in sequences.values()
    )


def test_evolution_beats_best_fit_and_is_independent_of_partitioning(spark):
    lengths = generate_triplet_lengths(400)
    config = EvolutionConfig(island_pieces=300)
    packed = pack_pieces(create_lengths_df(spark, lengths), 1000, config).collect()
    assert (
        len(get_sequence_lengths(packed, 1000)) <= 404
        and best_fit_decreasing(lengths, 1000) > 450
    )
    assert_rows(
        pack_pieces(create_lengths_df(spark, lengths).repartition(3), 1000, config),
        packed,
    )


def test_migration_alone_propagates_elite_across_islands(spark):
    def count_sequences(epochs):
        config = EvolutionConfig(
            island_pieces=180, population=2, generations=0, epochs=epochs
        )
        return len(
            get_sequence_lengths(
                pack_pieces(
                    create_lengths_df(spark, generate_triplet_lengths(60) * 6),
                    1000,
                    config,
                ).collect(),
                1000,
            )
        )

    assert count_sequences(epochs=6) < count_sequences(epochs=1)


def test_crossover_injects_whole_bins_and_reinserts_displaced_pieces_by_best_fit():
    island = Island(np.array([6, 5, 5, 4, 3, 3]), 10, 2, np.random.default_rng(0))
    child = island.crossover(
        receiver=np.array([0, 1, 1, 2, 0, 2]), donor=np.array([0, 1, 2, 0, 1, 2])
    )
    assert sorted(np.flatnonzero(child == bin_id).tolist() for bin_id in range(3)) == [
        [0, 3],
        [1, 2],
        [4, 5],
    ]


def test_repairs_migrant_with_overflowing_bins():
    island = Island(np.array([7, 5, 5, 4, 3]), 10, 2, np.random.default_rng(0))
    island.welcome(np.array([0, 1, 1, 0]))
    assert sorted(np.bincount(island.packings[0], [7, 5, 5, 4, 3])) == [4, 10, 10]


def test_repacks_leftovers_when_equal_length_pieces_span_islands(spark):
    sequence_lengths = get_sequence_lengths(
        pack_pieces(
            create_lengths_df(spark, [10] * 2100),
            100,
            EvolutionConfig(island_pieces=105),
        ).collect(),
        100,
    )
    assert sequence_lengths == [100] * 210


def test_invalid_piece_lengths_and_empty_input(spark):
    packed = pack_pieces(create_lengths_df(spark, [None, 0, 11, 10]), 10)
    assert_rows(
        packed.drop("doc_id"),
        [(None, None, None), (0, None, None), (11, None, None), (10, 0, 0)],
    )
    empty_pieces = chunk_documents(
        create_df(spark, [(1, None), (2, b"")], "doc_id long, tokens binary")
    )
    assert assemble_sequences(pack_pieces(empty_pieces)).collect() == []
