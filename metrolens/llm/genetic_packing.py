"""Pack whole documents into as few training sequences as possible with an island-model grouping genetic algorithm.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than a sequence are
split. Pieces shorter than a sequence are sorted by length and distributed round-robin across islands. This bounds
island size even when lengths are skewed, and gives all islands nearly the same length distribution. A packing evolved
on one island therefore also suits the next, to which it migrates after each epoch. Islands process only lengths,
never tokens.

The fitness function concentrates each island's free space in one sequence. A final pass pools and repacks those
sequences.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.island import Island
from metrolens.llm.support.arrays import run_start_mask, lengths_to_offsets
from metrolens.llm.support.frames import (
    column,
    columns_except,
    get_shuffle_partitions,
    unique_column_name,
)
from metrolens.llm.support.numbering import with_global_index
from metrolens.llm.tokens import TOKEN_BYTES
from metrolens.runtime import materialize

# Island state is serialized between epochs: one row for its lengths, one per packing, and one for the incoming elite.
_ISLAND_SCHEMA = "island long, role string, content binary"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island holds up to ``island_pieces`` and runs ``generations`` per epoch."""

    island_pieces: int = 4096
    population: int = 6
    generations: int = 25
    epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.island_pieces, self.population, self.epochs) < 1
            or min(self.generations, self.seed) < 0
        ):
            raise ValueError(
                "sizes and epochs must be at least 1, and generations and seed at least 0"
            )


def chunk_documents(
    tokenized_df: DataFrame, capacity: int = 2048, *, tokens_col: str = "tokens"
) -> DataFrame:
    """Split documents into one row per zero-indexed ``piece``, with its ``start``, ``length`` and ``tokens``.

    Documents of up to ``capacity`` tokens are not split. Longer ones, of any length, are split into full pieces with
    any remainder in the first piece. Null or empty tokens produce no rows, although a tokenizer emits an end token
    even for null text. Rows are split independently, including duplicates. Other columns pass through, and columns
    that share a name with an output column are replaced.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    passthrough_cols = columns_except(
        tokenized_df, tokens_col, "tokens", "piece", "start", "length"
    )
    docs_df = tokenized_df.select(
        *passthrough_cols, column(tokens_col).alias("tokens")
    ).filter(F.length("tokens") >= TOKEN_BYTES)
    num_tokens = F.expr(f"length(tokens) DIV {TOKEN_BYTES}")
    end_col = unique_column_name(docs_df, "end")
    end_offsets = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)
    )
    pieces_df = docs_df.select("*", F.posexplode(end_offsets).alias("piece", end_col))
    length = F.least(F.col(end_col), F.lit(capacity))
    start = F.col(end_col) - length
    tokens = F.substr(
        "tokens", start.cast("int") * TOKEN_BYTES + 1, length.cast("int") * TOKEN_BYTES
    )
    return pieces_df.select(
        *passthrough_cols,
        "piece",
        start.alias("start"),
        length.alias("length"),
        tokens.alias("tokens"),
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that no sequence exceeds ``capacity``.

    Pieces are laid out contiguously from offset 0. Sequence ids are not consecutive and depend only on the rows and
    ``config``, not on partitioning. Duplicate rows are separate pieces, and ties in ``length`` are broken by row hash.
    Pieces whose length is null, non-positive or above the capacity get nulls. Other columns pass through, including
    nulls, and columns that share a name with an output column are replaced. Empty input returns an empty DataFrame.
    """
    row_id_col = unique_column_name(pieces_df, "serial")
    passthrough_cols = columns_except(pieces_df, "sequence_id", "offset")
    indexed_df = materialize(
        pieces_df.select(
            *passthrough_cols, F.monotonically_increasing_id().alias(row_id_col)
        )
    )
    hashable_cols = [
        column(name)
        for name, dtype in indexed_df.drop(row_id_col).dtypes
        if "map<" not in dtype
    ]
    projected_df = indexed_df.select(
        row_id_col,
        F.col("length").cast("long"),
        F.xxhash64(F.lit(config.seed), *hashable_cols),
    )
    items_df = projected_df.toDF("serial", "length", "draw").filter(
        F.col("length").between(1, capacity)
    )

    packed_df = _assign_placements(items_df, capacity, config)
    pooled_df = packed_df.filter("is_pooled")
    id_offset, num_pooled_sequences = packed_df.agg(
        F.count("*"), F.count_if(F.col("is_pooled") & (F.col("offset") == 0))
    ).first()
    if num_pooled_sequences > 1:
        repacked_df = _assign_placements(
            pooled_df.select(*items_df.columns), capacity, config
        )
        if repacked_df.filter("offset = 0").count() < num_pooled_sequences:
            renumbered_df = repacked_df.withColumn(
                "sequence_id", F.col("sequence_id") + id_offset
            )
            packed_df = packed_df.filter("NOT is_pooled").union(renumbered_df)
    placements_df = packed_df.select(
        F.col("serial").alias(row_id_col), "sequence_id", "offset"
    )
    return indexed_df.join(placements_df, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed_df: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``tokens``, ``length``, and the ``doc_ids`` and ``offsets`` of its pieces.

    Offsets mark the attention mask boundaries. Group size is bounded because a sequence cannot have more pieces than
    tokens. Null and duplicate ids are preserved, while unassigned pieces and other columns are dropped. Empty input
    returns an empty DataFrame.
    """
    parts = F.array_sort(
        F.collect_list(F.struct("offset", column(id_col).alias("doc_id"), "tokens"))
    )
    grouped = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(parts.alias("parts"), F.sum("length").alias("length")).select(
        "sequence_id",
        F.aggregate("parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "tokens"
        ),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_placements(
    items_df: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign each item a sequence and offset, flagging those in each island's least-filled sequence as ``is_pooled``.

    A sequence's id is the global sort position of its longest piece.
    """
    ranked_df = with_global_index(
        items_df, "position", [F.desc("length"), "draw", "serial"]
    )
    num_items, num_full = ranked_df.agg(
        F.count("*"), F.count_if(F.col("length") == capacity)
    ).first()
    num_islands = max(math.ceil((num_items - num_full) / config.island_pieces), 1)
    # Islands are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = min(get_shuffle_partitions(items_df), 4 * num_islands)
    assigned_df = ranked_df.filter(F.col("length") < capacity).withColumn(
        "island", (F.col("position") - num_full) % num_islands
    )
    members = assigned_df.repartition(num_partitions, "island").groupBy("island")

    populations = members
    for epoch in range(config.epochs):
        evolved_df = populations.applyInArrow(
            _make_epoch_kernel(epoch, num_islands, capacity, config), _ISLAND_SCHEMA
        )
        populations = evolved_df.repartition(num_partitions, "island").groupBy("island")
    schema = "serial long, length long, draw long, sequence_id long, offset long, is_pooled boolean"
    partial_pieces_df = members.cogroup(populations).applyInArrow(
        _build_placements, schema
    )
    full_pieces_df = ranked_df.filter(F.col("length") == capacity).select(
        *items_df.columns, "position", F.lit(0), F.lit(False)
    )
    return materialize(partial_pieces_df.union(full_pieces_df))


def _make_epoch_kernel(
    epoch: int, num_islands: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that evolves one island for the given epoch.

    The first epoch initializes the population from the island's pieces, and the last emits only the elite packing.
    """

    def evolve_island(rows: pa.Table) -> pa.Table:
        island_id = rows["island"][0].as_py()
        (lengths,) = (
            _decode_payloads(rows, "lengths")
            if epoch
            else [-np.sort(-rows["length"].to_numpy())]
        )
        island = Island(
            lengths,
            capacity,
            config.population,
            np.random.default_rng([config.seed, island_id, epoch]),
        )
        if epoch:
            for packing in _decode_payloads(rows, "native"):
                island.admit(packing)
            island.welcome(*_decode_payloads(rows, "migrant"))
        else:
            island.populate()
        island.evolve(config.generations)

        elite, *non_elites = island.packings
        output_rows = [(island_id, "native", elite)]
        if epoch + 1 < config.epochs:
            output_rows += [
                (island_id, "lengths", lengths),
                ((island_id + 1) % num_islands, "migrant", elite),
            ]
            output_rows += [(island_id, "native", packing) for packing in non_elites]
        target_ids, roles, payloads = zip(*output_rows, strict=True)
        return pa.table(
            {
                "island": target_ids,
                "role": roles,
                "content": [payload.astype("<i4").tobytes() for payload in payloads],
            }
        )

    return evolve_island


def _decode_payloads(rows: pa.Table, role: str) -> list[np.ndarray]:
    return [
        np.frombuffer(row["content"], "<i4")
        for row in rows.to_pylist()
        if row["role"] == role
    ]


def _build_placements(members: pa.Table, population: pa.Table) -> pa.Table:
    """Assign an island's pieces to sequences using its elite packing, longest piece first within each sequence."""
    (packing,) = _decode_payloads(population, "native")
    order = np.argsort(packing, kind="stable")
    members, bin_ids = members.sort_by("position").take(order), packing[order]
    lengths = members["length"].to_numpy()
    bin_start_idx = np.flatnonzero(run_start_mask(bin_ids))[bin_ids]
    offsets = lengths_to_offsets(lengths)[:-1]
    placements = {
        "sequence_id": members["position"].take(bin_start_idx),
        "offset": offsets - offsets[bin_start_idx],
        "is_pooled": bin_ids == np.bincount(bin_ids, lengths).argmin(),
    }
    return pa.table(
        {name: members[name] for name in ("serial", "length", "draw")} | placements
    )
