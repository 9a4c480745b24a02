"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Based on Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). The prefixes of two
similar sets overlap under any global ordering of the shingles. The first ordering, by ascending document frequency,
generates candidate pairs. A pair is verified only if its prefixes also overlap under every other ordering.

- Document frequencies are computed for all shingles. Shingles unique to one document sort first in every ordering
  and can never match, so they are dropped. Documents whose prefix has only such shingles skip the join.
- Identical sets are deduplicated before the join.
- Each prefix shingle picks one of its sets as the group leader, so a set is shuffled once per leader rather than
  once per shingle.
- Large groups are split into sub-partitions (lanes). Each lane is first self-joined with the leader included, which
  connects near-duplicates in linear time. Only the sets outside the group's largest component are then compared with
  the rest, one pair of lanes (a tile) at a time. Pairs already in the same component are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.arrays import (
    as_lists,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
)
from metrolens.llm.support.census import SHARD_BYTES, ShardedCorpus, get_global_counts
from metrolens.llm.support.components import connected_components, with_component
from metrolens.llm.support.frames import column, settle, unique_column_name
from metrolens.llm.support.repeats import with_salt
from metrolens.llm.support.tiles import assign_lane, apply_per_tile, replicate_to_tiles
from metrolens.llm.support.words import WordIndex
from metrolens.operators.skew import prepare_skew_lookup

# Fixed per-set overhead, in shingles, used when sizing lanes. Bounds the number of tiny sets in one lane.
_SET_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    The other fields affect performance only, never the result: ``orders`` is the number of global orderings used for
    prefix filtering, ``shard_bytes`` is the amount of text per shard when computing document frequencies, and
    ``lane_shingles`` is the number of shingles per lane. A task holds two lanes in memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    shard_bytes: int = SHARD_BYTES
    lane_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.orders < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1; shingle_words and orders at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` (the size of its shingle set) and ``component_id`` (the smallest id in its
    connected component).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than a shingle yields one
    shingle. Null and blank texts yield none and never match. Texts are never truncated, and shingles are compared by
    64-bit hash. Rows with duplicate ids are compared and returned independently; sharing an id does not make them
    match. Rows with null ids are dropped, other columns are ignored, and empty input produces empty output.
    """
    clusters = _with_cluster_representatives(
        _select_keyed_texts(docs, id_col, text_col), config
    )
    return clusters.select(
        "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest document id, with a row hash replacing any id that is not unique. Pairs have
    ``set_id``, a greater ``other_id``, and the sizes of their ``intersection`` and ``union``. The mapping has
    ``doc_id``, ``n_shingles`` and ``set_id``. Edge cases are handled as in ``cluster_near_duplicates``, which is far
    cheaper when thousands of near-duplicates would produce millions of pairs.
    """
    documents, sets = _build_documents_and_sets(
        _select_keyed_texts(docs, id_col, text_col), config
    )
    groups = _build_prefix_groups(sets, config)
    tile_members = groups.selectExpr(
        "set_id",
        "leader",
        "true AS is_host",
        "lanes AS host_lanes",
        "0L AS guest_lanes",
    )
    edges = apply_per_tile(
        replicate_to_tiles(tile_members, "set_id").join(
            sets.drop("digest", "head"), "set_id"
        ),
        ["leader", "low", "high"],
        lambda tile: _find_all_edges(tile, config),
        "set_id long, other_id long, intersection long, union long",
    )
    return edges.distinct(), _label_documents(
        documents, sets, "set_id", F.col("row_key")
    ).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by ``cluster_near_duplicates``.

    All columns are preserved, and ties are broken by row hash. Rows that share an id but belong to different clusters
    are not deduplicated against each other.
    """
    key_col = unique_column_name(docs, "row_key")
    keyed = _with_row_key(docs, id_col, key_col)
    texts = keyed.select(
        column(id_col).cast("long"), column(text_col).cast("string"), key_col
    )
    clusters = _with_cluster_representatives(
        texts.toDF("doc_id", "text", "row_key"), config
    )
    representative_keys = clusters.filter("row_key = head.row_key").select(
        F.col("row_key").alias(key_col)
    )
    return keyed.join(representative_keys, key_col, "left_semi").select(
        *map(column, docs.columns)
    )


def _with_row_key(docs: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Drop rows with null ids and add a unique ``key_col``: the id, or a hash if the id is duplicated."""
    doc_id = column(id_col).cast("long")
    salted = with_salt(docs.filter(doc_id.isNotNull()), id_col, key_col, together=1)
    return salted.withColumn(
        key_col, F.when(F.col(key_col) == 0, doc_id).otherwise(F.col(key_col))
    )


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )
    return _with_row_key(texts, "doc_id", "row_key")


def _representative_key() -> Column:
    """Return the key that identifies a document. The smallest key in a set or cluster is its representative."""
    return F.struct("doc_id", "row_key")


def _with_cluster_representatives(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each document with its cluster's representative in the ``head`` column."""
    documents, sets = _build_documents_and_sets(texts, config)
    clusters = with_component(
        sets.select("set_id", "digest", "head"),
        _cluster_sets(sets.drop("digest", "head"), config),
    )
    representatives = prepare_skew_lookup(
        clusters.groupBy("component_id").agg(F.min("head").alias("head")),
        "component_id",
    )
    return _label_documents(
        documents,
        clusters.drop("head").join(representatives, "component_id"),
        "head",
        _representative_key(),
    )


def _build_documents_and_sets(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all documents, and the distinct shingle sets of those that could have a match."""
    documents = settle(_find_shared_shingles(texts, config))
    key_aggs = F.min("row_key").alias("set_id"), F.min(_representative_key()).alias(
        "head"
    )
    shingle_aggs = F.first("n_shingles").alias("size"), F.first("shared").alias(
        "shared"
    )
    return documents, settle(
        documents.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*key_aggs, *shingle_aggs)
    )


def _label_documents(
    documents: DataFrame, sets: DataFrame, label_col: str, default_label: Column
) -> DataFrame:
    """Label each document with its set's ``label_col``, or with ``default_label`` if it cannot have a match."""
    doc_cols = ("doc_id", "row_key", "n_shingles")
    label_lookup = prepare_skew_lookup(sets.select("digest", label_col), "digest")
    singletons = documents.filter("digest IS NULL").select(*doc_cols, default_label)
    return (
        documents.join(label_lookup, "digest")
        .select(*doc_cols, label_col)
        .union(singletons)
    )


def _find_shared_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count each document's distinct shingles and find those it shares with other documents.

    The shared shingles (rarest first) and the digest of the full set are populated only for documents that share
    enough shingles to reach the threshold.
    """
    corpus = ShardedCorpus(texts, config.shard_bytes, ["row_key"])
    n_buckets = corpus.count
    return corpus.visit(
        corpus.census(
            lambda shard: _build_shingle_sets(shard, config.shingle_words)[0]
        ),
        lambda shard, global_counts: _filter_shared_shingles(
            shard, global_counts, n_buckets, config
        ),
        "doc_id long, row_key long, n_shingles long, digest binary, shared array<long>",
    )


def _build_shingle_sets(
    shard: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes in one flat array, and the count per document."""
    words = WordIndex(pc.ascii_lower(shard["text"]))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    hashes = words.hashes(
        concat_ranges(words.firsts, shingle_counts),
        np.repeat(shingle_lengths, shingle_counts),
    )
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes) | run_start_mask(
        lengths_to_row_indices(shingle_counts)
    )
    return hashes[distinct_mask], row_sums(distinct_mask, shingle_counts)


def _filter_shared_shingles(
    shard: pa.Table, global_counts: pa.Table, n_buckets: int, config: SimilarityConfig
) -> pa.Table:
    hashes, sizes = _build_shingle_sets(shard, config.shingle_words)
    doc_freqs, (numerator, denominator) = (
        get_global_counts(hashes, global_counts, n_buckets),
        config.ratio,
    )
    n_shared = row_sums(doc_freqs > 1, sizes)
    candidate_mask = (sizes > 0) & (n_shared * denominator >= sizes * numerator)
    row_indices = lengths_to_row_indices(sizes)
    spans = zip(
        candidate_mask.tolist(),
        pairwise(lengths_to_offsets(sizes).tolist()),
        strict=True,
    )
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) if is_candidate else None
        for is_candidate, (start, end) in spans
    ]
    shared_indices = np.flatnonzero((doc_freqs > 1) & candidate_mask[row_indices])
    rarest_first = hashes[
        shared_indices[
            np.lexsort((doc_freqs[shared_indices], row_indices[shared_indices]))
        ]
    ].view(np.int64)
    set_columns = {
        "digest": pa.array(digests, pa.binary()),
        "shared": as_lists(rarest_first, n_shared * candidate_mask),
    }
    return pa.table(
        {"doc_id": shard["doc_id"], "row_key": shard["row_key"], "n_shingles": sizes}
        | set_columns
    )


def _cluster_sets(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct sets."""
    members = settle(_build_prefix_groups(sets, config))
    all_lanes = F.sequence(F.lit(0), F.col("lanes") - 1)
    assigned_lane = F.array(assign_lane("set_id", "lanes"))
    lanes = F.when(F.col("set_id") == F.col("leader"), all_lanes).otherwise(
        assigned_lane
    )
    intra_lane_tiles = members.withColumn("lane", F.explode(lanes)).selectExpr(
        "set_id",
        "leader",
        "set_id AS component_id",
        "lane",
        "lane AS low",
        "lane AS high",
    )
    components = connected_components(_links(intra_lane_tiles, sets, config))
    multi_lane_members = members.filter("lanes > 1")
    if multi_lane_members.isEmpty():
        return components
    cross_lane_edges = settle(
        _links(
            _build_cross_lane_tiles(
                with_component(multi_lane_members, components), config
            ),
            sets,
            config,
        )
    )
    return (
        components
        if cross_lane_edges.isEmpty()
        else connected_components(components.union(cross_lane_edges))
    )


def _build_prefix_groups(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group sets by the ``leader`` of each of their prefix shingles, and add the number of ``lanes`` per group.

    The first common shingle of a similar pair falls within an even shorter prefix of the smaller set, so only sets
    with the shingle in that prefix are eligible to be its leader. The one with the highest fraction of shared shingles
    is chosen, since it is likely to match the most other sets.
    """
    numerator, denominator = config.ratio
    size = F.col("size")
    n_shared = F.size("shared").cast("long")
    prefix_length = (
        n_shared
        - F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
        + 1
    )
    postings = sets.select(
        "set_id",
        size,
        n_shared.alias("n_shared"),
        F.posexplode(F.slice("shared", 1, prefix_length.cast("int"))),
    ).withColumnRenamed("col", "shingle")
    is_leader_candidate = (F.col("n_shared") - F.col("pos")) * (
        numerator + denominator
    ) >= 2 * numerator * size
    leader_sort_key = F.struct(
        (-F.col("n_shared") / size).alias("strangeness"), "set_id"
    )
    shingles = postings.groupBy("shingle").agg(
        F.min(F.when(is_leader_candidate, leader_sort_key))["set_id"].alias("leader"),
        F.count("*").alias("sets"),
    )
    leaders = prepare_skew_lookup(
        shingles.filter("sets > 1 AND leader IS NOT NULL").drop("sets"), "shingle"
    )
    members = postings.join(leaders, "shingle").selectExpr(
        "leader", "set_id", f"n_shared + {_SET_WEIGHT} AS weight"
    )
    members = settle(members.distinct())
    n_lanes = F.least(F.ceil(F.sum("weight") / config.lane_shingles), F.count("*"))
    return members.join(
        prepare_skew_lookup(
            members.groupBy("leader").agg(n_lanes.alias("lanes")), "leader"
        ),
        "leader",
    )


def _build_cross_lane_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each set outside its group's largest component with every set in the group."""
    component_weights = members.groupBy("leader", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("leader").agg(
        F.max(F.struct("weight", "component_id"))["component_id"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / config.lane_shingles).alias(
            "host_lanes"
        ),
        F.ceil(F.max("weight") / config.lane_shingles).alias("guest_lanes"),
    )
    tile_members = members.join(
        prepare_skew_lookup(groups.filter("host_lanes > 0"), "leader"), "leader"
    )
    tiles = replicate_to_tiles(
        tile_members.withColumn("is_host", F.col("component_id") != F.col("largest")),
        "set_id",
    )
    return tiles.select("set_id", "leader", "component_id", "lane", "low", "high")


def _links(tiles: DataFrame, sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    tiled_sets = tiles.join(sets, "set_id")
    schema = "set_id long, other_id long"
    return apply_per_tile(
        tiled_sets,
        ["leader", "low", "high"],
        lambda tile: _find_spanning_edges(tile, config),
        schema,
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the verified edges between a tile's low and high lanes."""
    tile = tile.sort_by([("lane", "ascending"), ("set_id", "ascending")])
    filters = PrefixFilters(
        tile["shared"].combine_chunks(), tile["size"].to_numpy(), config
    )
    component_ids = tile["component_id"].to_numpy().copy()
    edges = []
    for row, other_rows in _iter_candidate_pairs(tile):
        unconnected_rows = other_rows[component_ids[other_rows] != component_ids[row]]
        if len(unconnected_rows) and len(
            matches := filters.verified(row, filters.candidates(row, unconnected_rows))
        ):
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                row
            ]
            edges += [
                (row, matched_row) for matched_row in matches[first_indices].tolist()
            ]
    endpoints = tile["set_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"set_id": endpoints[:, 0], "other_id": endpoints[:, 1]})


def _find_all_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return all verified edges between a tile's low and high lanes."""
    tile = tile.sort_by([("lane", "ascending"), ("set_id", "ascending")])
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    edges = [np.empty((4, 0), np.int64)]
    filters = PrefixFilters(tile["shared"].combine_chunks(), sizes, config)
    for row, other_rows in _iter_candidate_pairs(tile):
        matches = filters.verified(row, filters.candidates(row, other_rows))
        endpoints = (ids[row], ids[matches])
        overlaps = filters.intersections(row, matches)
        edges.append(
            [
                np.minimum(*endpoints),
                np.maximum(*endpoints),
                overlaps,
                sizes[row] + sizes[matches] - overlaps,
            ]
        )
    return pa.table(
        list(np.hstack(edges)), ["set_id", "other_id", "intersection", "union"]
    )


def _iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index in a sorted tile's low lane, along with the greater row indices in its high lane."""
    lanes = tile["lane"].to_numpy()
    high_rows = np.flatnonzero(lanes == tile["high"][0].as_py())
    return (
        (row, high_rows[high_rows > row])
        for row in np.flatnonzero(lanes == tile["low"][0].as_py()).tolist()
    )


class PrefixFilters:
    """In-memory prefix filtering and verification of sets, given their ``sizes`` and rarest-first ``shared`` shingles."""

    def __init__(
        self, shared: pa.ListArray, sizes: np.ndarray, config: SimilarityConfig
    ) -> None:
        encoded = shared.flatten().dictionary_encode()
        shingles = encoded.indices.to_numpy()
        counts = pc.list_value_length(shared).to_numpy().astype(np.int64)
        self._sizes, (self._above, self._below) = sizes, config.ratio
        self._starts = lengths_to_offsets(counts)[:-1]
        self._counts = counts
        self._prefixes = counts + (-sizes * self._above) // self._below + 1
        self._marks = np.zeros(len(encoded.dictionary), bool)
        hashes = encoded.dictionary.to_numpy().view(np.uint64)
        row_bits = lengths_to_row_indices(counts) << 32
        self._orders = [shingles]
        for seed in range(1, config.orders):
            ranks = np.argsort(
                np.argsort(hashes * np.uint64(xxhash.xxh3_64_intdigest(b"", seed) | 1))
            )
            self._orders.append(np.sort(row_bits | ranks[shingles]).astype(np.int32))

    def candidates(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` that pass the size filter and every ordering's prefix filter against ``row``."""
        other_rows = other_rows[
            np.minimum(self._counts[row], self._counts[other_rows])
            >= self._needed(row, other_rows)
        ]
        for shingles in self._orders:
            other_rows = other_rows[
                self._overlaps(shingles, self._prefixes, row, other_rows) > 0
            ]
        return other_rows

    def verified(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` whose Jaccard index with ``row`` meets the threshold."""
        return other_rows[
            self.intersections(row, other_rows) >= self._needed(row, other_rows)
        ]

    def intersections(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``row`` with each of ``other_rows``."""
        return self._overlaps(self._orders[0], self._counts, row, other_rows)

    def _needed(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        return -(
            -(self._sizes[row] + self._sizes[other_rows])
            * self._above
            // (self._above + self._below)
        )

    def _overlaps(
        self,
        shingles: np.ndarray,
        lengths: np.ndarray,
        row: int,
        other_rows: np.ndarray,
    ) -> np.ndarray:
        """Count the shingles that ``row`` shares with each of ``other_rows``, within prefixes of the given ``lengths``."""
        if not len(other_rows):
            return other_rows
        row_shingles = shingles[self._starts[row] :][: lengths[row]]
        self._marks[row_shingles] = True
        overlap_mask = self._marks[
            shingles[concat_ranges(self._starts[other_rows], lengths[other_rows])]
        ]
        self._marks[row_shingles] = False
        return row_sums(overlap_mask, lengths[other_rows])
