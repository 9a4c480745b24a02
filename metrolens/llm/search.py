"""Exact top-k search by inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024), extended to
negative weights. Each shard's documents are grouped into blocks of adjacent ids. A block's per-term maximum and
minimum weights give an upper bound on its documents' scores. A query scores blocks in descending order of bound,
using each block's forward index, and stops when the next bound is below its k-th best score.

Each query first searches its primary shard: the one holding the block for its own id, and so its adjacent documents.
Its k-th best score there becomes the pruning threshold for all other shards, which skip any block bounded below it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from metrolens.llm.support.arrays import as_matrix, iter_runs
from metrolens.llm.support.frames import select_finite_vectors, settle
from metrolens.llm.support.tiles import apply_per_tile
from metrolens.operators.rows import top_n_per_group

_BOUNDS_PER_BATCH = 1 << 21
_SCORES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-12
_NO_ROW = np.iinfo(np.int64).max


def top_k_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = False,
    block_size: int = 32,
    task_weights: int = 1 << 22,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors hold one weight per term; short or empty vectors are zero-padded. Ties are broken by ascending id.
    The search compares doubles, which represent integers exactly up to 2**53. If both inputs have integer weights,
    the returned scores are exact longs, clamped to the long range. ``skip_own_id`` excludes the document with the
    same id as the query. Each task holds about ``task_weights`` weights from each input.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored. Returns no rows if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_dfs = (
        select_finite_vectors(df, id_col, vector_col).filter("vector IS NOT NULL")
        for df in (documents, queries)
    )
    documents, queries = map(settle, valid_dfs)
    num_batches = _estimate_num_partitions(queries, task_weights)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _estimate_num_partitions(documents, task_weights),
        math.ceil(parallelism / num_batches),
    )

    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (documents, queries)
    )
    primary_shard = _hash_partition_id(num_shards, F.expr(f"vec_id DIV {block_size}"))

    def search_shards(routed_queries_df: DataFrame, num_batches: int) -> DataFrame:
        docs_df = documents.select(
            "vec_id",
            "vector",
            F.lit(False),
            F.lit(None),
            primary_shard,
            _explode_partition_ids(num_batches),
        )
        queries_df = routed_queries_df.select(
            "vec_id",
            "vector",
            F.lit(True),
            "floor",
            "shard",
            _hash_partition_id(num_batches, F.col("vec_id"), 1),
        )
        return apply_per_tile(
            docs_df.union(queries_df).toDF(
                "vec_id", "vector", "is_query", "floor", "shard", "batch"
            ),
            ["shard", "batch"],
            lambda tile: _search_tile(tile, k, block_size, skip_own_id),
            f"query_id long, vec_id long, score {'long' if is_integral else 'double'}, compared double",
        )

    primary_queries_df = queries.withColumns(
        {"floor": F.lit(-math.inf), "shard": primary_shard}
    )
    primary_hits_df = settle(
        search_shards(primary_queries_df, math.ceil(num_batches / num_shards))
    )
    thresholds_df = (
        primary_hits_df.groupBy("query_id")
        .agg(F.when(F.count("*") >= k, F.min("compared")))
        .toDF("vec_id", "floor")
    )
    fanout_df = (
        queries.join(thresholds_df, "vec_id", "left")
        .withColumn("shard", _explode_partition_ids(num_shards))
        .filter(F.col("shard") != primary_shard)
    )
    top_k_df = top_n_per_group(
        primary_hits_df.union(search_shards(fanout_df, num_batches)),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class BlockMaxIndex:
    """Index the rows of ``weights`` in blocks with per-term min and max weights. Tracks ``blocks_scored``."""

    def __init__(self, weights: np.ndarray, block_size: int) -> None:
        self._firsts = np.arange(0, len(weights), block_size)
        self._forward = [
            np.ascontiguousarray(block.T)
            for block in np.split(weights, self._firsts[1:])
        ]
        tolerance = _ROUNDING_TOLERANCE * np.maximum.reduceat(
            np.abs(weights), self._firsts
        )
        self._highest = (np.maximum.reduceat(weights, self._firsts) + tolerance).T
        self._lowest = (np.minimum.reduceat(weights, self._firsts) - tolerance).T
        self._block_size = block_size
        self.blocks_scored = 0

    def __len__(self) -> int:
        return len(self._firsts)

    def search(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and scores at or above its threshold, best first, padded with row -1.

        Queries advance through batches of blocks together, so those scoring the same block share a matrix product.
        """
        upper_bounds = (
            np.maximum(queries, 0) @ self._highest
            + np.minimum(queries, 0) @ self._lowest
        )
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        top_k = _TopKBuffer(
            np.full(len(queries), -np.inf) if thresholds is None else thresholds, k
        )
        offset = 0
        max_batch_size = max(1, _SCORES_PER_BATCH // (len(queries) * self._block_size))
        while offset < len(self):
            block_batch = block_order[
                :, offset : offset + min(offset + 1, max_batch_size)
            ]
            query_indices, positions = np.nonzero(
                np.take_along_axis(upper_bounds, block_batch, axis=1)
                >= top_k.scores[:, -1:]
            )
            if not len(query_indices):
                break
            self._score(
                queries, query_indices, block_batch[query_indices, positions], top_k
            )
            offset += block_batch.shape[1]
        return np.where(top_k.rows == _NO_ROW, -1, top_k.rows), top_k.scores

    def _score(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        blocks: np.ndarray,
        top_k: _TopKBuffer,
    ) -> None:
        self.blocks_scored += len(blocks)
        block_order = np.argsort(blocks)
        query_indices = query_indices[block_order]
        blocks = blocks[block_order]
        hits = []
        for run in iter_runs(blocks):
            block_queries = query_indices[run]
            block = blocks[run.start]
            scores = queries[block_queries] @ self._forward[block]
            hit_queries, hit_rows = np.nonzero(
                scores >= top_k.scores[block_queries, -1:]
            )
            hits.append(
                (
                    block_queries[hit_queries],
                    self._firsts[block] + hit_rows,
                    scores[hit_queries, hit_rows],
                )
            )
        top_k.admit(*map(np.concatenate, zip(*hits, strict=True)))


class _TopKBuffer:
    """The running top-k rows and scores for each query. Empty slots hold the threshold score and lose ties."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.rows = np.full((len(thresholds), k), _NO_ROW)
        self.scores = np.repeat(thresholds[:, None], k, axis=1)

    def admit(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate rows into the buffer. Each must score at least as high as its query's k-th best."""
        is_better = (scores > self.scores[query_indices, -1]) | (
            rows < self.rows[query_indices, -1]
        )
        updated_queries = np.unique(query_indices[is_better])
        k = self.rows.shape[1]
        query_indices = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[is_better]]
        )
        rows = np.concatenate([self.rows[updated_queries].ravel(), rows[is_better]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[is_better]]
        )
        order = np.lexsort((rows, -scores, query_indices))
        top_k_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.rows[updated_queries], self.scores[updated_queries] = (
            rows[top_k_indices],
            scores[top_k_indices],
        )


def _estimate_num_partitions(vectors: DataFrame, task_weights: int) -> int:
    num_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(num_vectors * (max_dim or 1) / task_weights))


def _hash_partition_id(num_partitions: int, key: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_tile(
    tile: pa.Table, k: int, block_size: int, skip_own_id: bool
) -> pa.Table:
    """Return one shard's top documents for one query batch. ``compared`` is the double score used in the search."""
    max_dim = pc.max(pc.list_value_length(tile["vector"])).as_py()
    documents = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    queries = tile.filter(tile["is_query"])
    is_integral = pa.types.is_integer(tile["vector"].type.value_type)
    fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64() if is_integral else pa.float64(),
    }
    results = [pa.schema(fields | {"compared": pa.float64()}).empty_table()]
    if not len(documents) or not len(queries):
        return results[0]
    index = BlockMaxIndex(as_matrix(documents["vector"], max_dim), block_size)
    doc_ids = documents["vec_id"].to_numpy()
    int_weights = (
        as_matrix(documents["vector"], max_dim, np.int64) if is_integral else None
    )
    search_k = min(k + skip_own_id, len(documents))
    for batch in queries.combine_chunks().to_batches(
        max(1, _BOUNDS_PER_BATCH // (len(index) + search_k))
    ):
        thresholds = batch["floor"].fill_null(-math.inf).to_numpy()
        rows, float_scores = index.search(
            as_matrix(batch["vector"], max_dim), search_k, thresholds
        )
        scores = (
            _compute_exact_scores(
                float_scores,
                as_matrix(batch["vector"], max_dim, np.int64),
                int_weights,
                rows,
            )
            if is_integral
            else float_scores
        )
        query_ids = np.broadcast_to(batch["vec_id"].to_numpy()[:, None], rows.shape)
        is_valid = (rows >= 0) & ~(skip_own_id & (doc_ids[rows] == query_ids))
        results.append(
            pa.table(
                [
                    query_ids[is_valid],
                    doc_ids[rows[is_valid]],
                    scores[is_valid],
                    float_scores[is_valid],
                ],
                results[0].schema.names,
            )
        )
    return pa.concat_tables(results)


def _compute_exact_scores(
    scores: np.ndarray, queries: np.ndarray, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Recompute the retrieved rows' scores with exact integer arithmetic, clamped to the int64 range."""
    exact_scores = np.stack(
        [(queries * weights[row]).sum(axis=1) for row in rows.T], axis=1
    )
    limits = np.iinfo(np.int64)
    return np.select(
        [scores >= limits.max, scores <= limits.min],
        [limits.max, limits.min],
        exact_scores,
    )
