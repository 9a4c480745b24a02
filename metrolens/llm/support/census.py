"""Distributed n-gram counting, with corpus-wide counts returned for each document's n-grams.

Documents are hash-partitioned into shards of bounded size. Each shard sends its distinct n-grams to hash buckets
as packed 32-bit keys and receives their totals in the same order. An n-gram therefore costs a few bytes instead of
a row, and even one that occurs in every document is sent to its bucket only once per shard.
"""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.llm.support.arrays import pack_binary, unpack_binary
from metrolens.llm.support.frames import get_shuffle_partitions

SHARD_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 64
_MAX_COUNT = np.iinfo(np.uint32).max


class ShardedCorpus:
    """Rows with a ``text`` column, hash-partitioned by ``keys`` into shards of up to roughly ``shard_bytes``.

    Kernels always receive a shard sorted by keys and text. All passes in a query reuse one shuffle of the texts.
    """

    def __init__(
        self,
        docs: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        keys: Sequence[str] = ("doc_id",),
    ) -> None:
        n_bytes = (
            docs.agg(
                F.sum(
                    F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
                )
            ).first()[0]
            or 1
        )
        self._tasks = get_shuffle_partitions(docs)
        self.count = self._tasks * math.ceil(n_bytes / shard_bytes / self._tasks)
        self._docs = docs.withColumn(
            "shard", F.pmod(F.xxhash64(*keys), F.lit(self.count)).cast("int")
        )
        self._order = [(name, "ascending") for name in (*keys, "text")]

    def census(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count the 64-bit hashes from ``hash_fn`` across shards. Read a shard's totals with ``get_global_counts``."""
        buckets, sort_keys = self.count, self._order
        partial_counts = self._by(self._docs, "shard").applyInArrow(
            lambda shard: _release_memory(
                _count_shard_hashes(shard, hash_fn(shard.sort_by(sort_keys)), buckets)
            ),
            "bucket int, shard int, keys binary, counts binary",
        )
        return self._by(partial_counts, "bucket").applyInArrow(
            _sum_bucket_counts, "bucket int, shard int, totals binary"
        )

    def visit(
        self,
        side_input: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the documents with ``side_input`` by ``shard`` and apply ``kernel`` to each pair of groups."""
        cogrouped = self._by(self._docs, "shard").cogroup(self._by(side_input, "shard"))
        sort_keys = self._order
        return cogrouped.applyInArrow(
            lambda shard, rows: _release_memory(kernel(shard.sort_by(sort_keys), rows)),
            schema,
        )

    def _by(self, rows: DataFrame, key: str) -> GroupedData:
        return rows.repartitionById(self._tasks, key).groupBy(key)


def get_global_counts(
    hashes: np.ndarray, bucket_totals: pa.Table, buckets: int
) -> np.ndarray:
    """Return the corpus-wide count of each of a shard's hashes.

    Equal hashes get the same count in every shard. About one count in 3,000 is inflated by a collision on bucket
    and key. That rate does not grow with the corpus, because the number of buckets scales with it.
    """
    totals, _ = unpack_binary(bucket_totals.sort_by("bucket")["totals"], np.uint32)
    return totals[np.unique(_slots(hashes, buckets), return_inverse=True)[1]]


def _release_memory(result: pa.Table) -> pa.Table:
    """Return freed memory to the OS. Reused workers would otherwise keep both NumPy and Arrow heaps at peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    return result


def _slots(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each hash's bucket into the upper 32 bits and its key into the lower 32 bits."""
    return (((hashes >> 32) * buckets) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _count_shard_hashes(shard: pa.Table, hashes: np.ndarray, buckets: int) -> pa.Table:
    slots, counts = np.unique(_slots(hashes, buckets), return_counts=True)
    bucket_ids, lengths = np.unique(slots >> 32, return_counts=True)
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "shard": pa.repeat(shard["shard"][0], len(bucket_ids)),
            "keys": pack_binary(slots.astype(np.uint32), lengths),
            "counts": pack_binary(counts.astype(np.uint32), lengths),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, lengths = unpack_binary(bucket["keys"], np.uint32)
    groups = np.unique(keys, return_inverse=True)[1]
    totals = (
        np.bincount(groups, unpack_binary(bucket["counts"], np.uint32)[0])
        .clip(max=_MAX_COUNT)
        .astype(np.uint32)
    )
    return bucket.select(["bucket", "shard"]).append_column(
        "totals", pack_binary(totals[groups], lengths)
    )
