"""Select documents that match a target distribution, using importance resampling over hashed n-grams.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The first pass counts
corpus and target n-grams in a fixed number of hash buckets. The second weights each document by the mean log ratio
of its buckets, and Gumbel top-k sampling then selects documents without replacement. Neither pass shuffles text.

Log ratios, weights and scores are natural logs scaled by 1000 and stored as integers, so sums are order-independent.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.arrays import row_sums, lengths_to_row_indices, iter_slices
from metrolens.llm.support.frames import (
    column,
    columns_except,
    unique_column_name,
    with_kernel_columns,
)
from metrolens.llm.support.numbering import with_global_index
from metrolens.runtime import materialize

MAX_BUCKETS = 1 << 20
_SCALE = 1000
# Matches every ASCII character except digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into ``buckets`` with CRC-32.

    Only A-Z are lowercased. A word is a sequence of ASCII letters, digits and non-ASCII characters.
    """

    buckets: int = 10_000
    max_words: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.buckets <= MAX_BUCKETS or self.max_words < 1:
            raise ValueError(
                f"buckets must lie between 1 and {MAX_BUCKETS}, and max_words must be at least 1"
            )

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each n, yield (bucket per distinct n-gram, dictionary code per occurrence, n-gram count per text)."""
        token_lists = pc.split_pattern_regex(
            pc.ascii_lower(texts.fill_null("")).cast(pa.binary()), _SEPARATOR_PATTERN
        )
        tokens = pc.list_flatten(token_lists)
        is_word = pc.binary_length(tokens).to_numpy() > 0
        word_counts = row_sums(is_word, pc.list_value_length(token_lists).to_numpy())
        encoded = pc.dictionary_encode(tokens.filter(is_word))
        hasher = _NgramHasher(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        row_indices = lengths_to_row_indices(word_counts)

        checksums = hasher.checksums
        codes = word_ids
        end_indices = np.arange(len(word_ids))
        yield checksums % self.buckets, codes, word_counts
        has_next_word = np.append(row_indices[1:] == row_indices[:-1], False)
        for prefix_length in range(1, self.max_words):
            can_extend = has_next_word[end_indices]
            end_indices = end_indices[can_extend] + 1
            pairs = pc.dictionary_encode(
                pa.array(
                    codes[can_extend].astype(np.int64) << 32 | word_ids[end_indices]
                )
            )
            unique_pairs = pairs.dictionary.to_numpy()
            codes = pairs.indices.to_numpy()
            checksums = hasher.continued(
                checksums[unique_pairs >> 32], unique_pairs & 0xFFFFFFFF
            )
            yield checksums % self.buckets, codes, np.maximum(
                word_counts - prefix_length, 0
            )


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target frequency to corpus frequency (``gains``) for each bucket of ``features``."""

    features: HashedNgramFeatures
    gains: np.ndarray


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.25,
    *,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample ``docs`` with default features, adding the ``add_importance_weights`` and ``sample_gumbel_top_k`` columns."""
    weighted_df = add_importance_weights(docs, fit_importance(docs, target))
    return sample_gumbel_top_k(
        weighted_df, share, min_words=min_words, seed=seed
    ).filter("rank IS NOT NULL")


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    *,
    text_col: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log ratios from the full texts of both DataFrames, using add-one smoothing.

    Each task pre-aggregates to one row per bucket, regardless of feature frequency. Null and empty texts have no
    features, duplicate rows are all counted, other columns are ignored, and empty input gives a uniform distribution.
    """

    def count_features(texts: DataFrame, name: str) -> DataFrame:
        text_df = texts.select(column(text_col).cast("string"))
        return text_df.mapInArrow(
            partial(_count_buckets, features, name), f"bucket long, {name} long"
        )

    counts_df = count_features(docs, "corpus").unionByName(
        count_features(target, "target"), allowMissingColumns=True
    )
    totals = counts_df.groupBy("bucket").sum("corpus", "target").fillna(0).toArrow()
    smoothed = np.ones((2, features.buckets), np.int64)
    smoothed[:, totals[0].to_numpy()] += np.stack(
        [totals[1].to_numpy(), totals[2].to_numpy()]
    )
    (corpus_counts, target_counts), (corpus_size, target_size) = smoothed.astype(
        float
    ), smoothed.sum(axis=1).astype(float)
    ratios = target_counts * corpus_size / (corpus_counts * target_size)
    return ImportanceModel(
        features,
        np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int32),
    )


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean log ratio of a text's features, rounded down).

    Texts are never truncated, and null or empty texts get 0 in all three columns. Each row is weighted independently,
    including duplicates. Columns with these names are replaced and others pass through. Empty input returns no rows.
    """
    text = column(text_col).cast("string")
    schema = "n_words long, n_features long, weight long"
    return with_kernel_columns(
        docs, text, lambda: partial(_mean_log_ratios, model), schema
    )


def sample_gumbel_top_k(
    weighted_df: DataFrame,
    share: float = 0.25,
    *,
    min_words: int = 20,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) and ``rank`` (1-based for sampled rows, null otherwise).

    Samples the top-scoring ``share`` of rows with at least ``min_words`` words, rounding the sample size down. The
    noise depends only on ``seed`` and the id. Ties are broken by ascending id, nulls last, and duplicate rows get
    consecutive ranks. Columns with these names are replaced and others pass through. Empty input returns no rows.

    Only rows at or above the cutoff score are sorted. The cutoff comes from a score histogram, which has at most
    about 100,000 entries because scores are logarithms of counts in integer thousandths.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    row_id_col = unique_column_name(weighted_df, "serial")
    score = F.col("weight") + _gumbel_noise(column(id_col), seed)
    new_columns = score.alias("score"), F.monotonically_increasing_id().alias(
        row_id_col
    )
    scored_df = materialize(
        weighted_df.select(*columns_except(weighted_df, "score", "rank"), *new_columns)
    )

    is_eligible = F.coalesce(
        (F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False)
    )
    histogram = (
        scored_df.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    scores = histogram["score"].to_numpy()
    counts = histogram["count"].to_numpy()
    sample_size = math.floor(Fraction(str(share)) * int(counts.sum()))
    cutoff = (
        int(scores[np.searchsorted(np.cumsum(counts), sample_size)])
        if sample_size
        else math.inf
    )
    is_candidate = is_eligible & (F.col("score") >= cutoff)

    order_by = [F.desc("score"), column(id_col).asc_nulls_last(), "n_words", row_id_col]
    ranked_df = with_global_index(scored_df.filter(is_candidate), "rank", order_by)
    candidates_df = ranked_df.withColumn(
        "rank", F.when(F.col("rank") < sample_size, F.col("rank") + 1)
    )
    return candidates_df.union(
        scored_df.filter(~is_candidate).withColumn("rank", F.lit(None).cast("long"))
    ).drop(row_id_col)


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-_SCALE * F.log(-F.log(uniform)))


def _count_buckets(
    features: HashedNgramFeatures, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(features.buckets, np.int64)
    for texts in (
        texts for batch in batches for texts in iter_slices(batch[0], _SLICE_BYTES)
    ):
        for buckets, codes, _ in features.of(texts):
            totals += np.bincount(buckets.take(codes), minlength=features.buckets)
    yield pa.record_batch({"bucket": np.flatnonzero(totals), name: totals[totals > 0]})


def _mean_log_ratios(model: ImportanceModel, texts: pa.Array) -> dict[str, pa.Array]:
    ngram_counts = []
    log_ratio_sums = np.zeros(len(texts), np.int64)
    for buckets, codes, counts in model.features.of(texts):
        log_ratio_sums += row_sums(
            pc.take(model.gains[buckets], codes).to_numpy(), counts
        )
        ngram_counts.append(counts)
    results = {
        "n_words": ngram_counts[0],
        "n_features": sum(ngram_counts),
        "weight": log_ratio_sums // np.maximum(sum(ngram_counts), 1),
    }
    return {name: pa.array(values) for name, values in results.items()}


class _NgramHasher:
    """Compute the CRC-32 of distinct words and of n-grams ending in them, without building the n-gram strings.

    CRCs are linear: the CRC of ``prefix + suffix`` is the suffix CRC XORed with a shift of the prefix CRC that depends
    only on the suffix length. The shift uses precomputed lookup tables, one per length and byte of the prefix CRC.
    """

    def __init__(self, words: pa.Array) -> None:
        self.checksums = np.fromiter(
            map(zlib.crc32, words.to_numpy(False)), np.uint32, len(words)
        )
        lengths, self._kinds = np.unique(
            np.append(pc.binary_length(words).to_numpy(), 1), return_inverse=True
        )
        shift_matrices = np.array(
            [_crc_shift_matrix(length) for length in lengths.tolist()], np.uint32
        ).reshape(-1, 4, 8)
        tables = np.zeros((len(lengths), 4, 1), np.uint32)
        for bit in range(8):
            tables = np.concatenate(
                [tables, tables ^ shift_matrices[:, :, bit, None]], axis=2
            )
        self._tables = tables.ravel()

    def continued(self, prefix_crcs: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the CRC of each prefix after appending a space and the corresponding word from ``word_ids``."""
        crcs_with_space = self._carried(prefix_crcs, self._kinds[-1]) ^ np.uint32(
            zlib.crc32(b" ")
        )
        return (
            self._carried(crcs_with_space, self._kinds[word_ids])
            ^ self.checksums[word_ids]
        )

    def _carried(
        self, prefix_crcs: np.ndarray, length_indices: np.ndarray
    ) -> np.ndarray:
        shifted_crcs = np.zeros_like(prefix_crcs)
        table_offsets = length_indices * (4 * 256)
        for byte_index in range(4):
            shifted_crcs ^= self._tables.take(
                table_offsets
                + (byte_index * 256 + (prefix_crcs >> 8 * byte_index & 255))
            )
        return shifted_crcs


def _crc_shift_matrix(length: int) -> list[int]:
    """Return each CRC bit's contribution to the checksum after appending ``length`` bytes."""
    zeros = bytes(length)
    base_crc = zlib.crc32(zeros)
    return [zlib.crc32(zeros, 1 << bit) ^ base_crc for bit in range(32)]
