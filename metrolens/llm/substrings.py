"""Exact substring deduplication of a corpus using sharded Aho-Corasick automata.

1. Count every sliding window of words by hash. Collisions can inflate these counts, but never lower them.
2. Each shard splits runs of windows with equal counts into candidate passages and emits each distinct one once.
3. Verify candidates by text digest. A passage whose exact count matches the estimate accounts for every
   occurrence of all its windows. Any other passage is split into windows, which are verified individually.
4. Each shard compiles its verified passages into automata and scans its documents with them.

Only the last step handles individual occurrences, so a passage in a third of all documents costs one row per shard.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.arrays import (
    run_start_mask,
    concat_ranges,
    row_sums,
    iter_weighted_batches,
)
from metrolens.llm.support.census import SHARD_BYTES, ShardedCorpus, get_global_counts
from metrolens.llm.support.frames import column, get_shuffle_partitions
from metrolens.llm.support.repeats import with_salt
from metrolens.llm.support.words import WordIndex
from metrolens.operators.skew import prepare_skew_lookup

AUTOMATON_WORDS = 400_000
_WINDOWS_PER_PASSAGE = 256
_PASSAGE_SCHEMA = "shard int, digest binary, doc_id long, turn long, first long, length long, copies long, counted long"
_CORPUS_ORDER = ("doc_id", "turn")
_CHARS_PER_WORD = 2


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    automaton_words: int = AUTOMATON_WORDS,
    unbroken: Sequence[str] = (),
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same one, based on the input. Words
    are split on ASCII whitespace and compared without normalization. Each word is removed with its trailing
    whitespace; all other bytes are preserved. Adds or overwrites the ``n_words`` and ``n_removed`` columns.
    Matches of the ``unbroken`` ASCII patterns are never partially removed: if any word of a match is kept, all are.

    All rows and other columns are preserved. Null texts stay null and have no words, texts shorter than the window
    are unchanged, and long texts are never truncated. Rows that share an id are ordered by a row hash, which also
    spreads them across shards; among duplicate rows, one copy keeps its text. Null ids sort last. Empty input
    produces empty output.
    """
    input_cols = [
        name for name in docs.columns if name.lower() not in ("n_words", "n_removed")
    ]
    aliases = {
        name: "text" if name == text_col else f"carried_{i}"
        for i, name in enumerate(input_cols)
    }
    passthrough_cols = {
        alias: name for name, alias in aliases.items() if alias != "text"
    }
    prepared = _prepare_documents(docs, id_col, text_col, **passthrough_cols)
    corpus = ShardedCorpus(prepared, shard_bytes, _CORPUS_ORDER)
    removable = _find_repeated_passages(corpus, window).filter(
        "NOT is_first OR copies > 1"
    )
    schema = (
        prepared.drop(*_CORPUS_ORDER)
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    deduplicated = corpus.visit(
        removable.select("shard", "first", "length", "is_first"),
        lambda shard, passages: _remove_repeats(
            shard, passages, automaton_words, unbroken
        ),
        schema,
    )
    return deduplicated.select(
        *[F.col(alias).alias(name) for name, alias in aliases.items()],
        "n_words",
        "n_removed",
    )


def find_passage_occurrences(
    docs: DataFrame,
    window: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Return all occurrences of repeated passages, for reviewing what ``remove_repeated_passages`` would remove.

    Each row has ``doc_id``, ``start`` and ``length`` in words, the passage's ``digest``, its total ``occurrences``
    and an ``is_first`` flag. A long repeat may be reported as several overlapping passages.

    Null, empty and short texts have no occurrences, and long texts are never truncated. Each copy of a duplicate
    row is listed, and null ids stay null. Other columns are ignored. Empty input produces empty output.
    """
    corpus = ShardedCorpus(
        _prepare_documents(docs, id_col, text_col), shard_bytes, _CORPUS_ORDER
    )
    return corpus.visit(
        _find_repeated_passages(corpus, window),
        lambda shard, passages: _list_occurrences(shard, passages, automaton_words),
        "doc_id long, start long, length long, digest binary, occurrences long, is_first boolean",
    )


def _prepare_documents(
    docs: DataFrame, id_col: str, text_col: str, **passthrough_cols: str
) -> DataFrame:
    base_cols = column(id_col).cast("long").alias("doc_id"), column(text_col).cast(
        "string"
    ).alias("text")
    projected = docs.select(
        *base_cols,
        *[column(name).alias(alias) for alias, name in passthrough_cols.items()],
    )
    return with_salt(projected, "doc_id", "turn", together=1)


def _find_repeated_passages(corpus: ShardedCorpus, window: int) -> DataFrame:
    """Return each shard's verified passages, with ``first`` as the word index of their first occurrence in it."""
    if window < 1:
        raise ValueError("window must be at least 1")
    buckets = corpus.count
    hash_counts = corpus.census(
        lambda shard: _hash_windows(WordIndex(shard["text"]), window)[1]
    )
    candidates = corpus.visit(
        hash_counts,
        lambda shard, totals: _find_candidate_passages(shard, totals, window, buckets),
        _PASSAGE_SCHEMA,
    )
    passages = _with_global_counts(candidates)
    counts_match = F.col("occurrences") - F.col("counted") == 0
    unverified = passages.filter(~counts_match)
    windows = _with_global_counts(
        corpus.visit(
            unverified,
            lambda shard, rows: _split_into_windows(shard, rows, window),
            _PASSAGE_SCHEMA,
        )
    )
    return passages.filter(counts_match).unionByName(windows.filter("occurrences > 1"))


def _with_global_counts(passages: DataFrame) -> DataFrame:
    """Add each passage's occurrence count across all shards, and flag the shard with its first occurrence."""
    # Every consumer reads the same rows and columns of one shuffle, so Spark computes the passages only once.
    non_null = passages.filter("digest IS NOT NULL AND counted IS NOT NULL")
    partitioned = non_null.repartitionById(get_shuffle_partitions(passages), "shard")
    sort_key = F.struct(
        F.isnull("doc_id"),
        *_CORPUS_ORDER,
        *partitioned.drop("digest", *_CORPUS_ORDER).columns,
    )
    totals = partitioned.groupBy("digest").agg(
        F.sum("copies").alias("occurrences"), F.min(sort_key).alias("earliest")
    )
    joined = partitioned.join(
        prepare_skew_lookup(totals, "digest").hint("merge"), "digest"
    )
    return joined.withColumn("is_first", sort_key.eqNullSafe(F.col("earliest"))).drop(
        "earliest"
    )


def _hash_windows(words: WordIndex, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every window."""
    starts = concat_ranges(words.firsts, np.maximum(words.counts - window + 1, 0))
    return starts, words.hashes(starts, window)


def _find_candidate_passages(
    shard: pa.Table, bucket_totals: pa.Table, window: int, buckets: int
) -> pa.Table:
    """Find runs of possibly repeated windows. Content-defined chunking splits long runs the same way everywhere."""
    words = WordIndex(shard["text"])
    starts, hashes = _hash_windows(words, window)
    totals = get_global_counts(hashes, bucket_totals, buckets)
    starts, hashes, totals = (values[totals > 1] for values in (starts, hashes, totals))
    is_boundary = run_start_mask(starts - np.arange(len(starts))) | run_start_mask(
        words.text_of(starts)
    )
    splits = np.flatnonzero(
        is_boundary
        | run_start_mask(totals)
        | (hashes < (1 << 64) // _WINDOWS_PER_PASSAGE)
    )
    lengths = np.diff(splits, append=len(starts)) + window - 1
    return _deduplicate_passages(
        shard,
        words,
        starts[splits],
        lengths,
        np.ones(len(splits), np.int64),
        totals[splits],
    )


def _split_into_windows(shard: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    """Split passages into their distinct individual windows."""
    window_counts = passages["length"].to_numpy() - window + 1
    starts = concat_ranges(passages["first"].to_numpy(), window_counts)
    copies, totals = (
        np.repeat(passages[name].to_numpy(), window_counts)
        for name in ("copies", "counted")
    )
    return _deduplicate_passages(
        shard,
        WordIndex(shard["text"]),
        starts,
        np.full(len(starts), window),
        copies,
        totals,
    )


def _deduplicate_passages(
    shard: pa.Table,
    words: WordIndex,
    starts: np.ndarray,
    lengths: np.ndarray,
    copies: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    """Aggregate word spans into one row per text digest."""
    names = ["digest", "first", "length", "copies", "counted"]
    spans = pa.table(
        [
            words.digests(starts, lengths),
            starts,
            lengths,
            copies,
            totals.astype(np.int64),
        ],
        names,
    )
    aggregations = [
        ("first", "min"),
        ("length", "min"),
        ("copies", "sum"),
        ("counted", "min"),
    ]
    passages = (
        spans.group_by("digest", use_threads=False)
        .aggregate(aggregations)
        .rename_columns(names)
    )
    doc_keys = shard.select(["shard", *_CORPUS_ORDER]).take(
        words.text_of(passages["first"].to_numpy())
    )
    return pa.table(passages.columns + doc_keys.columns, names + doc_keys.column_names)


def _encode_words(words: WordIndex, passage_mask: np.ndarray) -> str:
    """Encode each word as two characters to keep the automata small. Words found in no passage share one code.

    The two characters come from disjoint alphabets, so a match always starts on a word boundary.
    """
    word_ids = words.spelled.dictionary_encode().indices.to_numpy()
    needs_code = np.zeros(word_ids.max(initial=0) + 1, bool)
    needs_code[word_ids[passage_mask]] = True
    base = math.isqrt(np.count_nonzero(needs_code)) + 1
    first, second = np.divmod(np.cumsum(needs_code) * needs_code, base)
    return (
        (np.stack([first, second + base], axis=1) + 1)
        .astype("<u2")[word_ids]
        .tobytes()
        .decode("utf-16-le")
    )


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a mask over ``size`` words marking those covered by any span."""
    span_ends = np.zeros(size, np.int32)
    np.maximum.at(span_ends, starts, (starts + lengths).astype(np.int32))
    return np.maximum.accumulate(span_ends, out=span_ends) > np.arange(
        size, dtype=np.int32
    )


def _locate_passages(
    words: WordIndex, passages: pa.Table, automaton_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's starting word index, row index in ``passages`` and first-occurrence flag."""
    first_starts = passages["first"].to_numpy()
    lengths = passages["length"].to_numpy()
    encoded = _encode_words(words, _coverage_mask(first_starts, lengths, len(words)))
    spans = np.stack([first_starts, first_starts + lengths], axis=1) * _CHARS_PER_WORD

    def iter_matches(batch: slice) -> Iterator[int]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for row, (start, end) in enumerate(spans[batch].tolist(), batch.start):
            automaton.add_word(encoded[start:end], row)
        automaton.make_automaton()
        yield from chain.from_iterable(automaton.iter(encoded))

    matches = np.fromiter(
        chain.from_iterable(
            map(iter_matches, iter_weighted_batches(lengths, automaton_words))
        ),
        np.int64,
    )
    last_chars, rows = matches.reshape(-1, 2).T
    starts = (last_chars + 1) // _CHARS_PER_WORD - lengths[rows]
    in_one_text = words.text_of(starts) == words.text_of(last_chars // _CHARS_PER_WORD)
    starts = starts[in_one_text]
    rows = rows[in_one_text]
    return (
        starts,
        rows,
        passages["is_first"].to_numpy()[rows] & (starts == first_starts[rows]),
    )


def _remove_repeats(
    shard: pa.Table, passages: pa.Table, automaton_words: int, unbroken: Sequence[str]
) -> pa.Table:
    words = WordIndex(shard["text"])
    starts, rows, is_first = _locate_passages(words, passages, automaton_words)
    removed = _coverage_mask(
        starts[~is_first], passages["length"].to_numpy()[rows[~is_first]], len(words)
    )
    if unbroken:
        _unmark_partial_matches(
            words, removed, [re.compile(pattern.encode()) for pattern in unbroken]
        )
    texts = pc.if_else(pc.is_valid(shard["text"]), words.texts_without(removed), None)
    columns = {
        name: shard[name]
        for name in shard.column_names
        if name not in (*_CORPUS_ORDER, "shard")
    }
    return pa.table(
        columns
        | {
            "text": texts,
            "n_words": words.counts,
            "n_removed": row_sums(removed, words.counts),
        }
    )


def _unmark_partial_matches(
    words: WordIndex, removed: np.ndarray, patterns: Sequence[re.Pattern[bytes]]
) -> None:
    """Clear ``removed`` in place for partially removed matches. Matches that share a word are merged first."""
    removed_counts = row_sums(removed, words.counts)
    for text_index in np.flatnonzero(
        (removed_counts > 0) & (removed_counts < words.counts)
    ):
        merged_spans: list[list[int]] = []
        for start, end in sorted(
            span for pattern in patterns for span in words.matching(text_index, pattern)
        ):
            if merged_spans and start < merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            else:
                merged_spans.append([start, end])
        for start, end in merged_spans:
            removed[start:end] = removed[start:end].all()


def _list_occurrences(
    shard: pa.Table, passages: pa.Table, automaton_words: int
) -> pa.Table:
    words = WordIndex(shard["text"])
    starts, rows, is_first = _locate_passages(words, passages, automaton_words)
    doc_rows = words.text_of(starts)
    columns = {
        "doc_id": shard["doc_id"].take(doc_rows),
        "start": starts - words.firsts[doc_rows],
        "is_first": is_first,
    }
    return pa.table(
        columns
        | {
            name: passages[name].take(rows)
            for name in ("length", "digest", "occurrences")
        }
    )
