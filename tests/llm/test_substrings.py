"""Test passage deduplication against a brute-force sliding-window implementation."""

from __future__ import annotations

import random

import pytest

from metrolens.llm.substrings import find_passage_occurrences, remove_repeated_passages
from metrolens.llm.support import census
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    get_executed_plan,
    prose,
    words_of,
)


def assert_equals_brute_force(spark, texts, window_size, **options):
    seen, expected = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            removed_positions.update(
                range(start, start + window_size) if passage in seen else ()
            )
            seen.add(passage)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append((doc_id, retained_words, len(words), len(removed_positions)))
    rows = remove_repeated_passages(
        create_df(spark, enumerate(texts)), window_size, **options
    ).collect()
    assert (
        sorted(
            (row.doc_id, words_of(row.text), row.n_words, row.n_removed) for row in rows
        )
        == expected
    )


def generate_overlapping_texts():
    rng = random.Random(2)
    base_words = prose(rng, 900)
    shared_passage = prose(rng, 35)
    texts = [apply_random_edits(rng, base_words, rng.randrange(12)) for _ in range(20)]
    texts += [
        prose(rng, 30)
        + shared_passage[rng.randrange(9) :]
        + prose(rng, rng.randrange(30))
        for _ in range(60)
    ]
    texts += [prose(rng, 70) for _ in range(40)] + [
        base_words[:20],
        base_words[:19],
        shared_passage * 4,
    ]
    return [
        " ".join(words) for words in rng.sample(texts, len(texts))
    ] + EDGE_CASE_TEXTS


def test_handles_near_duplicates_and_shared_passage_across_shards_and_automata(spark):
    assert_equals_brute_force(
        spark, generate_overlapping_texts(), 20, shard_bytes=6000, automaton_words=500
    )


@pytest.mark.parametrize("window", [1, 6])
def test_handles_overlapping_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(3)
    texts = [" ".join(prose(rng, rng.randrange(40), 3)) for _ in range(50)]
    assert_equals_brute_force(spark, texts + EDGE_CASE_TEXTS * 2, window)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(census, "_slots", lambda hashes, buckets: hashes >> 53)
    assert_equals_brute_force(spark, generate_overlapping_texts(), 20)


def test_handles_very_long_and_periodic_texts(spark):
    long_text = " ".join(prose(random.Random(4), 150_000))
    assert_equals_brute_force(
        spark, [long_text, "a b " * 40_000, f"start {long_text} end", "x" * 500_000], 20
    )


def test_preserves_whitespace_and_extra_columns_for_edge_case_rows(spark):
    rows = [
        (None, "a b c", 1, "no id"),
        (1, " a\tb  c\n", 2, "first"),
        (2, "Top\n\na b c\nEnd.\n", 3, None),
        (3, "x y z", 4, "twice"),
        (3, "x y z", 4, "twice"),
        (4, None, 5, "null"),
    ]
    docs_df = create_df(
        spark,
        [(*row, "old") for row in rows],
        f"{DOCUMENT_SCHEMA}, shard int, `a.b` string, n_words string",
    )
    deduplicated_df = remove_repeated_passages(docs_df, 3)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "shard",
        "a.b",
        "n_words",
        "n_removed",
    ]
    expected = [
        (None, "", 1, "no id", 3, 3),
        (1, " a\tb  c\n", 2, "first", 3, 0),
        (2, "Top\n\nEnd.\n", 3, None, 5, 3),
        (3, "x y z", 4, "twice", 3, 0),
        (3, "", 4, "twice", 3, 3),
        (4, None, 5, "null", 0, 0),
    ]
    assert_rows(deduplicated_df, expected)


def test_finds_all_passage_occurrences(spark):
    docs_df = create_df(
        spark, [(7, "p a b c d q a b c d"), (5, "r s a b c d"), (9, "a b x")]
    )
    occurrences_df = find_passage_occurrences(docs_df, 3).select(
        "doc_id", "start", "length", "occurrences", "is_first"
    )
    assert_rows(
        occurrences_df, [(5, 2, 4, 3, True), (7, 1, 4, 3, False), (7, 6, 4, 3, False)]
    )


def test_all_passes_reuse_one_text_scan_and_shuffle(spark, small_dir):
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    deduplicated_df.collect()
    plan = get_executed_plan(deduplicated_df).split("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("FlatMapCoGroupsInArrow")) == (1, 3)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_df(spark, [])).count() == 0


def test_retained_occurrence_is_stable_when_adding_row_with_same_id(spark):
    def collect_retained_rows(rows_per_id):
        rows = [
            (doc_id, f"a b {doc_id} {n}" if n < 4 else str(n))
            for doc_id in range(9)
            for n in range(rows_per_id)
        ]
        return sorted(
            remove_repeated_passages(create_df(spark, rows), 3)
            .filter("text LIKE 'a b %'")
            .collect()
        )

    assert len(
        baseline_rows := collect_retained_rows(16)
    ) == 9 and baseline_rows == collect_retained_rows(17)


def test_unbroken_pattern_matches_are_never_partially_removed(spark):
    texts = ["a b c k: k: 1", "a b c k: k: 2", "x a b c k: k: 1"]
    deduplicated_df = remove_repeated_passages(
        create_df(spark, enumerate(texts)), 3, unbroken=[r"k: \d", "k: k"]
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"), enumerate([texts[0], "k: k: 2", "x "])
    )


def test_finds_occurrences_in_edge_case_and_duplicate_rows(spark):
    rows = [(3, text, "mine") for text in EDGE_CASE_TEXTS] + [
        (None, "p q r", "mine"),
        *[(1, "p q r", None)] * 2,
    ]
    occurrences_df = find_passage_occurrences(
        create_df(spark, rows, f"{DOCUMENT_SCHEMA}, start string"), 3
    )
    assert_rows(
        occurrences_df.select("doc_id", "start", "is_first"),
        [(1, 0, True), (1, 0, False), (None, 0, False)],
    )
    assert find_passage_occurrences(create_df(spark, [])).count() == 0
