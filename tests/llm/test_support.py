"""Test the helpers shared by the corpus operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from metrolens.llm.support.components import connected_components
from metrolens.llm.support.tiles import replicate_to_tiles
from metrolens.llm.support.word_cache import WordCache
from metrolens.llm.support.words import WordIndex
from tests.comparing import assert_rows
from tests.llm.corpora import create_df, find_connected_components, words_of


@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c ", max_size=12), max_size=5))
def test_word_index_splits_on_ascii_whitespace(texts):
    word_index = WordIndex(pa.array(["before", *texts], pa.string())[1:])
    assert word_index.spelled.to_pylist() == [
        f"{word} ".encode() for text in texts for word in words_of(text)
    ]
    assert word_index.counts.tolist() == [len(words_of(text)) for text in texts]
    assert word_index.texts_without(np.zeros(len(word_index), bool)).to_pylist() == [
        text or "" for text in texts
    ]


def test_word_cache_returns_all_ids_when_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(max_bytes=40)
    for words in ([b"ab", b"c", b"ab", b"def"], [b"ab", b"def", b"g", b"ab"]):
        ids, counts = cache.encode(pa.array(words), np.array([3, 0, 1]), encode)
        assert bytes(ids.tolist()) == b"".join(words)
        assert counts.tolist() == [len(b"".join(words[:3])), 0, len(words[3])]
    assert cache_misses.count(b"ab") == 1 and cache_misses.count(b"def") == 2


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    node_ids = random.Random(1).sample(range(-50, 150), 200)
    edges = [
        *zip(node_ids[:59], node_ids[1:60], strict=True),
        *((node_ids[60], leaf_id) for leaf_id in node_ids[61:150]),
        (node_ids[199],) * 2,
    ]
    expected = [
        (node_id, component_id)
        for node_id, component_id in find_connected_components(node_ids, edges).items()
        if node_id != component_id
    ]
    assert_rows(
        connected_components(create_df(spark, edges * 2, "one long, other long")),
        expected,
    )


def test_tiles_have_bounded_size_and_pair_each_host_with_each_row_once(spark):
    input_df = spark.range(120).selectExpr(
        "id", "id < 60 AS is_host", "4L AS host_lanes", "3L AS guest_lanes"
    )
    rows_by_tile = {}
    for row in replicate_to_tiles(input_df, "id").collect():
        rows_by_tile.setdefault((row.low, row.high), []).append(row)
    candidate_pairs = [
        (left.id, right.id)
        for tile_key, tile_rows in rows_by_tile.items()
        for left in tile_rows
        for right in tile_rows
        if left.id < right.id and tuple(sorted([left.lane, right.lane])) == tile_key
    ]
    assert sorted(candidate_pairs) == [
        (left_id, right_id)
        for left_id in range(60)
        for right_id in range(left_id + 1, 120)
    ]
    assert max(map(len, rows_by_tile.values())) < 60
