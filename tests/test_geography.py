"""Test geo ID remapping with a crosswalk."""

from __future__ import annotations

import pytest

from metrolens.operators.geography import remap_geo_ids
from metrolens.schemas import INPUT_SCHEMAS
from metrolens.sources.crosswalk import STANDARD_REPLACEMENTS, standard_crosswalk
from tests.comparing import assert_rows


def test_remap_matches_exact_id_and_feed_without_chaining(spark):
    mappings = [("1", "labor", "2"), ("2", "labor", "3"), ("4", "sales", "5")]
    crosswalk = spark.createDataFrame(mappings, INPUT_SCHEMAS["geo_crosswalk"])
    codes = spark.createDataFrame(
        [("1",), ("11",), ("2",), ("4",), (None,)], "code string"
    )
    expected = [("1", "2"), ("11", "11"), ("2", "3"), ("4", "4"), (None, None)]
    assert_rows(remap_geo_ids(codes, crosswalk, "labor", source="code"), expected)


@pytest.mark.parametrize("feed", STANDARD_REPLACEMENTS)
def test_standard_replacements_are_idempotent(spark, feed):
    mappings = STANDARD_REPLACEMENTS[feed]
    crosswalk = standard_crosswalk(spark)
    codes = spark.createDataFrame([(code,) for code in mappings], "geo_id string")
    remapped_twice = remap_geo_ids(
        remap_geo_ids(codes, crosswalk, feed), crosswalk, feed
    )
    assert_rows(remapped_twice, [(code,) for code in mappings.values()])
