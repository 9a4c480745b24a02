"""Test diffing two snapshots of the trend measures, using synthetic data."""

from __future__ import annotations

from metrolens.plans.landing.refetch import diff_measures
from tests.building import month
from tests.comparing import assert_rows


def test_diff_measures_compares_value_sets_in_one_shuffle(spark, capsys):
    def create_measures_df(**amounts):
        rows = [
            ("10000", month(2020, 1), measure, amount)
            for measure, values in amounts.items()
            for amount in values
        ]
        return spark.createDataFrame(
            rows, "geo_id string, month date, measure string, amount double"
        )

    old_df = create_measures_df(same=[1.0], mixed=[1.0, 2.0, 9.0], lost=[4.0])
    new_df = create_measures_df(same=[1.0], mixed=[3.0, 9.0], won=[5.0])
    changes_df = diff_measures(old_df, new_df).drop("geo_id", "month")
    changes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = [
        ("mixed", "restated", 2.0, 3.0),
        ("lost", "removed", 4.0, None),
        ("won", "added", None, 5.0),
    ]
    assert_rows(changes_df, expected)
