"""Test column expressions against known examples and equivalent Python calculations."""

from __future__ import annotations

import datetime as dt
import math
from random import Random

import pytest
from pyspark.sql import functions as F

from metrolens.functions import dates, display, numbers, text
from metrolens.sources.labor import series_geo_id

JUNE = dt.date(2020, 6, 1)

TEXT_EXAMPLES = {
    text.trimmed: {" \t a b\r\n ": "a b", " a\f": " a\f", " \t": "", None: None},
    text.is_blank: {" \t\r\n": True, "": True, None: True, " ": False, " a": False},
    text.parse_count: {"007": 7, " 12\r": 12, "9" * 12: 10**12 - 1}
    | dict.fromkeys(["9" * 13, "-1", "+1", "1.0", "", "１２", "1 ", None]),
    text.parse_number: {"-4.25": -4.25, " 5\t": 5.0, "0.1000000000000000055": 0.1}
    | dict.fromkeys(["5.", ".5", "1e3", "NaN", "Infinity", "4,1", "-", "1d", None]),
    text.parse_money: {
        "$265K": 265_000,
        "$1,250K": 1_250_000,
        "$265.5K": 265_500,
        " $950 ": 950,
        "$0K": 0,
    }
    | {
        "1.001K": 1001,
        "0." + "9" * 40 + "K": 999,
        "12.99": 12,
        "$" + "9" * 12 + "K": 10**15 - 1000,
    }
    | dict.fromkeys(
        [
            "",
            "N/A",
            "$1.4M",
            "-$5K",
            "$5k",
            "$5 K",
            "$5KK",
            "K",
            "$" + "9" * 13 + "K",
            None,
        ]
    ),
    text.strip_metro_suffix: {
        "Alpha, TX Metropolitan Statistical Area": "Alpha, TX",
        "Beta, MA Micropolitan Statistical Area": "Beta, MA Micropolitan Statistical Area",
    },
    series_geo_id: {"LAUMT482642000000003": "26420", "LAUMT4826": "26", "LAU": ""},
    dates.starts_with_date: dict.fromkeys(
        ["2020-06-30", "2020-06-01 00:00:00,5.2"], True
    )
    | dict.fromkeys(
        ["2020-06-31", "2020-06", "2020-6-1", " 2020-06-01", "202006", "0000-01-01"],
        False,
    ),
    dates.month_from_iso: dict.fromkeys(
        ["2020-06", "2020-06-30", "2020-06-01 00:00:00,5.2"], JUNE
    )
    | dict.fromkeys(
        ["2020-13", "2020-6-1", " 2020-06-01", "202006", "0000-01-01", None]
    ),
    dates.parse_period_date: dict.fromkeys(
        ["6/1/20", "06/01/2020", "2020-06-01", "\t6/1/2020 "], JUNE
    )
    | {
        "1/2/69": dt.date(1969, 1, 2),
        "1/2/68": dt.date(2068, 1, 2),
        "2/29/00": dt.date(2000, 2, 29),
    }
    | dict.fromkeys(
        [
            "2/29/2019",
            "13/1/2020",
            "0/1/2020",
            "1/1/199",
            "2020-6-1",
            "2020-06-01 00:00",
            "",
            None,
        ]
    ),
}

NUMBER_EXAMPLES = {
    numbers.finite: {1.5: 1.5} | dict.fromkeys([math.nan, math.inf, -math.inf, None]),
    numbers.round_half_even: {
        0.125: 0.12,
        0.135: 0.14,
        1.015: 1.01,
        2.675: 2.68,
        None: None,
    },
    numbers.floor_double: {-0.5: -1.0, 2.9: 2.0, 1e300: 1e300, None: None},
    display.format_percent: {
        55.0: "55.0%",
        -0.25: "-0.25%",
        -0.0: "0.0%",
        1e7: "10000000.0%",
        4e-5: "0.00004%",
    }
    | dict.fromkeys([math.nan, math.inf, None]),
    display.format_signed_change: {
        0.012345: "1.23%",
        -0.012345: "-1.23%",
        -0.0125: "-1.25%",
        -0.015: "-1.5%",
    }
    | {-0.012399: "-1.24%", 0.0: "0.0%", -1e-7: "0.0%", None: None},
    display.format_currency: {
        61234.5: "$61,234",
        61235.5: "$61,236",
        1e6: "$1,000,000",
        -0.2: "$0",
        math.nan: None,
    },
}


def evaluate(spark, function, inputs, data_type):
    rows = (
        spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        .select(function(F.col("x")))
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize(
    "function",
    [*TEXT_EXAMPLES, *NUMBER_EXAMPLES],
    ids=lambda function: function.__name__,
)
def test_column_function_returns_expected_values(spark, function):
    examples = (TEXT_EXAMPLES | NUMBER_EXAMPLES)[function]
    results = evaluate(
        spark, function, examples, "string" if function in TEXT_EXAMPLES else "double"
    )
    assert results == list(examples.values())


def test_period_codes_and_permit_dates_parse_only_valid_months(spark):
    periods = ["M06", "M13", "M00", "M6", "Q06", "m06", "M061"]
    assert (
        evaluate(
            spark, lambda x: dates.month_from_period(F.lit(2020), x), periods, "string"
        )
        == [JUNE] + [None] * 6
    )
    survey_dates = ["199906", "202099", "20206", "2020061", ""]
    assert (
        evaluate(
            spark,
            lambda x: dates.month_from_survey(x, F.lit(2020)),
            survey_dates,
            "string",
        )
        == [JUNE] + [None] * 4
    )


def test_floor_to_places_scales_before_flooring(spark):
    assert evaluate(
        spark, lambda x: numbers.floor_to_places(x, 2), [0.29, -8.181], "double"
    ) == [0.28, -8.19]


def test_clamp_preserves_null(spark):
    assert evaluate(
        spark, lambda x: numbers.clamp(x, -1, 1), [-3.0, 0.5, 2.0, None], "double"
    ) == [-1, 0.5, 1, None]


def test_display_formatting_matches_python(spark):
    rng = Random(1)
    fractions = [round(rng.uniform(0.001, 3), rng.randrange(3, 7)) for _ in range(5000)]
    formatted = evaluate(
        spark,
        lambda x: display.format_percent(x, from_fraction=True),
        fractions,
        "double",
    )
    assert formatted == [f"{round(x * 100 * 100) / 100}%" for x in fractions]
    incomes = [rng.randrange(4_000_000) / 2 for _ in range(5000)]
    assert evaluate(spark, display.format_currency, incomes, "double") == [
        f"${x:,.0f}" for x in incomes
    ]
