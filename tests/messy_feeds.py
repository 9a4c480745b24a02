"""Small synthetic feeds, deliberately corrupted at a much higher rate than real data."""

from __future__ import annotations

import datetime as dt
import math
from random import Random

from metrolens.periods import DEFAULT_PERIODS
from metrolens.schemas import HOUSING_TYPE_VARIABLES, REPORTED_CHANGE_COLUMNS
from tests.building import (
    PERMIT_HEADERS,
    download,
    file_lines,
    labor_line,
    month,
    with_row_ids,
    permit_line,
    sales_row,
)
from tests.pulls import build_download_lines

_METROS = ["26420", "00100", "0A200", "30000", "40000", "50000", "60000", "70000"]
_NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_SUFFIX = " Metropolitan Statistical Area"


class _MessyRandom(Random):
    def spoil(self, value: object, *defects: object, chance: float = 0.1) -> object:
        return self.choice(defects) if self.random() < chance else value


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all thirteen input tables."""
    rng = _MessyRandom(seed)
    return {
        **_generate_dimension_tables(),
        "geo_attributes": _generate_geo_attributes(rng),
        "home_values_wide": _generate_download_rows(
            rng, "Metro_zhvi.csv", month(2012, 6), 200_000
        ),
        "rents_wide": _generate_download_rows(
            rng, "Metro_ZORI.csv", month(2014, 1), 1_000
        ),
        "price_cuts_wide": _generate_download_rows(
            rng, "Metro_price_cut.csv", month(2018, 1), 100
        ),
        "labor_lines": _labor(rng),
        "national_rate_lines": _generate_national_lines(rng),
        "permit_lines": _generate_permit_rows(rng),
        "sales_export": _sales(rng),
        "download_lines": build_download_lines(),
    }


def _generate_dimension_tables() -> dict[str, list]:
    names = [
        f"Élan-Ridge, TX{_SUFFIX}",
        " PADDED, OH ",
        None,
        "Twin, MA",
        "twin-Other, ma-NH",
        "Long" * 20,
        "No comma",
    ]
    id_changes = [
        "A>B",
        "B>C",
        "C>D",
        "D>E",
        "E>30000",
        "F>C",
        "SELF>SELF",
        "X>Y",
        "Y>X",
        "40000>X",
        "00100>A",
    ]
    return {
        "metro_list": [
            *zip(_METROS, names, strict=False),
            ("26420", "Überlong second name"),
            (None, "No id, TX"),
            ("99999", "United States"),
            ("80000", f"Only listed{_SUFFIX}{_SUFFIX}"),
        ],
        "region_lookup": [
            *[(f"r{metro}", metro) for metro in [*_METROS, "99999", "26420"]],
            ("second", "26420"),
            ("r00100", "0A200"),
            ("unmapped", None),
            (None, "30000"),
        ],
        "geo_crosswalk": [
            *[
                (old_id, feed, new_id)
                for feed in ("labor", "permits", "sales")
                for old_id, new_id in [("OLD01", "26420")]
            ],
            ("OLD02", "labor", "OLD01"),
            ("2642", "sales", "11111"),
            ("ALIAS", "sales", "99999"),
            *[
                (pair.split(">")[0], "history", pair.split(">")[1])
                for pair in id_changes
            ],
        ],
        "rate_multipliers": [
            *[(metro, "US.CBSA", 0.62) for metro in _METROS[:4]],
            ("26420", "US.CBSA", 0.5),
            ("26420", "us.cbsa", 0.1),
            ("40000", "US.CBSA", math.nan),
            ("50000", None, 0.7),
            ("90000", "US.CBSA", 0.9),
            (None, "US.CBSA", 0.8),
        ],
    }


def _generate_geo_attributes(rng: _MessyRandom) -> list[dict]:
    count_columns = [
        *DEFAULT_PERIODS.population_years,
        "owner_cy",
        "renter_cy",
        "vacant_cy",
        "tothu_cy",
    ]
    return [
        {
            "std_geography_id": geo_id,
            "std_geography_name": rng.spoil(
                f"Name {geo_id}{_SUFFIX}", None, "𝔸" * 50, "𝔸" * 51, chance=0.4
            ),
            **{
                name: rng.spoil(rng.randrange(900, 910), None, 0, 2**31, chance=0.06)
                for name in count_columns
            },
            **{
                name: rng.spoil(rng.random(), *_NULL_OR_NON_FINITE)
                for name in HOUSING_TYPE_VARIABLES
            },
            "popgrw10cy": rng.choice([-0.25, -0.0, 1.0, 2.35]),
            "unemprt_cy": rng.spoil(13.2, 0.0, math.nan, chance=0.3),
            "medhinc_cy": rng.spoil(
                rng.randrange(61_230, 61_240) + 0.5, *_NULL_OR_NON_FINITE
            ),
        }
        for geo_id in [*_METROS[:5], *_METROS[6:], "80000", "102001", "99999"]
    ]


def _generate_download_rows(
    rng: _MessyRandom, file_name: str, start: dt.date, base_value: int
) -> list[dict]:
    regions = [(f"r{metro}", f"Region {metro}") for metro in [*_METROS, "99999"]]
    regions += [
        ("second", None),
        (None, "No id"),
        ("unmapped", " éLAN , tx"),
        ("absent", "TWIN, MA"),
        ("lost", ", TX"),
    ]
    months = [
        day
        for offset in range(100)
        if (day := month(start.year, start.month + offset)) <= month(2020, 6)
    ]
    rows = []
    for region_id, name in regions:
        cycle_scale = rng.uniform(5, 12)
        values = [
            float(round(base_value * (1 + math.sin(offset / cycle_scale) / 9), -1))
            for offset in range(len(months))
        ]
        cells = [
            rng.spoil(value, *_NULL_OR_NON_FINITE, 0.0, -5.0, value + 0.5, 3e9)
            for value in values
        ]
        state = rng.choice(["TX", "OH", None])
        rows.append(
            download(
                region_id, name, dict(zip(months, cells, strict=True)), state_name=state
            )
        )
    non_metro_row = rows[0] | {"file_name": file_name.lower()}
    return [row | {"file_name": file_name} for row in [*rows, rows[3]]] + [
        non_metro_row
    ]


def _labor(rng: _MessyRandom) -> list[dict]:
    lines = []
    for area in [*_METROS[:-2], "70000", "OLD01", "OLD02"]:
        for day in [
            month(2011, month_no) for month_no in range(6, 115) if rng.random() < 0.95
        ]:
            for measure, seasonal in [
                ("03", "U"),
                ("04", "U"),
                ("06", "U"),
                ("03", "S"),
            ]:
                value = rng.spoil(
                    rng.randrange(20, 90) / 10,
                    "-",
                    "",
                    "4,1",
                    "1e1",
                    "5.",
                    ".5",
                    "0",
                    "-3",
                    "NaN",
                )
                line = labor_line(area, day, value, measure, seasonal)
                defects = [
                    line[:-1],
                    line + "R\tsee note\t\r",
                    line.lower(),
                    line[:30],
                    " " + line,
                    line + "\r",
                ]
                lines.append(
                    rng.spoil(
                        line,
                        *defects,
                        line.replace("\tM0", "\tM"),
                        line.replace("M12", "M13"),
                    )
                )
    invalid_lines = [
        "series_id \tyear\tperiod\tvalue\tfootnote_codes",
        "",
        " \t ",
        "LAU03\t2015\tM01\t1",
        "\t2015\t\t",
    ]
    invalid_lines += ["x\t1899\tM01\t1\t", "x\t２０１５\tM01\t1\t"]
    revisions = [line.replace("\t  ", "\t 1") for line in rng.sample(lines, 150)]
    return [
        *file_lines("a/series.txt", invalid_lines + lines),
        *file_lines(
            "a/series_addendum.txt",
            [*revisions, labor_line("60000", month(2016, 5), 4.4)],
        ),
        *file_lines("B/series.txt", rng.sample(revisions, 30)),
    ]


def _generate_national_lines(rng: _MessyRandom) -> list[tuple]:
    lines = [
        "Preamble, 2020-01-01,1.0",
        "observation_date,RATE",
        "2015-02-30,1.0",
        " 2015-01-01,1.0",
        "2015-03-15",
    ]
    for month_no in range(1, 128):
        rate = rng.spoil(rng.choice(["5.0", "4.125", " 1.015 ", "6.6\r"]), ".", "")
        lines += [
            f"{month(2010, month_no)}{rng.spoil('', ' 00:00:00')},{rate}"
        ] * rng.spoil(1, 0, 2)
    return list(enumerate(lines, start=1))


def _generate_permit_file(rng: _MessyRandom, date: str) -> list[str]:
    lines = []
    for area in rng.sample([*_METROS, "OLD01", "A", "F", "", "ELEVENCHARS"], 11):
        counts = [
            rng.spoil(rng.randrange(40), "", "-1", "1.0", " 7\t", "9" * 12, "9" * 13)
            for _ in range(4)
        ]
        name = rng.spoil(f"Town {area}       TX  ", "Comma, TX", "", "Renamed")
        line = permit_line(
            rng.spoil(date, "201413", "", "199903", date[:5]), area, name, *counts
        )
        lines += [rng.spoil(line, line[:20], line + "\r", " " * 7)] * rng.spoil(1, 2)
    upper_header, lower_header = PERMIT_HEADERS
    headers = rng.spoil(
        [upper_header, lower_header],
        ["", upper_header.replace("CBSA", "CBSA/", 1), "  ", lower_header + "\r"],
        [upper_header.removesuffix(",5+ units rep"), lower_header],
        [upper_header.replace("1-unit,", "1-unit rep,"), lower_header],
        [upper_header, lower_header.replace("Name", "Title")],
        chance=0.3,
    )
    if headers == PERMIT_HEADERS and rng.random() < 0.3:
        return [",".join(reversed(line.split(","))) for line in headers + lines]
    return headers + lines


def _generate_permit_rows(rng: _MessyRandom) -> list[dict]:
    rows = []
    for year in range(2002, 2021):
        if year != 2005:
            rows += file_lines(
                f"a/ma{year}a.txt",
                _generate_permit_file(rng, f"{year}99"),
                dt.datetime(year + 1, 5, 1),
            )
    files_without_data = {
        month(2017, 2): PERMIT_HEADERS,
        month(2017, 3): [" "],
        month(2017, 4): PERMIT_HEADERS[:1],
    }
    for day in [month(2013, month_no) for month_no in range(12, 94)]:
        if day in (month(2016, 10), month(2020, 7)):
            continue
        for folder in rng.spoil(["a"], ["b"], ["a", "b"], chance=0.3):
            landed_at = dt.datetime(day.year, day.month, 28) + dt.timedelta(
                days=rng.spoil(30, 400, 800)
            )
            lines = files_without_data.get(day) or _generate_permit_file(
                rng, f"{day:%Y%m}"
            )
            rows += file_lines(f"{folder}/ma{day:%y%m}c.txt", lines, landed_at)
    for name in [
        "ma1610c.txt.bak",
        "ma1613c.txt",
        "MA1610C.TXT",
        "xma1610c.txt",
        "ma1610c.txt/notes",
        "ma1610cxtxt",
    ]:
        rows += file_lines(f"a/{name}", _generate_permit_file(rng, "201610"))
    return rows


def _generate_sale_row(
    rng: _MessyRandom,
    table_id: str | None,
    region_type: str,
    parent_code: str | None,
    day: dt.date,
) -> dict:
    dates = [
        f"{day}",
        f"{day.month}/1/{day.year}",
        f"{day:%m/15/%y}",
        f"\t{day:%m/%d/%Y} ",
    ]
    bad_dates = [
        None,
        "",
        "2/30/2019",
        "13/1/2019",
        "2019-6-1",
        "1/1/99",
        "1/1/68",
        "1/1/199",
        "2019-06-01 00:00",
    ]
    thousands = rng.randrange(200, 206)
    prices = [
        f"${thousands}K",
        f"${thousands},500",
        f" ${thousands}.5K\r",
        f"{thousands}.1239K",
    ]
    bad_prices = [
        None,
        "",
        " ",
        "N/A",
        "$1.4M",
        "$0K",
        "-$5K",
        f"${thousands}0K",
        "$20K",
        "$5.K",
        "$200 K",
        "0.9",
    ]
    double_columns = [
        "median_dom",
        "months_of_supply",
        "price_drops",
        "price_drops_mom",
        "price_drops_yoy",
    ]
    return sales_row(
        table_id,
        rng.spoil(rng.choice(dates), *bad_dates, chance=0.03),
        rng.spoil(rng.choice(prices), *bad_prices),
        region_type=rng.spoil(region_type, None, "Metro", "county", chance=0.03),
        region_name=rng.spoil(
            f"Area {table_id}",
            None,
            "",
            'Says "hi", twice',
            "Two\nlines",
            " Ünï ",
            "back\\",
        ),
        parent_metro_region=rng.spoil(
            f"Metro {parent_code}, TX", None, "", 'A "b"\r\nc', chance=0.3
        ),
        parent_metro_code=rng.spoil(parent_code, None, "30000", chance=0.03),
        inventory=rng.spoil(5, None, 6, chance=0.3),
        new_listings=rng.spoil(
            rng.randrange(1, 9) + 0.125, *_NULL_OR_NON_FINITE, 0.0, chance=0.02
        ),
        loaded_at=dt.datetime(day.year, day.month, 1)
        + dt.timedelta(days=rng.spoil(50, 5, 60, 61, 95, 95.01, 500)),
        **{
            name: rng.spoil(
                rng.choice([0.0, 0.125, 1.015, -0.012399, -1e-7]), *_NULL_OR_NON_FINITE
            )
            for name in double_columns
        },
        **{
            name: rng.spoil(f"{rng.randrange(-30, 30) / 10}%", None, "n/a", " 2%% ")
            for name in REPORTED_CHANGE_COLUMNS
        },
    )


def _sales(rng: _MessyRandom) -> list[dict]:
    regions = [
        ("1400", "national", None),
        ("OLD01", "metro", "OLD01"),
        (None, "metro", None),
        ("", "place", "00100"),
    ]
    regions += [(metro, "metro", metro) for metro in _METROS[:5]]
    regions += [
        (f"z{i}", "zip code", rng.choice(["26420", "OLD01", "NOROW"]))
        for i in range(14)
    ]
    rows = [_generate_sale_row(rng, "ALIAS", "metro", None, month(2019, 3))]
    for region in regions:
        for month_no in range(rng.spoil(1, 25, 40, chance=0.25), 43):
            versions = [
                _generate_sale_row(rng, *region, month(2017, month_no))
                for _ in range(rng.spoil(1, 0, 2, 3))
            ]
            rows += versions + rng.spoil([], versions)
    rows += [
        _generate_sale_row(rng, "00100", "metro", "00100", month(2020, 5))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return with_row_ids(rows)
