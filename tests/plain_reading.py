"""A plain, file-by-file reading of a folder of downloads, to hold the distributed one against."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

WHITESPACE = " \t\r\n"
CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",]*'
SALES_TEXT_COLUMNS = [
    "Table Id",
    "Region Type",
    "Region",
    "parent_metro_region",
    "parent_metro_code",
]
SALES_MEASURE_COLUMNS = [
    "Median Sale Price",
    "Median Dom",
    "months_of_supply",
    "New Listings",
    "Price Drops",
]


def read_archive_snapshot(
    data_dir: str, before: dt.datetime, first_state: bool = True
) -> dict[str, list[tuple[int, str]]]:
    """The numbered lines of each file of the archived folder at some time."""
    versions = defaultdict(list)
    first = {
        "download_lines": "downloads/",
        "labor_lines": "labor/",
        "permit_lines": "permits/",
    }
    prefixes = (
        first | {"national_rate_lines": "downloads/UNRATE.csv"} if first_state else {}
    )
    for table, prefix in (prefixes | {"fetch_lines": ""}).items():
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            time = dt.datetime.min if prefix else row["landed_at"]
            lines = versions[time, prefix + row.get("file_path", "")]
            lines += (
                [] if row["line_text"] is None else [(row["line_no"], row["line_text"])]
            )
    return {
        path: sorted(lines)
        for (time, path), lines in sorted(versions.items())
        if time < before
    }


def get_file_type(path: str) -> str:
    patterns = {
        "housing": ".*Metro_.*",
        **{
            name: rf"{name}\.csv"
            for name in ("metro_list", "region_lookup", "geo_crosswalk")
        },
        "labor": r"metro_series.*\.txt",
        "permits": r"ma(\d\d(0[1-9]|1[0-2])c|\d{4}a)\.txt",
        "national": r"UNRATE\.csv",
        "sales": r"sales_.*\.csv",
    }
    return next(
        (
            kind
            for kind, rule in patterns.items()
            if re.fullmatch(rule, path.split("/")[-1])
        ),
        "other",
    )


def number(
    text: str | None, pattern: str = r"-?[0-9]{1,12}(\.[0-9]+)?", kind: type = float
) -> float | None:
    text = (text or "").strip(WHITESPACE)
    return kind(text) if re.fullmatch(pattern, text) else None


def count(text: str | None) -> int | None:
    return number(text, "[0-9]{1,12}", int)


def price(text: str | None) -> int | None:
    found = re.fullmatch(
        r"([0-9]{1,12}(?:\.[0-9]+)?)(K?)",
        re.sub("[$,]", "", (text or "").strip(WHITESPACE)),
    )
    return found and int(Decimal(found[1]) * (1000 if found[2] else 1))


def parse_month(text: str | None) -> dt.date | None:
    layouts = {
        "%m/%d/%Y": r"\d\d?/\d\d?/\d{4}",
        "%m/%d/%y": r"\d\d?/\d\d?/\d\d",
        "%Y-%m-%d": r"\d{4}-\d\d-\d\d",
    }
    for layout, pattern in layouts.items():
        if re.fullmatch(pattern, text := (text or "").strip(WHITESPACE), re.ASCII):
            try:
                return dt.datetime.strptime(text, layout).date().replace(day=1)
            except ValueError:
                break
    return None


def entries(
    lines: list[tuple[int, str]], multiline: bool = False
) -> list[tuple[int, str]]:
    """The entries that are not blank, each with the number of its first line."""
    found, inside = [], False
    for place, line in lines:
        if not inside:
            found.append((place, []))
        found[-1][1].append(line.removeprefix("\ufeff").removesuffix("\r"))
        inside ^= multiline and line.count('"') % 2 == 1
    return [
        (place, text)
        for place, own in found
        if (text := "\n".join(own)).strip(WHITESPACE)
    ]


def parse_csv_rows(
    lines: list[tuple[int, str]], multiline: bool = False
) -> list[tuple[int, str, str, dict]]:
    """The line number, status, text and fields by heading of each entry below the header."""

    def fields(entry: str) -> list[str | None] | None:
        if not re.fullmatch(f"(?:(?>{CSV_FIELD_PATTERN}),)*", entry + ","):
            return None
        found = re.findall(f"({CSV_FIELD_PATTERN}),", entry + ",")
        return [
            (field[1:-1].replace('""', '"') if field[:1] == '"' else field) or None
            for field in found
        ]

    rows, content = [], entries(lines, multiline)
    for place, entry in content[1:]:
        headings = fields(content[0][1])
        own = fields(entry)
        status = (
            "bad_quotes"
            if None in (headings, own)
            else "surplus_fields" if len(own) > len(headings) else "ok"
        )
        rows.append(
            (
                place,
                status,
                entry,
                map_fields_by_header(headings, own) if status == "ok" else {},
            )
        )
    return rows


def map_fields_by_header(
    headings: list[str | None], fields: list[str | None]
) -> dict[str, str | None]:
    pairs = zip(headings, [*fields, *[None] * len(headings)], strict=False)
    return {
        (heading or "").strip(WHITESPACE): field
        for heading, field in reversed(list(pairs))
    }


def parse_sales_values(record: dict[str, str | None]) -> list:
    """The typed columns of a sales record."""
    values = [
        *map(record.get, SALES_TEXT_COLUMNS),
        parse_month(record.get("Period Begin")),
    ]
    for name in SALES_MEASURE_COLUMNS:
        changes = [
            record.get(name + ending)
            for ending in (("_mom", "_yoy") if "_" in name else (" Mom", " Yoy"))
        ]
        values.append(
            (price if name == "Median Sale Price" else number)(record.get(name))
        )
        values += map(number, changes) if name == "Price Drops" else changes
    return [*values, count(record.get("Inventory"))]


def account(kind: str, lines: list[tuple[int, str]]) -> tuple[int, int, float]:
    """A file's records, rejected lines and the sum of its figures."""
    figures = (
        []
        if kind == "other"
        else _MEASURE_PARSERS.get(kind, _parse_csv_measures)(kind, lines)
    )
    records = [own for own in figures if own is not None]
    return (
        len(records),
        len(figures) - len(records),
        float(sum(one or 0 for own in records for one in own)),
    )


def _parse_csv_measures(kind, lines):
    def figures(record):
        months = [
            name
            for name in record
            if kind == "housing" and re.match(r"(19|20)\d\d-(0[1-9]|1[0-2])", name)
        ]
        return (
            [price(record.get("Median Sale Price"))]
            if kind == "sales"
            else [number(record[one]) for one in months]
        )

    return [
        figures(record) if status == "ok" else None
        for _, status, _, record in parse_csv_rows(lines, kind == "sales")
    ]


def _parse_labor_measures(_, lines):
    header, *body = [text for _, text in entries(lines)] or [""]
    records = [
        map_fields_by_header(header.split("\t"), line.split("\t", header.count("\t")))
        for line in body
    ]
    return [
        (
            [number(record["value"])]
            if None not in map(record.get, ("series_id", "period", "value"))
            and number(record.get("year"), r"(19|20)\d\d")
            else None
        )
        for record in records
    ]


def _parse_permit_measures(_, lines):
    rows = [
        [one.strip(WHITESPACE) for one in text.replace(" " * 5, "").split(",")]
        for _, text in lines
    ]
    rows = [row for row in rows if row != [""]]
    upper, lower = rows[:2] if len(rows) > 1 else ([], [])
    headings = [
        f"{low} {high.replace('/', '')}"
        for low, high in zip(lower, upper + [""] * len(lower), strict=False)
    ]
    reported = [
        f"Units {size} rep" for size in ("1-unit", "2-units", "3-4 units", "5+ units")
    ]
    records = [
        map_fields_by_header(headings, row) if len(row) == len(headings) else {}
        for row in rows[2:]
    ]
    return [
        [count(one.get(name)) for name in reported] if one.get("Code CBSA") else None
        for one in records
    ]


def _parse_national_measures(_, lines):
    dated = [
        text
        for _, text in lines
        if re.match(r"\d{4}-", text) and parse_month(text[:10])
    ]
    return [[number([*text.split(","), None][1])] for text in dated]


_MEASURE_PARSERS = {
    "labor": _parse_labor_measures,
    "permits": _parse_permit_measures,
    "national": _parse_national_measures,
}
