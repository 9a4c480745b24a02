"""Builders for small input tables. All names, codes and values in the tests are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from metrolens.schemas import INPUT_SCHEMAS
from metrolens.sources.housing import METRIC_TABLES

_SIZES = ("1-unit", "2-units", "3-4 units", "5+ units")
PERMIT_HEADERS = [
    "Survey,CSA,CBSA,CBSA," + ",".join([*_SIZES, *[f"{size} rep" for size in _SIZES]]),
    "Date,Code,Code,Name" + ",Units" * 8,
]


def month(year: int, month_number: int) -> dt.date:
    """Return the first day of a month. A ``month_number`` outside 1-12 rolls over into another year."""
    year_offset, month_index = divmod(month_number - 1, 12)
    return dt.date(year + year_offset, month_index + 1, 1)


def _build_schema(name: str, rows: list[dict]) -> pa.Schema:
    if name in INPUT_SCHEMAS:
        return to_arrow_schema(INPUT_SCHEMAS[name])
    columns = {
        "region_id": pa.string(),
        "file_name": pa.string(),
        "size_rank": pa.int32(),
        "region_name": pa.string(),
    }
    if name != "rents_wide":
        columns |= {"region_type": pa.string(), "state_name": pa.string()}
    month_cols = sorted(
        {column for row in rows for column in row if column.startswith("m2")}
        or {"m2014_01"}
    )
    return pa.schema(columns | dict.fromkeys(month_cols, pa.float64()))


def write_table(path: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows of the named input table to one Parquet file. Tuples must follow the schema's column order."""
    rows = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(INPUT_SCHEMAS[name].names, row, strict=True))
        )
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _build_schema(name, rows)), path)


def write_feeds(folder: Path, **tables: Iterable[dict | tuple] | None) -> str:
    """Write all input tables. Omitted tables are written empty, and tables set to ``None`` are skipped."""
    for name in [*INPUT_SCHEMAS, *METRIC_TABLES.values()]:
        if (rows := tables.get(name, [])) is not None:
            write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_raw_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write raw text files from a mapping of relative paths to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def download(
    region_id: str | None,
    name: str | None,
    values: Mapping[dt.date, float | None],
    **fields: object,
) -> dict:
    """Build one row of a wide-format housing table."""
    row = {
        "region_id": region_id,
        "region_name": name,
        "file_name": "Metro_zhvi.csv",
        **fields,
    }
    return row | {f"m{day:%Y_%m}": value for day, value in values.items()}


def labor_line(
    area: str, day: dt.date, value: object, measure: str = "03", seasonal: str = "U"
) -> str:
    """Build one complete line of a labor file."""
    return f"LA{seasonal}MT48{area}000000{measure}   \t{day.year}\tM{day.month:02}\t  {value}\t"


def permit_line(date: str, area: str, name: str, *counts: object) -> str:
    """Build a data line matching ``PERMIT_HEADERS``, with the given reported counts and all estimates set to 999."""
    return ",".join(map(str, [date, 1, area, name, 999, 999, 999, 999, *counts]))


def file_lines(
    path: str, lines: Iterable[str], landed_at: dt.datetime = dt.datetime(2015, 1, 1)
) -> list[dict]:
    """Build the input rows for a text file, one per line."""
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "landed_at": landed_at,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def sales_row(
    table_id: str | None,
    day: dt.date | str | None,
    price: int | str | None,
    **fields: object,
) -> dict:
    """Build one sales export row without a ``row_id``."""
    return {
        "table_id": table_id,
        "region_type": "metro",
        "period_begin": day.isoformat() if isinstance(day, dt.date) else day,
        "median_sale_price": f"${price}" if isinstance(price, int) else price,
        "loaded_at": dt.datetime(2020, 7, 1),
        **fields,
    }


def with_row_ids(sales: Iterable[dict]) -> list[dict]:
    """Add a sequential ``row_id`` to each sales row, starting at 1."""
    return [row | {"row_id": row_id} for row_id, row in enumerate(sales, start=1)]
