"""Schemas of the input tables and the four warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from metrolens.periods import DEFAULT_PERIODS

PERMIT_COLUMNS = ("permit_1unit", "permit_2unit", "permit_3to4unit", "permit_5plus")

# The demographic variables that give the percentage of housing units in each type of building.
HOUSING_TYPE_VARIABLES = {
    "acsunt1det_p": "Single Family (detached)",
    "acsunt1att_p": "Single Family (attached)",
    "acsunt2_p": "Duplex",
    "acsunt3_p": "Triplex and Fourplex",
    "acsunt5_p": "5 to 9 Units",
    "acsunt10_p": "10 to 19 Units",
    "acsunt20_p": "20 to 49 Units",
    "acsunt50up_p": "50+ Units",
    "acsuntmob_p": "Mobile Homes",
}

# Month-over-month and year-over-year changes reported by the sales feed, as strings.
REPORTED_CHANGE_COLUMNS = tuple(
    f"{measure}_{horizon}"
    for measure in (
        "new_listings",
        "median_sale_price",
        "median_dom",
        "months_of_supply",
    )
    for horizon in ("mom", "yoy")
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The wide housing downloads are omitted because their month columns vary between downloads.
INPUT_SCHEMAS = {
    "metro_list": _build_schema(geo_id=_TEXT, geo_name=_TEXT),
    "region_lookup": _build_schema(region_id=_TEXT, geo_id=_TEXT),
    "geo_crosswalk": _build_schema(old_id=_TEXT, feed=_TEXT, new_id=_TEXT),
    "rate_multipliers": _build_schema(
        geo_id=_TEXT, geo_type=_TEXT, unemployment_multiplier=_DOUBLE
    ),
    "geo_attributes": _build_schema(
        std_geography_id=_TEXT,
        std_geography_name=_TEXT,
        **dict.fromkeys(
            [
                *DEFAULT_PERIODS.population_years,
                "owner_cy",
                "renter_cy",
                "vacant_cy",
                "tothu_cy",
            ],
            _LONG,
        ),
        **dict.fromkeys(
            ["popgrw10cy", "unemprt_cy", "medhinc_cy", *HOUSING_TYPE_VARIABLES], _DOUBLE
        ),
    ),
    "labor_lines": _build_schema(file_path=_TEXT, line_no=_LONG, line_text=_TEXT),
    "national_rate_lines": _build_schema(line_no=_LONG, line_text=_TEXT),
    "permit_lines": _build_schema(
        file_path=_TEXT, line_no=_LONG, line_text=_TEXT, landed_at=_TIME
    ),
    "download_lines": _build_schema(
        file_path=_TEXT, line_no=_LONG, line_text=_TEXT, landed_at=_TIME
    ),
    "fetch_lines": _build_schema(
        file_path=_TEXT, line_no=_LONG, line_text=_TEXT, landed_at=_TIME
    ),
    "sales_export": _build_schema(
        row_id=_LONG,
        **dict.fromkeys(
            ["table_id", "region_type", "region_name", "parent_metro_region"], _TEXT
        ),
        **dict.fromkeys(
            [
                "parent_metro_code",
                "period_begin",
                "median_sale_price",
                *REPORTED_CHANGE_COLUMNS,
            ],
            _TEXT,
        ),
        **dict.fromkeys(["median_dom", "months_of_supply", "new_listings"], _DOUBLE),
        **dict.fromkeys(["price_drops", "price_drops_mom", "price_drops_yoy"], _DOUBLE),
        inventory=_LONG,
        loaded_at=_TIME,
    ),
}

WAREHOUSE_SCHEMAS = {
    "permits_monthly": _build_schema(
        geo_id=_TEXT,
        month=_DATE,
        geo_name=_TEXT,
        **dict.fromkeys(PERMIT_COLUMNS, _LONG),
    ),
    "population_yearly": _build_schema(
        geo_id=_TEXT, year=_INT, geo_name=_TEXT, population=_LONG
    ),
    "market_trends": _build_schema(
        geo_id=_TEXT,
        month=_DATE,
        geo_name=_TEXT,
        **dict.fromkeys(
            ["home_value", "average_rent", "price_cut_share", "unemployment_rate"],
            _DOUBLE,
        ),
        **dict.fromkeys(PERMIT_COLUMNS, _LONG),
    ),
    "geo_lookup": _build_schema(geo_id=_TEXT, geo_name=_TEXT),
}


def attributes_schema(population_variables: Iterable[str]) -> StructType:
    """Return the ``geo_attributes`` schema, extended with any additional population variables."""
    base_types = {
        field.name: field.dataType for field in INPUT_SCHEMAS["geo_attributes"]
    }
    return _build_schema(**(base_types | dict.fromkeys(population_variables, _LONG)))


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source_name``."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def conform_schema(
    df: DataFrame, schema: StructType, optional: Iterable[str] = ()
) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match ``schema``, keeping extra columns unchanged at the end.

    Missing ``optional`` columns are added as typed nulls, and values that cannot be cast become null.
    """
    actual_columns = df.columns
    expected_columns = schema.fieldNames()
    require_columns(actual_columns, set(expected_columns) - set(optional), "The table")
    cast_columns = [
        (F.col(field.name) if field.name in actual_columns else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return df.select(
        *cast_columns,
        *[name for name in actual_columns if name not in expected_columns],
    )
