"""Default area code mappings, used when no crosswalk is supplied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.schemas import INPUT_SCHEMAS

# Maps each feed's metro codes to CBSA codes. Covers New England town areas and retired codes
# in the labor files, retired codes in the permit files, and metropolitan divisions in the sales export.
STANDARD_REPLACEMENTS = {
    "labor": {
        "11680": "49060",
        "19380": "19430",
        "36860": "36837",
        "39140": "39150",
        "70750": "12620",
        "70900": "12700",
        "71050": "12740",
        "71350": "13540",
        "71500": "13620",
        "71650": "14460",
        "71950": "14860",
        "72400": "15540",
        "72700": "18180",
        "73450": "25540",
        "73750": "28300",
        "73900": "29060",
        "74350": "30100",
        "74650": "30340",
        "74950": "31700",
        "75700": "35300",
        "76450": "35980",
        "76600": "38340",
        "76750": "38860",
        "77200": "39300",
        "77650": "40860",
        "78100": "44140",
        "78400": "45860",
        "78500": "47240",
        "79600": "49340",
    },
    "permits": {"19380": "19430", "31100": "31080", "39140": "39150", "42060": "42200"},
    "sales": {"16984": "16980", "19124": "19100", "31084": "31080", "41884": "41860"},
}


def standard_crosswalk(spark: SparkSession) -> DataFrame:
    """Return the default mappings as a ``geo_crosswalk`` table."""
    rows = [
        (old, feed, new)
        for feed, mapping in STANDARD_REPLACEMENTS.items()
        for old, new in mapping.items()
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["geo_crosswalk"])
