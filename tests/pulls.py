"""Three batches of synthetic raw downloads, with many deliberately malformed lines."""

from __future__ import annotations

import datetime as dt

from tests.building import file_lines

ARRIVAL_TIMES = {
    "july": dt.datetime(2020, 7, 31, 23),
    "august": dt.datetime(2020, 8, 1),
    "late": dt.datetime(2021, 1, 1),
}
DOWNLOADED_FILES = {
    "july/Metro_zhvi.csv": [
        " \r",
        '\ufeff"RegionID", RegionName ,2013-12-31,2014-01-31,2014-01-31,2014-13\r',
        '1,"Alpha, ""A""\\",9,100,x,x\r',
        '2,Beta,n/a,"1,234"',
        "1,too,1,2,3,4,many",
        '1,stray " quote,1,2',
        "3",
    ],
    "july/Metro_ZORI.csv": [
        "2014-01,RegionName,RegionID",
        " 7.5 ,Other name,1",
        '8,"",1',
        "9,,",
    ],
    "july/metro_list.csv": [
        "Geo_Name,Geo_ID",
        "Alpha,10000",
        "Again,10000",
        "Beta,20000",
        "No id",
    ],
    "july/region_lookup.csv": [
        "RegionID,Geo_ID",
        "1,10000",
        "1,10000",
        "2,20000",
        "3,30000",
        ",10000",
    ],
    "july/geo_crosswalk.csv": [
        "Feed,Old_ID,New_ID",
        "labor,70000,20000",
        "labor,70000,10000",
        "labor,1,",
    ],
    "july/notes.txt": ["a,b", "1,2,3"],
    "august/Metro_zhvi.csv": ["RegionName,RegionID,2014-02-28", "Alpha,1,101"],
    "august/Metro_stock.csv": ["RegionID,RegionName,2014-02,2014-03", "1,Alpha,55,56"],
    "august/metro_series_update.txt": [
        "year\tseries_id \tperiod\tvalue",
        "2014\tLAUMT487000000000003\tM01\t 4.5\r",
        "2014\tLAUMT481000000000003\tM02\t4.6\tP",
        "2014\tLAUMT481000000000003\tM03",
        "year\tseries_id\tperiod\tvalue",
    ],
    "late/Metro_header_only.csv": ["RegionID,RegionName,2014-01"],
    "late/Metro_price_cut.csv": ['RegionID,"RegionName,2014-01', "1,Alpha,0.1"],
    "late/metro_list.csv": ["", " "],
}


def build_download_lines() -> list[dict]:
    """Build the ``download_lines`` rows for ``DOWNLOADED_FILES``."""
    return [
        row
        for path, lines in DOWNLOADED_FILES.items()
        for row in file_lines(path, lines, ARRIVAL_TIMES[path.partition("/")[0]])
    ]
