"""Test the raw file readers on synthetic downloads, some deliberately malformed."""

from __future__ import annotations

import csv
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metrolens.operators.rows import create_local_df
from metrolens.plans.landing.ingest import ingest_landed_files
from metrolens.plans.landing.typed import stack_downloads
from metrolens.schemas import INPUT_SCHEMAS
from metrolens.sinks.outputs import Outputs
from metrolens.sources import files
from metrolens.sources.entries import merge_multiline_records
from metrolens.sources.lines import scan_lines
from tests.building import write_raw_files, month
from tests.comparing import assert_rows
from tests.plain_reading import entries
from tests.settings import configured

EXPORT_COLUMNS = [
    name
    for name in INPUT_SCHEMAS["sales_export"].names
    if name not in ("row_id", "loaded_at")
]


def write_export(
    path: Path, rows: list[dict], columns: list[str], mtime: int = 1_600_000_000
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow([name.replace("_", " ").title() for name in columns])
        writer.writerows([row.get(name) for name in columns] for row in rows)
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize(
    ("heading", "name"),
    [
        ("RegionID", "region_id"),
        ("Geo_ID", "geo_id"),
        ("﻿Table Id", "table_id"),
        ("StdGeographyID", "std_geography_id"),
        ("POPGRW10CY", "popgrw10cy"),
        ("2014-01-31", "m2014_01_31"),
    ],
)
def test_normalizes_headers_to_column_names(heading, name):
    assert files.normalize_column_name(heading) == name


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    folder = tmp_path / "landed here"
    names = ["drop 1/a+b%.txt", "c.txt"]
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"line\r{line_no}\n" for line_no in range(1, 801))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = files.scan_text_lines(spark, str(folder)).drop("landed_at")
    assert_rows(
        lines_df,
        [
            (name, line_no, f"line\r{line_no}")
            for name in names
            for line_no in range(1, 801)
        ],
    )


def test_unpivots_each_download_with_its_own_month_columns(spark, tmp_path):
    (tmp_path / "Metro_zhvi [1].csv").write_text(
        "RegionID,RegionName,2014-01-31,2014-02-28\n007,A,1,NaN\n"
    )
    (tmp_path / "Metro_zhvi_ZORI.csv").write_text(
        "RegionID,RegionName,2014-02-28,2014-03-31\n008,B,3,x\n"
    )
    (tmp_path / "Metro_zori.csv").write_text(
        "SizeRank,RegionName,RegionID,2015-01\n1,C,009,5\n"
    )
    (tmp_path / "metro_zhvi.csv").write_text(
        "RegionID,RegionName,2014-01-31\n010,D,6\n"
    )
    expected = [
        ("home_value", "007", "A", month(2014, 1), 1.0),
        ("home_value", "007", "A", month(2014, 2), None),
        ("home_value", "008", "B", month(2014, 2), 3.0),
        ("home_value", "008", "B", month(2014, 3), None),
        ("value", "009", "C", month(2015, 1), 5.0),
    ]
    assert_rows(
        stack_downloads([files.scan_wide_metrics(spark, str(tmp_path))]), expected
    )


def test_reads_large_non_multiline_csv_in_multiple_partitions(spark, tmp_path):
    lines = ["RegionID,RegionName,2014-01", *[f'{n},"A, B",{n}' for n in range(900)]]
    folder = write_raw_files(tmp_path, {"Metro_zhvi.csv": lines})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        metrics_df = files.scan_wide_metrics(spark, folder, multiline=False)
        assert metrics_df.select(F.spark_partition_id()).distinct().count() > 4
        assert_rows(
            metrics_df.select("region_id", "region_name", "amount"),
            [(str(n), "A, B", [n]) for n in range(900)],
        )


def test_reads_directory_of_part_files_as_one_download(spark, tmp_path):
    parts = {
        f"Metro_zhvi.csv/part-0000{n}.csv": ["RegionID,RegionName,2014-01", f"{n},A,5"]
        for n in (1, 0)
    }
    folder = write_raw_files(tmp_path, parts)
    metrics_df = files.scan_wide_metrics(spark, folder).select("file_name", "region_id")
    assert_rows(metrics_df, [("Metro_zhvi.csv", "0"), ("Metro_zhvi.csv", "1")])
    lines_df = (
        files.scan_text_lines(spark, folder).filter("line_no % 2 = 0").drop("landed_at")
    )
    assert_rows(
        lines_df, [("Metro_zhvi.csv", 2, "0,A,5"), ("Metro_zhvi.csv", 4, "1,A,5")]
    )


def test_empty_landing_folder_raises_file_not_found(spark, tmp_path, output_dir):
    with pytest.raises(FileNotFoundError):
        ingest_landed_files(spark, str(tmp_path), output_dir)


def test_reads_large_multiline_csv_in_multiple_partitions(spark, tmp_path):
    names = [
        'Says "hi",\r\nover\n\nlines',
        '"\n1,looks like a record\n',
        "plain",
        "x\n" * 900,
    ]
    rows = [
        {"table_id": str(n), "region_name": names[n % 3 if n % 300 else 3]}
        for n in range(900)
    ]
    write_export(tmp_path / "export" / "a.csv", rows, EXPORT_COLUMNS)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert (
            scan_lines(spark, str(tmp_path / "export"))
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 20
        )
        export_df = files.scan_sales_export(spark, str(tmp_path / "export"))
    expected = [(row_id, *row.values()) for row_id, row in enumerate(rows, start=1)]
    assert_rows(export_df.select("row_id", "table_id", "region_name"), expected)


def generate_random_lines(spark):
    rng = random.Random(7)
    lines_by_path = {
        f"{size}.csv": ["".join(rng.choices('aaaaaa,"', k=3)) for _ in range(size)]
        for size in (1, 2, 30, 400)
    }
    lines_by_path["unclosed.csv"] = ["a", 'b"', *"cdefghi"]
    numbered_lines = {
        path: [(3 * i + 1, text) for i, text in enumerate(lines)]
        for path, lines in lines_by_path.items()
    }
    rows = [
        (path, 0, *line, None)
        for path, lines in numbered_lines.items()
        for line in lines
    ]
    schema = "file_path string, part long, line_no long, line_text string, landed_at timestamp_ntz"
    return numbered_lines, create_local_df(spark, rng.sample(rows, len(rows)), schema)


@pytest.mark.parametrize("block_lines", [1, 10, 10_000])
def test_multiline_merge_is_independent_of_block_size(spark, block_lines):
    numbered_lines, lines_df = generate_random_lines(spark)
    expected = [
        (path, *record)
        for path, lines in numbered_lines.items()
        for record in entries(lines, multiline=True)
    ]
    assert_rows(
        merge_multiline_records(lines_df, block_lines).select(
            "file_path", "line_no", "line_text"
        ),
        expected,
    )


def test_unclosed_quote_yields_bounded_records_without_dropping_lines(spark):
    merged_df = merge_multiline_records(
        generate_random_lines(spark)[1].filter("file_path = 'unclosed.csv'"),
        block_lines=4,
        max_lines=9,
    )
    expected = [
        (1, "a", False),
        (4, 'b"\nc\nd', False),
        (13, "e\nf\ng", True),
        (22, "h\ni", True),
    ]
    assert_rows(merged_df.select("line_no", "line_text", "is_rest"), expected)


def test_rows_with_extra_fields_are_quarantined_and_not_loaded(
    spark, tmp_path, output_dir, caplog
):
    narrow_header = "RegionID,RegionName,2014-01,2014-02"
    wide_header = "RegionID,RegionName,2014-01,2014-02,2014-03,2014-04"
    ragged_line = "1,A,100,1,234"
    housing_files = {
        "Metro_zhvi.csv": [narrow_header, ragged_line, "2,B,5"],
        "Metro_ZORI.csv": [wide_header, ragged_line],
    }
    metrics_df = files.scan_wide_metrics(
        spark,
        write_raw_files(tmp_path / "housing", housing_files),
        output_dir=output_dir,
    )
    assert_rows(
        metrics_df.select("metric", "amount"),
        [("home_value", [5, None]), ("average_rent", [100, 1, 234, None])],
    )
    metros_dir = write_raw_files(
        tmp_path / "metros",
        {"list.csv": ["Geo_Name,Geo_ID", "Alpha, TX,10000", '"Beta, MA",20000']},
    )
    assert_rows(
        files.scan_metro_dimension(spark, metros_dir, output_dir=output_dir),
        [("20000", "Beta, MA")],
    )

    scan_findings = Outputs(spark, output_dir).findings.scan_table
    assert_rows(
        scan_findings("rejected_housing_lines"),
        [("Metro_zhvi.csv", 2, "too_many_fields", ragged_line)],
    )
    assert_rows(
        scan_findings("rejected_metro_list_lines"),
        [("list.csv", 2, "too_many_fields", "Alpha, TX,10000")],
    )
    assert "rejected_housing_lines: 1 rows" in caplog.text


def test_file_listing_avoids_one_task_per_file(spark, tmp_path):
    sc = spark.sparkContext
    names = [f"{i}.txt" for i in range(40 + 4 * sc.defaultParallelism)]
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        assert scan_lines(
            spark, write_raw_files(tmp_path, dict.fromkeys(names, ["line"])), names
        ).count() == len(names)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ) < len(names)
