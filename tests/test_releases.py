"""Tests for atomic single- and multi-table overwrites and for storage layouts. All rows are synthetic."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metrolens import filesystem
from metrolens.plans.reports.export import build_market_report
from metrolens.plans.reports.per_metro import (
    REPORTS,
    per_metro_reports,
    read_metro_report,
)
from metrolens.runtime import materialize_with_metrics, run_concurrently
from metrolens.sinks.layout import Layout
from metrolens.sinks.outputs import Outputs
from metrolens.sinks.stores import ParquetStore
from metrolens.sources.feeds import Feeds
from tests.comparing import assert_rows
from tests.settings import LARGE_DATA_CONF, configured
from tests.stopping import stopped


def create_range_df(spark, row_count, failing=False):
    error_expr = F.when(
        F.lit(failing) & (F.col("id") == row_count - 1),
        F.raise_error("stopped on purpose"),
    )
    df = spark.range(row_count, numPartitions=2)
    return df.select(
        F.col("id").cast("string").alias("geo_id"),
        F.coalesce(error_expr, "id").alias("id"),
    )


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def corrupt_files(files):
    assert files
    for file in files:
        file.write_text("damaged on purpose, so that opening it fails")


def test_releases_support_snapshot_isolation_and_rollback(spark, output_dir):
    store = Outputs(spark, output_dir).tables
    original_df = store.overwrite_table("alpha", create_range_df(spark, 1))
    original_path = store.path("alpha")
    snapshot = store.snapshot()
    with stopped(filesystem, "create_whole"):
        store.overwrite_table("alpha", create_range_df(spark, 2))
    assert store.row_count("alpha") == 1 and len(store.unused_folders()) == 1
    store.overwrite_table("alpha", create_range_df(spark, 3))
    assert (
        original_df.count(),
        snapshot.scan_table("alpha").count(),
        store.scan_table("alpha").count(),
    ) == (1, 1, 3)
    assert original_path in set(store.unused_folders(kept_releases=1)) - set(
        store.unused_folders()
    )
    store.restore(1, "alpha")
    assert (
        store.latest_release(),
        store.path("alpha"),
        store.snapshot(2).row_count("alpha"),
    ) == (3, original_path, 3)


def test_concurrent_writes_to_different_tables_all_commit(spark, output_dir):
    writers = {
        f"table_{index}": Outputs(spark, output_dir).tables for index in range(6)
    }
    run_concurrently(
        spark,
        *[
            lambda name=name: writers[name].overwrite_table(name, spark.range(1))
            for name in writers
        ],
    )
    assert all(map(Outputs(spark, output_dir).tables.row_count, writers))


def test_failed_report_write_preserves_all_existing_csv_datasets(spark, output_dir):
    outputs = Outputs(spark, output_dir)
    outputs.write_report_tables(
        {"alpha": create_range_df(spark, 1), "beta": create_range_df(spark, 1)}, "csv"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        outputs.write_report_tables(
            {
                "alpha": create_range_df(spark, 4),
                "beta": create_range_df(spark, 4, failing=True),
            },
            "csv",
        )
    for name in ("alpha", "beta"):
        assert_rows(Outputs(spark, output_dir).reports.scan_table(name), [("0", 0)])


def test_findings_are_counted_on_write_without_extra_jobs(spark, output_dir, caplog):
    outputs = Outputs(spark, output_dir)
    sc = spark.sparkContext
    sc.setJobGroup(job_group := uuid.uuid4().hex, "findings")
    outputs.record_finding("three", create_range_df(spark, 3))
    outputs.record_finding("none", create_range_df(spark, 3).filter("false"))
    assert materialize_with_metrics(
        create_range_df(spark, 4), F.count("*"), F.max("id")
    )[1:] == (4, 3)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 3
    assert caplog.messages == [f"three: 3 rows, see {outputs.findings.path('three')}"]


def test_sketch_is_persisted_with_table_under_column_mapping(spark, output_dir):
    store = ParquetStore(spark, output_dir, names={"alpha.geo_id": "metro"})
    df = spark.range(30).selectExpr("string(least(id, 20)) AS geo_id")
    store.overwrite_table("alpha", df, Layout(buckets=2, sketch_keys=["geo_id"]))
    corrupt_files(list(Path(store.path("alpha")).glob("*.parquet")))
    assert_rows(
        store.scan_sketched("alpha", ["geo_id"]).sketch.counts.select("geo_id", "most"),
        [("20", 10)],
    )
    assert store.unused_folders() == []


@pytest.mark.parametrize("layout", [Layout(buckets=4), Layout(by_metro=True)])
def test_skewed_metro_is_written_by_multiple_tasks(spark, output_dir, layout):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "string(id DIV 19990) AS geo_id", "xxhash64(id) AS value"
    )
    store = Outputs(spark, output_dir).tables
    with configured(spark, LARGE_DATA_CONF):
        store.overwrite_table("alpha", df, layout)
    file_row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(store.path("alpha")).rglob("*.parquet")
    ]
    assert (
        sum(file_row_counts) == store.row_count("alpha") == 20_000
        and max(file_row_counts) < 6000
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_arbitrary_geo_ids_map_to_distinct_partitions(spark, output_dir, file_format):
    geo_ids = ["007", "7", "a", "A", "", "../x", "Cañón = 1%", "x" * 300]
    outputs = Outputs(spark, output_dir)
    df = spark.createDataFrame(
        list(enumerate([*geo_ids, None])), "place int, geo_id string"
    )
    assert_rows(
        outputs.write_report_tables({"alpha": df}, file_format, by_metro=True)["alpha"],
        df.collect(),
    )
    for index, geo_id in enumerate(geo_ids):
        assert (
            len((metro_df := outputs.reports.scan_metro("alpha", geo_id)).inputFiles())
            == 1
        )
        assert_rows(metro_df, [(index, geo_id)])


@pytest.mark.parametrize("count", [0, 900])
def test_full_table_scan_avoids_listing_metro_partitions(spark, output_dir, count):
    df = spark.range(count).selectExpr(
        "string(id % 300) AS geo_id",
        "if(id % 7 > 0, named_struct('id', id, 'day', DATE '1500-01-01', 'name', ' é, \"x\" '), NULL) AS sheet",
        "timestamp_micros(id) AS moment",
        "array(cast(id AS decimal(9, 2)), NULL) AS amounts",
    )
    store = Outputs(spark, output_dir).tables
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        stored_df = store.overwrite_table("alpha", df, Layout(by_metro=True))
    assert (
        sorted(map(str, stored_df.collect())) == sorted(map(str, df.collect()))
        and store.row_count("alpha") == count
    )
    assert (
        store.scan_metro("alpha", "7").collect() == df.filter("geo_id = '7'").collect()
    )
    assert (
        not any("of_metro" in file for file in stored_df.inputFiles())
        and store.unused_folders() == []
    )


def test_metro_reports_are_independently_readable_and_overwritten_on_rerun(
    spark, messy_dir, output_dir, monkeypatch
):
    per_metro_reports(spark, messy_dir, output_dir)
    files = Path(Outputs(spark, output_dir).reports.path(REPORTS)).rglob("*.parquet")
    corrupt_files([file for file in files if not file.parent.name.endswith("=00100")])
    report = read_metro_report(spark, output_dir, "00100")
    for name, expected_df in build_market_report(
        Feeds(spark, messy_dir), ["00100"]
    ).items():
        assert_rows(report[name].select(*expected_df.columns), expected_df.collect())
    for name in ("marketchanges", "mediansales", "monthsofsupply"):
        months = [row.month for row in report[name].collect()]
        assert len(set(months)) > 1 and months == sorted(months, reverse=True)

    original_metros = Feeds.metros
    monkeypatch.setattr(
        Feeds, "metros", lambda self: original_metros(self).filter("geo_id != '00100'")
    )
    assert (
        per_metro_reports(spark, messy_dir, output_dir)
        .filter("geo_id = '00100'")
        .isEmpty()
    )
    assert all(
        df.isEmpty() for df in read_metro_report(spark, output_dir, "00100").values()
    )
