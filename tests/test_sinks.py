"""Tests for output sinks and the scratch storage they use."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from metrolens.runtime import broadcast_if_small, run_concurrently, get_scratch_root
from metrolens.sinks.outputs import Outputs
from tests.comparing import assert_rows
from tests.settings import configured


def test_csv_report_round_trips_arbitrary_text(spark, output_dir):
    names = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'a "b" c',
        "back\\",
        '\\"',
        "Cañón",
        "#1",
        "null",
    ]
    names += ["two\nlines", "two\r\nlines", "return\ronly", "\ttab"]
    rows = [(name, 0.1 + 0.2, dt.date(2020, 6, 1), name) for name in names]
    df = spark.createDataFrame(
        rows, "first string, amount double, month date, last string"
    )
    assert_rows(Outputs(spark, output_dir).write_report("names", df, "csv"), rows)


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, output_dir, name):
    with pytest.raises(ValueError, match="Not a table name"):
        Outputs(spark, output_dir).tables.overwrite_table(name, spark.range(1))


def test_table_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "tables").mkdir()
    (tmp_path / "tables" / "notes.txt").write_text("keep")
    Outputs(spark, str(tmp_path)).tables.overwrite_table("numbers", spark.range(1))
    assert (tmp_path / "tables" / "notes.txt").read_text() == "keep"


def test_rejects_unknown_report_format(spark, output_dir):
    with pytest.raises(ValueError, match="xlsx"):
        Outputs(spark, output_dir).write_report("numbers", spark.range(1), "xlsx")
    assert not Path(output_dir).exists()


def test_outputs_default_to_unique_directories_under_scratch_root(spark):
    first, second = Outputs(spark), Outputs(spark)
    assert first.root != second.root and first.root.startswith(get_scratch_root(spark))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_broadcasts_join_side_only_within_row_limit(spark, capsys, rows, broadcast):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(100).join(
            broadcast_if_small(spark.range(rows), max_rows=10), "id"
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
