"""Test the command-line interface."""

from __future__ import annotations

import pytest

from metrolens.catalog import JOBS
from metrolens.cli import main
from metrolens.sinks.outputs import Outputs


def test_list_describes_every_job(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_job_keyword_arguments_become_cli_options(spark, messy_dir, output_dir, capsys):
    main(
        [
            "permits_ytd_change",
            messy_dir,
            "--open-year",
            "2019",
            "--output",
            output_dir,
            "--save",
            "parquet",
        ]
    )
    assert "units_2018" in capsys.readouterr().out
    assert (
        "units_2019"
        in Outputs(spark, output_dir).reports.scan_table("permits_ytd_change").columns
    )


def test_job_writes_to_output_dir(spark, messy_dir, output_dir):
    main(
        [
            "demographic_profile",
            messy_dir,
            "--output",
            output_dir,
            "--geo-ids",
            "26420",
            "00100",
            "--show",
            "0",
        ]
    )
    assert Outputs(spark, output_dir).reports.scan_table("demographics").count() == 2


@pytest.mark.parametrize(
    "arguments",
    [["sales_monthly", "in", "--save", "csv"], ["ingest_landed_files", "in"], ["nope"]],
)
def test_rejects_invalid_commands(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
