import json

import pytest

from tallymart import cli
from tests.cases import REFERENCE_QUERIES


def test_every_job_has_a_command():
    assert set(REFERENCE_QUERIES) <= {
        job
        for modules in cli.DOMAIN_MODULES.values()
        for job in cli.discover_jobs(modules)
    }


@pytest.mark.parametrize("area", cli.DOMAIN_MODULES)
def test_help_lists_jobs(area, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([area, "--help"])
    assert exc_info.value.code == 0 and "JOB" in capsys.readouterr().out


def test_report_is_printed(spark, sample, capsys):
    assert (
        cli.main(
            ["bank", "yoy-growth", "--data-dir", sample, "--span", "2022-01:2023-12"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "|2023|Revenue" in stdout and "|2024|" not in stdout


def test_measures_are_filtered_and_saved(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setenv("TALLYMART_DATA_DIR", sample)
    query_args = [
        "--measures",
        "selected_plan",
        "--by",
        "year",
        "--filters",
        "year=2024",
        "membership_plan=Basic",
    ]
    output_args = ["--save", str(tmp_path / "out"), "--save-as", "json"]
    assert cli.main(["measures", "evaluate-measures", *query_args, *output_args]) == 0

    saved_rows = [
        json.loads(line)
        for file in (tmp_path / "out").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert saved_rows == [
        {
            "model": "gym",
            "slice": '{"year":2024}',
            "measure": "selected_plan",
            "text": "Basic",
        }
    ]


def test_missing_data_dir_reports_clear_error(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["quality", "table-row-counts", "--data-dir", str(tmp_path / "nowhere")]
        )
        == 1
    )
    assert "There is no data at" in capsys.readouterr().err


def test_missing_feed_reports_clear_error(spark, tmp_path, capsys):
    assert cli.main(["gym", "churn-kpis", "--data-dir", str(tmp_path)]) == 1
    assert "gym_members.parquet" in capsys.readouterr().err
