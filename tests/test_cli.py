"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lapwright.cli import main
from lapwright.schemas import FOLDER_TABLES
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from tests.builders import attempts, write_folder
from tests.compare import assert_same_table, run_reference_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main(args, spark) == status
        return capsys.readouterr().out

    return run_cli


def test_layers_run_as_separate_commands_sharing_a_location(run, small_dir, tmp_path):
    def run_step(command, *args):
        return run(
            command,
            "--namespace",
            f"by_hand_{command}",
            "--location",
            str(tmp_path),
            *args,
        )

    assert run_step("setup", "--recorded", small_dir).split()[-2:] == ["0", "0"]
    assert "failed " not in run_step("bronze", "--recorded", small_dir)
    assert "silver_laps" in run_step("silver")
    counts = dict(
        line.split()
        for line in run_step("gold").splitlines()
        if line.startswith("gold_")
    )
    expected = run_reference_sql("full_refresh", small_dir).to_pylist()
    assert counts == {
        row["table_name"]: str(row["row_count"])
        for row in expected
        if "gold_" in row["table_name"]
    }
    assert "avg_lap_time_sec" in run_step("preview", "gold_driver_stats")
    assert "|average lap time" in run_step("ask", "Who was the fastest?")


def test_failed_refresh_returns_nonzero_exit_status(run, tmp_path):
    folder = write_folder(
        tmp_path, api_responses=attempts(("sessions", "year=2024", 500, "down"))
    )
    assert "failed" in run(
        "refresh", "--namespace", "failing", "--recorded", folder, status=1
    )


def test_listed_job_writes_result_to_output_directory(run, small_dir, tmp_path):
    assert "ideal_laps" in run("jobs")
    run(
        "run",
        "ideal_laps",
        "--data-dir",
        small_dir,
        "--output",
        str(tmp_path / "result"),
    )
    assert_same_table(
        pq.read_table(tmp_path / "result"), run_reference_sql("ideal_laps", small_dir)
    )


def test_reports_and_analyses_run_on_refreshed_tables(spark, run, small_dir, tmp_path):
    target_args = ["--namespace", "reported", "--location", str(tmp_path / "tables")]
    run("refresh", *target_args, "--recorded", small_dir)
    stored = DataFolder(spark, Namespace(spark, "reported"))
    export_dir = tmp_path / "folder"
    for name in FOLDER_TABLES:
        stored.read(name).write.parquet(str(export_dir / f"{name}.parquet"))
    for job, *options in [
        ("season_top_drivers", "--season", "2024"),
        ("race_classification",),
        ("ideal_laps",),
    ]:
        run("report", job, *target_args, *options, "--output", str(tmp_path / job))
        result = pq.read_table(tmp_path / job)
        assert result.num_rows
        assert_same_table(result, run_reference_sql(job, str(export_dir)))
    with pytest.raises(ValueError, match="all seasons"):
        run("report", "ideal_laps", *target_args, "--season", "2024")
