"""Tests for CLI commands not covered by other test modules."""

from pathlib import Path

import pytest

from beatbook.catalog import JOBS
from beatbook.cli import main
from beatbook.plans.ingest.current import MergedIncidents
from beatbook.sources.tables import message_log_path, table_path
from tests.support import assert_matches_sql


def test_help_lists_every_job_with_summary(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    stdout = capsys.readouterr().out
    for name, job in JOBS.items():
        assert name in stdout and job.__doc__.splitlines()[0] in stdout


def test_describe_shows_output_columns_and_parameters(capsys):
    main(["describe", "year_counts"])
    stdout = capsys.readouterr().out
    assert (
        "Returns ``year`` and ``total``" in stdout
        and "--set exclude_years=[]" in stdout
    )


def test_docs_list_every_job_with_summary():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in JOBS.items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in jobs_doc


@pytest.mark.parametrize("command", ["domestic-and-types", "years-and-blocks"])
def test_streaming_command_requires_source_and_two_topics(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "source", "one-topic"])
    assert "required" in capsys.readouterr().err


def test_run_passes_parameters_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "page")
    main(
        ["run", "ranking_slice", awkward_dir, "--set", "take=2", "--save", output_path]
    )
    assert spark.read.parquet(output_path).count() == 6
    with pytest.raises(SystemExit, match="colour"):
        main(["run", "ranking_slice", awkward_dir, "--set", "colour=red"])


def test_follow_passes_required_tables_to_job(spark, awkward_dir, tmp_path, capsys):
    command = [
        "follow",
        "serious_by_district",
        message_log_path(awkward_dir),
        str(tmp_path),
        "--once",
    ]
    with pytest.raises(SystemExit, match="--data-dir"):
        main(command)
    main([*command, "--data-dir", awkward_dir])
    assert "unlisted" in capsys.readouterr().out


def test_quarantine_reports_validation_error_counts(
    spark, sample_csv, tmp_path, capsys
):
    main(["quarantine", sample_csv, str(tmp_path / "out")])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|bad_date|1|" in stdout and "|bad_domestic|1|" in stdout


def test_merge_bootstraps_from_history_table(spark, awkward_dir, tmp_path):
    feed_path, history_path = (
        table_path(awkward_dir, name) for name in ("feed_lines", "incidents")
    )
    main(["merge", feed_path, str(tmp_path), "--history", history_path])
    merged_df = MergedIncidents(spark, str(tmp_path)).read()
    assert_matches_sql(merged_df, "upsert_feed_into_incidents", awkward_dir)
