"""Tests for the batch report and its output files, using eight records with known results."""

from pathlib import Path

import pytest

from beatbook.cli import main
from beatbook.plans.report import questions
from beatbook.plans.report.rankings import ranking_slice
from beatbook.plans.report.refresh import IncrementalCountStore
from beatbook.plans.report.summary import run_report
from beatbook.schema import LINE_SCHEMA
from tests.support import (
    SAMPLE_CSV,
    assert_rows_equal,
    make_df,
    make_line_rows,
    read_single_file,
    collect_sorted,
    write_tables,
)

EXPECTED_RESULTS = {
    "domestic": ["('false', 4)", "('true', 3)"],
    "type": ["('THEFT', 4)", "('BATTERY', 2)", "('ARSON', 1)", "('ASSAULT', 1)"],
    "block": ["('001XX A ST', 25.0)", "('002XX B ST', 12.5)", "('004XX D ST', 12.5)"],
    "year": ["('2016', 2)", "('2017', 1)", "('2018', 3)"],
}


@pytest.fixture
def small_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data", incident_lines=make_line_rows(SAMPLE_CSV.splitlines())
    )


def test_report_writes_four_results_and_prints_summary(
    spark, sample_csv, tmp_path, capsys
):
    main(["report", sample_csv, str(tmp_path)])
    assert {
        name: read_single_file(tmp_path / name) for name in EXPECTED_RESULTS
    } == EXPECTED_RESULTS
    stdout_lines = capsys.readouterr().out.splitlines()
    assert [line for line in stdout_lines if line[:1].isdigit()] == [
        f"{rank}    {line}"
        for section in ("year", "type", "block")
        for rank, line in enumerate(EXPECTED_RESULTS[section], 1)
    ]
    assert stdout_lines[-1] == "Domestic incidents: 42.86%"


def test_report_skip_first_omits_first_year_and_type(spark, sample_csv, tmp_path):
    summary = run_report(spark, sample_csv, str(tmp_path), skip_first=True)
    assert_rows_equal(
        summary.filter("rank = 1").select("section", "key"),
        [
            ("year", "2017"),
            ("type", "BATTERY"),
            ("block", "001XX A ST"),
            ("domestic", "true"),
        ],
    )


def test_quoted_commas_shift_fields_in_plain_results(spark, sample_csv, tmp_path):
    main(["plain-results", sample_csv, str(tmp_path)])
    first_block, *other_blocks = EXPECTED_RESULTS["block"]
    assert {name: read_single_file(tmp_path / name) for name in EXPECTED_RESULTS} == {
        "domestic": ["('false', 4)", "('true', 2)"],
        "type": EXPECTED_RESULTS["type"],
        "block": [first_block, "('003XX C ST', 25.0)", *other_blocks],
        "year": [*EXPECTED_RESULTS["year"], "('2019', 1)"],
    }


def test_report_writes_nothing_if_any_output_exists(spark, sample_csv, tmp_path):
    (tmp_path / "out" / "year").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run_report(spark, sample_csv, str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["year"]


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (questions.domestic_counts, "domestic"),
        (questions.type_counts, "type"),
        (questions.block_arrest_share, "block"),
        (questions.year_counts, "year"),
    ],
)
def test_standalone_job_matches_report_and_does_not_overwrite(
    spark, small_dir, tmp_path, job, folder
):
    job(spark, small_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        job(spark, small_dir, str(tmp_path))
    assert read_single_file(tmp_path / folder) == EXPECTED_RESULTS[folder]


def test_domestic_share_returns_fraction_and_percentage(spark, small_dir):
    assert collect_sorted(questions.domestic_share(spark, small_dir)) == [
        (0.429, 42.86)
    ]


def test_years_can_be_excluded(spark, small_dir, tmp_path):
    counts = questions.year_counts(
        spark, small_dir, str(tmp_path), exclude_years=[2018]
    )
    assert collect_sorted(counts) == [(2016, 2), (2017, 1)]
    assert read_single_file(tmp_path / "year") == EXPECTED_RESULTS["year"][:2]


def test_ranking_pagination_is_contiguous(spark, awkward_dir):
    top_rows = collect_sorted(ranking_slice(spark, awkward_dir, skip=0, take=7))
    page = ranking_slice(spark, awkward_dir, skip=4, take=3)
    assert_rows_equal(
        page, [(name, rank - 4, key, n) for name, rank, key, n in top_rows if rank > 4]
    )


def test_incremental_counts_are_idempotent_on_file_redelivery(spark, tmp_path):
    def make_lines_df(*file_names: str):
        rows = [
            row
            for name in file_names
            for row in make_line_rows(SAMPLE_CSV.splitlines(), name)
        ]
        return make_df(spark, rows, LINE_SCHEMA)

    def read_totals():
        counts = IncrementalCountStore(spark, str(tmp_path)).read()
        return collect_sorted(counts.filter("section = 'all'").drop("section", "key"))

    count_store = IncrementalCountStore(spark, str(tmp_path))
    count_store.start(make_lines_df("a.csv"))
    count_store.add(make_lines_df("a.csv"))
    assert read_totals() == [(8, 8, 16)]
    paths_before = set(tmp_path.rglob("*"))
    count_store.start(make_lines_df("a.csv"))
    count_store.add(make_lines_df("a.csv"))
    assert read_totals() == [(8, 8, 16)] and set(tmp_path.rglob("*")) == paths_before
    count_store.add(make_lines_df("a.csv", "b.csv"))
    assert read_totals() == [(16, 8, 24)]


def test_incremental_refresh_matches_full_recompute_without_rereading_export(
    spark, tmp_path
):
    lines = SAMPLE_CSV.splitlines(keepends=True)
    for name, file_lines in {
        "export": lines[:4],
        "first": lines[4:6],
        "second": lines[6:],
    }.items():
        (tmp_path / name).write_text("".join(file_lines))
    export_path, first_path, second_path, counts_dir, output_dir = (
        str(tmp_path / name) for name in ("export", "first", "second", "counts", "out")
    )
    main(["refresh", first_path, counts_dir, "--export", export_path])
    main(["refresh", second_path, counts_dir, "--results", output_dir])
    with pytest.raises(FileExistsError):
        main(["refresh", second_path, counts_dir, "--results", output_dir])
    assert {
        name: read_single_file(Path(output_dir) / name) for name in EXPECTED_RESULTS
    } == EXPECTED_RESULTS
