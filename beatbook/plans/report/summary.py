"""Batch job that reads CSV files, writes the four report sections and prints a summary."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from beatbook.functions.arithmetic import rounded_ratio
from beatbook.functions.tuple_text import format_report_line, format_tuple
from beatbook.operators.counting import grand_total, sum_where
from beatbook.operators.ranking import top_k
from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat
from beatbook.plans.report.sections import (
    TOTAL_SECTION,
    RANKED_SECTIONS,
    SECTIONS,
    filter_section,
    count_by_section,
    section_order,
)
from beatbook.schema import REPORT_FIELDS
from beatbook.sources.folders import FolderManager
from beatbook.sources.lines import read_csv_records
from beatbook.sources.results import write_tuple_text
from beatbook.sources.tables import table_path
from beatbook.workspace import materialize, resolve_output_folder

ENTRIES_PER_SECTION = 10
_TITLES = {
    "year": "Incidents per year",
    "type": "Most frequent types",
    "block": "Most dangerous blocks (% of all incidents)",
}


def run_report(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    *,
    skip_first: bool = False,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
    log: Callable[[str], None] = print,
) -> DataFrame:
    """Scan the input once, write the four results, print the summary and return its entries.

    Fails before reading or writing any data if one of the four output folders exists.
    """
    require_no_existing_results(spark, output_root)
    counts = materialize(
        count_by_section(read_csv_records(spark, input_path, REPORT_FIELDS, csv))
    )
    write_results(counts, output_root)
    summary = materialize(build_summary_report(counts, skip_first=skip_first))
    log(render_report(summary.collect()))
    return summary.drop("line")


def require_no_existing_results(spark: SparkSession, output_root: str) -> None:
    """Fail if any of the four output folders exists, to avoid writing partial results."""
    FolderManager(spark).require_absent(
        *(f"{output_root}/{section}" for section in SECTIONS)
    )


def write_results(
    counts: DataFrame,
    output_root: str,
    sort_order: Callable[[str], list[Column]] = section_order,
) -> None:
    """Write the full section counts to the domestic, type, block and year folders concurrently."""

    def write_section(section: str) -> None:
        output_dir = f"{output_root}/{section}"
        write_tuple_text(
            _with_section_measure(counts, section),
            output_dir,
            "key",
            "measure",
            sort_order(section),
        )

    with ThreadPoolExecutor(len(SECTIONS)) as pool:
        # Wrap each call separately so every thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(
                inheritable_thread_target(counts.sparkSession)(write_section), section
            )
            for section in SECTIONS
        ]
    for future in futures:
        future.result()


def build_summary_report(counts: DataFrame, *, skip_first: bool = False) -> DataFrame:
    """Build a summary of up to 31 rows: ten years, ten types, ten blocks and the domestic share.

    ``skip_first`` omits the first year and the first type to match legacy reports.
    """
    rankings = [
        _get_top_entries(counts, section, skip=int(skip_first and section != "block"))
        for section in RANKED_SECTIONS
    ]
    return reduce(DataFrame.unionByName, [*rankings, _build_domestic_entry(counts)])


def render_report(entries: list[Row]) -> str:
    """Render the rows from :func:`build_summary_report` as printable text."""
    sorted_entries = sorted(entries, key=lambda entry: entry["rank"])

    def get_section_lines(section: str) -> list[str]:
        return [
            entry["line"] for entry in sorted_entries if entry["section"] == section
        ]

    paragraphs = [
        "\n".join([_TITLES[section], *get_section_lines(section)])
        for section in RANKED_SECTIONS
    ]
    return "\n\n".join([*paragraphs, *get_section_lines("domestic")])


def batch_summary_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all four results for the export and print their ranked summary.

    Returns the summary's entries as ``section``, ``rank``, ``key`` and ``value``. The value is a
    count for years and types, and a percentage for blocks and for the domestic share.
    """
    export_path = table_path(data_dir, "incident_lines")
    return run_report(spark, export_path, resolve_output_folder(spark, output_root))


def _with_section_measure(counts: DataFrame, section: str) -> DataFrame:
    """Filter to one section and add its ``measure``: a share for blocks, otherwise the count."""
    measure = col("total")
    if section == "block":
        measure = rounded_ratio(
            measure, grand_total(filter_section(counts, TOTAL_SECTION), "total")
        )
    return filter_section(counts, section).withColumn("measure", measure)


def _get_top_entries(counts: DataFrame, section: str, skip: int) -> DataFrame:
    top_entries = top_k(
        _with_section_measure(counts, section),
        section_order(section),
        ENTRIES_PER_SECTION,
        skip=skip,
    )
    line = format_report_line(col("rank"), format_tuple(col("key"), col("measure")))
    return top_entries.select(
        "section",
        "rank",
        "key",
        col("measure").cast("double").alias("value"),
        line.alias("line"),
    )


def _build_domestic_entry(counts: DataFrame) -> DataFrame:
    domestic_count = sum_where(col("key") == "true", "total")
    pct = rounded_ratio(domestic_count, F.sum("total"))
    formatted_pct = coalesce(concat(pct.cast("string"), lit("%")), lit("unknown"))
    return filter_section(counts, "domestic").agg(
        lit("domestic").alias("section"),
        lit(1).cast("long").alias("rank"),
        lit("true").alias("key"),
        pct.alias("value"),
        concat(lit("Domestic incidents: "), formatted_pct).alias("line"),
    )
