"""Validate CSV lines against the record schema and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, isnotnull, size, split, when

from beatbook.functions.csv_text import get_field_text, split_fields
from beatbook.operators.records import (
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    filter_record_lines,
    cast_field,
)
from beatbook.schema import FIELD_POSITION, LINE_SCHEMA, MIN_FIELD_COUNT
from beatbook.sources.lines import with_file_paths
from beatbook.sources.tables import read_export
from beatbook.workspace import resolve_output_folder

# Optional fields that must be valid when present.
_OPTIONAL_CHECKS = {
    "occurred_at": "bad_date",
    "arrest": "bad_arrest",
    "domestic": "bad_domestic",
}


def validate_lines(lines: DataFrame, csv: CsvFormat = DEFAULT_CSV_FORMAT) -> DataFrame:
    """Return each record line with comma-separated error codes in ``problems``, empty if valid."""
    fields = col("fields")
    parsed_lines = (
        filter_record_lines(with_file_paths(lines), csv)
        .withColumn("fields", split_fields(col("line"), MIN_FIELD_COUNT))
        .withColumns(
            {
                name: get_field_text(fields, FIELD_POSITION[name])
                for name in ("id", *_OPTIONAL_CHECKS)
            }
        )
    )

    def is_unparseable(name: str) -> Column:
        return cast_field(name, col(name), csv).isNull()

    field_errors = concat_ws(
        ",",
        when(is_unparseable("id"), "bad_id"),
        *(
            when(isnotnull(name) & is_unparseable(name), error_code)
            for name, error_code in _OPTIONAL_CHECKS.items()
        ),
    )
    errors = when(size(fields) < MIN_FIELD_COUNT, "too_few_fields").otherwise(
        field_errors
    )
    return parsed_lines.select(
        *LINE_SCHEMA.names, "file_path", errors.alias("problems")
    )


def quarantine_lines(
    lines: DataFrame, output_path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Partition records into ``verdict=accepted`` and ``verdict=quarantine``; return the errors.

    A single write populates both partitions, so each record lands in exactly one. Records are
    stored with their ``file_path`` because different senders may use the same file name.
    """
    verdict = when(col("problems") == "", "accepted").otherwise("quarantine")
    validated = validate_lines(lines, csv).withColumn("verdict", verdict)
    validated.write.partitionBy("verdict").parquet(output_path)
    stored = lines.sparkSession.read.schema(validated.schema).parquet(output_path)
    return stored.filter(col("verdict") == "quarantine").select(
        "line_id", explode(split("problems", ",")).alias("problem"), "file_name", "line"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate the export, write it to ``checked_lines`` and return the validation errors.

    Other jobs read a malformed field as null; this one reports it so the sender can correct it.
    Returns ``line_id``, ``problem``, ``file_name`` and ``line``, with one row per error.
    """
    output_path = f"{resolve_output_folder(spark, output_root)}/checked_lines"
    return quarantine_lines(read_export(spark, data_dir), output_path)
