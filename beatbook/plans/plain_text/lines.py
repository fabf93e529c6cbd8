"""Profile the raw lines and measure parsing errors caused by naive comma splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, when

from beatbook.functions.arithmetic import percentage
from beatbook.functions.csv_text import get_field_text, is_blank, split_fields
from beatbook.functions.plain_text import get_field_at, split_on_commas
from beatbook.functions.values import empty_to_null
from beatbook.operators.records import filter_record_lines
from beatbook.schema import (
    FIELD_POSITION,
    HEADER_PREFIX,
    REPORT_FIELDS,
    MIN_FIELD_COUNT,
)
from beatbook.sources.tables import read_export


def count_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Count header, retained and blank lines per file, and find the maximum retained length."""
    line = col("line")
    is_header = line.startswith(prefix)
    return lines.groupBy("file_name").agg(
        count("*").alias("total"),
        count_if(is_header).alias("dropped"),
        count_if(~is_header).alias("kept"),
        count_if(~is_header & is_blank(line)).alias("blank"),
        F.max(when(~is_header, length(line))).cast("long").alias("longest"),
    )


def count_split_mismatches(lines: DataFrame) -> DataFrame:
    """Count the records where naive comma splitting and CSV parsing disagree, per report field."""
    # Only lines with quotes can be misparsed; the others are counted but never split.
    quoted_line = when(col("line").contains('"'), col("line"))
    parsed = filter_record_lines(lines).select(
        split_fields(quoted_line, MIN_FIELD_COUNT).alias("fields"),
        split_on_commas(quoted_line).alias("pieces"),
    )
    mismatch_counts = []
    for name in REPORT_FIELDS:
        csv_value = get_field_text(col("fields"), FIELD_POSITION[name])
        naive_value = empty_to_null(get_field_at(col("pieces"), FIELD_POSITION[name]))
        mismatch_counts.append(count_if(~csv_value.eqNullSafe(naive_value)).alias(name))
    return (
        parsed.agg(count("*").alias("total"), *mismatch_counts)
        .unpivot("total", list(REPORT_FIELDS), "field", "misread")
        .select("field", "total", "misread")
        .withColumn("misread_pct", percentage(col("misread"), col("total")))
    )


def raw_line_census(
    spark: SparkSession, data_dir: str, *, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Report how many lines the header filter drops and keeps in each export file.

    More than one ``dropped`` line in a file is worth investigating. Returns ``file_name``,
    ``total``, ``dropped``, ``kept``, the count of ``blank`` kept lines and the ``longest`` length.
    """
    return count_lines(read_export(spark, data_dir), prefix)


def comma_split_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often naive comma splitting misparses each report field of the export.

    This explains why results under the plain-text rules differ from the report's. Returns one row
    per ``field`` with the ``total`` record count, the ``misread`` count and ``misread_pct``.
    """
    return count_split_mismatches(read_export(spark, data_dir))
