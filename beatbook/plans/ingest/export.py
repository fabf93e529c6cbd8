"""Export the current incidents as CSV files with a configurable header and timestamp format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, translate

from beatbook.operators.records import CsvFormat
from beatbook.operators.versions import get_current_versions
from beatbook.schema import RECORD_FIELDS, TEXT_FIELDS
from beatbook.sources.lines import read_csv_records
from beatbook.sources.tables import read_incidents
from beatbook.workspace import resolve_output_folder

HEADER = tuple(name.upper() for name in RECORD_FIELDS)
TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_records(
    records: DataFrame,
    output_path: str,
    header: Sequence[str] = HEADER,
    time_format: str = TIME_FORMAT,
) -> None:
    """Write one line per record and one CSV file per task; fail if ``output_path`` exists.

    Each file starts with the fourteen column names in ``header``. Line breaks in text fields are
    replaced with spaces to keep the files splittable at any line.
    """

    def sanitize_field(name: str) -> Column:
        return translate(name, "\r\n", "  ") if name in TEXT_FIELDS else col(name)

    columns = (
        sanitize_field(name).alias(alias)
        for name, alias in zip(RECORD_FIELDS, header, strict=True)
    )
    writer = records.select(*columns).write.options(
        **_CSV_WRITE_OPTIONS, timestampNTZFormat=time_format
    )
    writer.csv(output_path, header=True)


def export_incident_csv(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    header: Sequence[str] = HEADER,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Export the current incidents as CSV files to ``incident_csv`` and read them back.

    Returns the fourteen fields of every record after the round trip: empty strings become null,
    and timestamps are limited to the precision of ``time_format``.
    """
    output_path = f"{resolve_output_folder(spark, output_root)}/incident_csv"
    write_csv_records(
        get_current_versions(read_incidents(spark, data_dir)),
        output_path,
        header,
        time_format,
    )
    return read_csv_records(
        spark, output_path, csv=CsvFormat(f"{header[0]},", time_format)
    )
