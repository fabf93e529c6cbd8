"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.definitions import load_definition, expand_includes
from beatbook.schema import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    OFFENSE_CODE_SCHEMA,
    RECORD_SCHEMA,
)

TABLE_SCHEMAS = {
    "incidents": RECORD_SCHEMA,
    "incident_lines": LINE_SCHEMA,
    "feed_lines": LINE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "offense_codes": OFFENSE_CODE_SCHEMA,
}

# Synthetic test data. Records 5 and 6 have quoted commas, 7 has an escaped quote and neither date
# nor arrest flag, and 8 has an invalid date and an invalid domestic flag.
SAMPLE_CSV = """\
BR,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic
1,HX1,01/05/2016 12:00:00 AM,001XX A ST,0820,THEFT,SIMPLE,STREET,true,false
2,HX2,02/29/2016 12:30:00 PM,001XX A ST,0820,THEFT,SIMPLE,STREET,true,false
3,HX3,12/31/2017 11:59:59 PM,002XX B ST,0486,BATTERY,SIMPLE,HOUSE,false,true
4,HX4,01/01/2018 12:00:00 AM,002XX B ST,0486,BATTERY,SIMPLE,HOUSE,true,true
5,HX5,03/04/2018 01:15:00 PM,003XX C ST,0820,THEFT,SIMPLE,"LOT, GARAGE",false,true
6,HX6,06/07/2018 09:00:00 AM,003XX C ST,0560,ASSAULT,SIMPLE,"SCHOOL, PUBLIC, BUILDING",false,false
7,HX7,,004XX D ST,0820,THEFT,"6"" BLADE",STREET,,false
8,HX8,13/45/2019 10:00:00 AM,004XX D ST,1020,ARSON,SIMPLE,STREET,false,unknown
"""


def make_incident(number: int, **fields) -> dict:
    """Build an incident history row with ID ``number``; unspecified fields are null."""
    return {"id": number, "updated_at": datetime(2020, 1, 1)} | fields


def make_message(
    topic: str, offset: int, key: str | None, value: str | None, **fields
) -> dict:
    """Build a message log row."""
    position = {"topic": topic, "topic_partition": 0, "msg_offset": offset}
    return (
        position
        | {"sent_at": datetime(2018, 6, 1), "msg_key": key, "msg_value": value}
        | fields
    )


def make_line_rows(
    lines: Iterable[str], file_name: str = "a.csv", start: int = 1
) -> list[dict]:
    """Build ``LINE_SCHEMA`` rows from raw text lines."""
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines, start)
    ]


def make_arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_message_file(source_dir: Path, messages: Sequence[dict]) -> str:
    """Add one Parquet file of messages to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    staging_path = source_dir / "_draft"
    pq.write_table(make_arrow_table(messages, MESSAGE_SCHEMA), staging_path)
    staging_path.rename(source_dir / f"{len(list(source_dir.iterdir())):05d}.parquet")
    return str(source_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(expand_includes(sql)).fetchall()


def query_pandas_df(data_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(expand_includes(sql)).df()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing only floating-point rounding differences."""
    actual = collect_sorted(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows returned by the named SQL definition."""
    expected = connect_duckdb(data_dir).sql(load_definition(name))
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def read_single_file(folder: Path) -> list[str]:
    """Return the lines of the only data file in ``folder``."""
    (path,) = (
        path for path in folder.iterdir() if not path.name.startswith(("_", "."))
    )
    return path.read_bytes().decode().split("\n")[:-1]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        values = [
            round(value, 6) if isinstance(value, float) else value for value in row
        ]
        return [(value is None, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted
