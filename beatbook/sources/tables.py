"""Readers for the five Parquet tables in a data folder. Each is a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.schema import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    OFFENSE_CODE_SCHEMA,
    RECORD_SCHEMA,
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def message_log_path(data_dir: str) -> str:
    """Return the path of the message log, used as a source by the streaming jobs."""
    return table_path(data_dir, "topic_messages")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only history, which contains every version of every incident."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, "incidents"))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the CSV export used by the batch report."""
    return spark.read.schema(LINE_SCHEMA).parquet(
        table_path(data_dir, "incident_lines")
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the CSV feed of new and updated incidents."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, "feed_lines"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log for all four topics."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(message_log_path(data_dir))


def read_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of offense codes and their official types."""
    return spark.read.schema(OFFENSE_CODE_SCHEMA).parquet(
        table_path(data_dir, "offense_codes")
    )
