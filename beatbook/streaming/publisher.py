"""Streaming publisher that sends each CSV file as it arrives in a landing directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat, parse_records
from beatbook.plans.ingest.publish import publish_records
from beatbook.sources.topics import MAX_FILE_AGE_OPTIONS
from beatbook.streaming.job import with_trigger

REFRESH_SECONDS = 4


def start_publisher(
    spark: SparkSession,
    landing_dir: str,
    destination: str,
    checkpoint_dir: str,
    *,
    follow: bool = True,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
) -> StreamingQuery:
    """Publish files not yet in the checkpoint and, with ``follow``, keep watching for new ones.

    Files must be complete when they appear. Delivery is at-least-once: sends cannot be rolled back,
    so the files of a failed batch are sent again.
    """
    lines_df = (
        spark.readStream.options(**MAX_FILE_AGE_OPTIONS).text(landing_dir).toDF("line")
    )
    writer = parse_records(lines_df, csv=csv).writeStream.option(
        "checkpointLocation", checkpoint_dir
    )
    publish_writer = writer.foreachBatch(
        lambda batch, _batch_id: publish_records(batch, destination)
    )
    return with_trigger(publish_writer, REFRESH_SECONDS, follow).start()
