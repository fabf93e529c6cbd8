"""End-to-end test of the Kafka pipeline, using a fake connector that stores messages in files.

The fake uses the real connector's columns and options. Its bootstrap server is a directory path.
"""

import pickle
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from beatbook.cli import main
from tests.support import read_single_file


@pytest.fixture
def brokers(spark, tmp_path, monkeypatch) -> str:
    """Return an empty fake broker's URL. Its classes are local so Spark ships them to tasks."""

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["kafka.bootstrap.servers"])

        def write(self, rows):
            messages = [(row.topic, row.key, row.value) for row in rows]
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            files = sorted(Path(options["kafka.bootstrap.servers"]).iterdir())
            messages = [
                message for path in files for message in pickle.loads(path.read_bytes())
            ]
            self.log = [
                (topic, key, value, 0, offset, datetime(2018, 6, 1))
                for offset, (topic, key, value) in enumerate(messages)
                if topic in options["subscribe"].split(",")
            ]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.log[start["next"] :]), {"next": len(self.log)}

        def readBetweenOffsets(self, start, end):
            return iter(self.log[start["next"] : end["next"]])

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "topic string, key binary, value binary, "
                "partition int, offset long, timestamp timestamp"
            )

        def writer(self, schema, overwrite):
            assert (
                schema.simpleString() == "struct<topic:string,key:binary,value:binary>"
            )
            return FakeKafkaWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "beatbook.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    (tmp_path / "brokers").mkdir()
    return f"kafka://{tmp_path}/brokers"


def test_feed_published_to_kafka_produces_snapshots(sample_csv, brokers, tmp_path):
    main(["publish", sample_csv, brokers])
    main(
        ["years-and-blocks", brokers, "year2k18", "block2k18P", str(tmp_path), "--once"]
    )
    assert read_single_file(tmp_path / "yearRT")[1:] == ["2016,2", "2017,1", "2018,3"]
    assert read_single_file(tmp_path / "blockRT")[1:] == [
        "001XX A ST,2",
        "002XX B ST,1",
        "004XX D ST,1",
    ]
