"""The options that reach Kafka, seen by a stand-in for Spark's readers and writer; no broker is needed."""

from unittest.mock import PropertyMock, patch

from tests.helpers import topic_frame
from txnwatch.schemas import TOPIC_RECORD
from txnwatch.sinks.topic import publish_kafka
from txnwatch.sources.topic import read_topic_kafka, stream_topic_kafka


class StandIn:
    """Records format and options, and gives ``records`` as what was read."""

    def __init__(self, records=None):
        self.records, self.options, self.saved = records, {}, False

    @property
    def read(self):
        return self

    readStream = read

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.records

    def save(self):
        self.saved = True


def test_readers_start_where_asked_and_never_skip_lost_offsets(spark):
    source = StandIn(topic_frame(spark, ["{}"]))
    assert read_topic_kafka(source, "host:1", "pay").schema == TOPIC_RECORD
    asked = {"format": "kafka", "kafka.bootstrap.servers": "host:1", "subscribe": "pay", "startingOffsets": "earliest"}
    assert source.options == asked
    stream = StandIn(source.records)
    stream_topic_kafka(stream, "host:1", "pay", max_offsets_per_trigger=500, min_partitions=9, options={"x": "y"})
    assert stream.options == asked | {
        "startingOffsets": "latest", "maxOffsetsPerTrigger": "500", "minPartitions": "9", "x": "y"
    }


def test_messages_are_published_without_a_key(spark):
    messages = spark.createDataFrame([(1, "{}")], "id int, value string")
    writer = StandIn()
    with patch.object(type(messages), "write", new_callable=PropertyMock, return_value=writer):
        publish_kafka(messages, "host:1", "pay")
    assert writer.saved
    assert writer.options == {"format": "kafka", "kafka.bootstrap.servers": "host:1", "topic": "pay"}
