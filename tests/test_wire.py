"""Tests for record encoding and decoding. The malformed payloads are synthetic."""

from datetime import datetime, timezone

import pytest

from tests.build import at, make_df, collect_sorted_rows
from tickloom.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic

RECORD_TIME = at("13:15")


@pytest.fixture(params=["", " "], ids=["usual layout", "other layout"])
def padding(request):
    return request.param


def test_from_kafka_maps_rows_to_record_schema():
    sent_at = datetime(2026, 5, 10, 13, 15, tzinfo=timezone.utc)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    schema += ", headers array<struct<key string, value binary>>"
    records_df = from_kafka(
        make_df(schema, [(b"K", b"V", "feed", 3, 17, sent_at)])
    ).drop("origin")
    assert records_df.dtypes == make_df("tick_records", []).dtypes
    assert collect_sorted_rows(records_df) == [("feed", 3, 17, b"K", b"V", RECORD_TIME)]


def test_open_topic_parses_kafka_url_or_folder_path(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/feed") == KafkaTopic(
        spark, "one:9092,two:9092", "feed"
    )
    assert open_topic(spark, "/data/feed") == FolderTopic(spark, "/data/feed")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one:9092")
