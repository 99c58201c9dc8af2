"""Tests for topic partitions that are written in order and consumed at uneven rates. All records are synthetic."""

import itertools
import json
import random
from datetime import timedelta

from tests.build import make_df, at_minute, collect_sorted_rows
from tickloom.sources.topics import from_kafka, to_kafka


def at_second(seconds):
    return at_minute(0) + timedelta(seconds=seconds)


def topic_record(partition, arrival_second, event_second=None):
    payload = {
        "message_id": arrival_second,
        "symbol": f"S{partition}",
        "price": 100 + arrival_second,
    }
    payload["event_time"] = at_second(
        arrival_second if event_second is None else event_second
    ).isoformat()
    return (
        "feed",
        partition,
        arrival_second,
        None,
        json.dumps(payload).encode(),
        at_second(arrival_second),
    )


def test_each_kafka_partition_is_written_in_order_by_one_task():
    rng = random.Random(5)
    rows = [
        (None, None, offset, rng.choice([b"A", b"B", b"C", None]), b"%d" % offset)
        for offset in range(200)
    ]
    records_df = make_df(
        "tick_records",
        [(*row, at_second(rng.randrange(40) + 0.000001)) for row in rows],
    ).repartition(7)
    produced_df = to_kafka(records_df, ["record_offset"], 5).selectExpr(
        "*", "spark_partition_id() AS offset", "'feed' AS topic"
    )
    consumed_rows = from_kafka(
        produced_df.selectExpr("*", "now() AS timestamp")
    ).collect()
    assert all(row.partition_no == row.record_offset for row in consumed_rows)
    sort_keys = [
        (row.partition_no, row.record_time, int(row.record_value))
        for row in consumed_rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert sorted(row[1:] for row in sort_keys) == collect_sorted_rows(
        records_df, "record_time", "record_offset"
    )
    assert (
        len(
            {
                (row.record_key, row.partition_no)
                for row in consumed_rows
                if row.record_key
            }
        )
        == 3
    )


QUOTES = [
    (1, 1, 1, "A", 9.0, 1, at_second(70)),
    (3, 0, 0, "A", 102.0, 1, at_second(5)),
    (2, 9, 9, "A", 100.0, 1, at_second(5)),
    (4, 1, 1, "A", 1e12, 1, at_second(900)),
    (5, 1, 1, None, 1.0, 1, at_second(0)),
]


ARCHIVED_RECORDS = [
    ("b", 0, 1, b"K", None, at_second(1)),
    ("B", 10, 0, b"K", b"\xff", at_second(1)),
    ("B", 2, 7, b"K", b"\xff", at_second(1)),
    ("z", 4, 9, b"K", b"", at_second(0)),
]
