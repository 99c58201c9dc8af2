"""End-to-end price feed pipeline for a backlog of quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.prices import THRESHOLD_PCT
from tickloom.jobs.feed import publish_quotes
from tickloom.market.firing import Timing
from tickloom.sources.store import Store
from tickloom.sources.topics import Topic, get_last_offsets
from tickloom.streaming.bars import IngestRecords
from tickloom.streaming.runner import start_step
from tickloom.streaming.settling import PartitionAlignedBuffer


def process_backlog(
    quotes: DataFrame,
    topic: Topic,
    store: Store,
    checkpoint_dir: str,
    timing: Timing = Timing(),
    threshold_pct: float = THRESHOLD_PCT,
) -> None:
    """Publish quotes in time order, then stream the topic into bars and anomalies. Reruns are idempotent.

    Every partition is awaited up to its last offset, so uneven read progress cannot make a tick late.
    Ticks with equal timestamps keep their publish order, and bars identify their first and last
    tick by offset.
    """
    publish_quotes(quotes, topic, store)
    ingest_step = IngestRecords(timing, threshold_pct, tick_id="record_offset")
    buffered_step = PartitionAlignedBuffer(
        ingest_step, partitions=0, ends=get_last_offsets(topic)
    )
    start_step(topic.stream(), buffered_step, store, checkpoint_dir).awaitTermination()
    buffered_step.flush(store)
