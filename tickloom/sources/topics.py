"""Topics of keyed records, backed by Kafka or by a directory that emulates it.

Both are read with the `tick_records` schema, always from the earliest offset, and streamed in
bounded micro-batches. Records with the same key share a partition, and each partition is ordered.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tickloom.functions.clock import from_instant
from tickloom.operators.ordered import with_group_row_numbers
from tickloom.sources.folders import Folder, new_staging_name
from tickloom.sources.tables import SCHEMAS

TOPIC_PARTITIONS = 5
BATCH_RECORDS = 20_000_000

# Idempotent producer settings, so retries neither duplicate nor reorder records.
PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "500",
    "kafka.max.in.flight.requests.per.connection": "1",
}

_KAFKA_SCHEME = "kafka://"
_FILE_RECORDS = 500_000
_SEND_ORDER = ("record_time", "ties")


class Topic(Protocol):
    """The interface that jobs use to read and write a topic."""

    partitions: int

    def read(self) -> DataFrame:
        """Read all current records as a batch, including any `origin` set by the producer."""

    def stream(self) -> DataFrame:
        """Read all records as a stream."""

    def write(self, records: DataFrame, ties: Sequence[str]) -> None:
        """Write `record_key`, `record_value`, `record_time` and any `origin`, ordered by `record_time`, then `ties`."""

    def known_ends(self) -> dict[int, int] | None:
        """Return the result of `get_last_offsets` if it is known without scanning the topic, otherwise None."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic of Parquet files, each covering a time range. Writes are atomic; concurrent writers are unsupported."""

    spark: SparkSession
    location: str
    name: str = "ticks"
    partitions: int = TOPIC_PARTITIONS
    batch_records: int = BATCH_RECORDS
    # Cached last offsets from this instance's latest write, keyed by the directory listing at that time.
    _ends: dict[frozenset[str], dict[int, int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        files_per_batch = self.batch_records // self._file_records
        return self._load(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        ).drop("origin")

    def write(self, records: DataFrame, ties: Sequence[str]) -> None:
        folder = Folder(self.spark, self.location)
        staging_name = new_staging_name()
        existing_entries = self._entries()
        last_offsets = get_last_offsets(self)
        start_offsets = [
            last_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]
        partitioned_records = _assign_partition_and_order(
            records, ties, self.partitions
        ).withColumn("topic", lit(self.name))
        numbered_records, next_offsets = with_group_row_numbers(
            partitioned_records,
            "record_offset",
            _SEND_ORDER,
            col("partition_no"),
            start_offsets,
        )
        sorted_records = numbered_records.sortWithinPartitions(
            "record_time", "record_offset"
        ).drop("ties")
        sorted_records.write.option("maxRecordsPerFile", self._file_records).parquet(
            folder / staging_name
        )
        # The file stream source orders files by modification time, but tasks can finish in any order.
        folder.date_in_order(
            sorted(
                folder.matching(f"{staging_name}/part-*"),
                key=_parse_task_and_file_number,
            )
        )
        published_name = str(time.time_ns())
        folder.publish(staging_name, published_name)
        updated_offsets = {
            partition: offset - 1
            for partition, offset in enumerate(next_offsets)
            if offset > start_offsets[partition]
        }
        self._ends.clear()
        self._ends[existing_entries | {published_name}] = last_offsets | updated_offsets

    def known_ends(self) -> dict[int, int] | None:
        return self._ends.get(self._entries()) if self._ends else None

    def _entries(self) -> frozenset[str]:
        return frozenset(Folder(self.spark, self.location).matching("*"))

    @property
    def _file_records(self) -> int:
        return min(self.batch_records, _FILE_RECORDS)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        Folder(self.spark, self.location).create()
        reader_with_schema = reader.schema(f"{SCHEMAS['tick_records']}, origin string")
        return reader_with_schema.parquet(self.location, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    servers: str
    name: str
    partitions: int = TOPIC_PARTITIONS
    batch_records: int = BATCH_RECORDS

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", self.batch_records)
        ).drop("origin")

    def write(self, records: DataFrame, ties: Sequence[str]) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
        }
        to_kafka(records, ties, self.partitions).write.format("kafka").options(
            **options
        ).save()

    def known_ends(self) -> None:
        return None

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return from_kafka(
            reader.format("kafka").options(**options, includeHeaders=True).load()
        )


def _assign_partition_and_order(
    records: DataFrame, ties: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add a partition number and tie-breaker struct to each record. Records with a null key are distributed evenly."""
    partition = pmod(
        coalesce(crc32("record_key"), xxhash64(*ties)), lit(num_partitions)
    )
    origin = col("origin") if "origin" in records.columns else lit(None).cast("string")
    return records.select(
        partition.alias("partition_no"),
        "record_key",
        "record_value",
        "record_time",
        origin.alias("origin"),
        struct(*ties).alias("ties"),
    )


def _parse_task_and_file_number(name: str) -> list[int]:
    return list(map(int, re.search(r"/part-(\d+)-.*[-.]c(\d+)\.", name).groups()))


def get_last_offsets(topic: Topic) -> dict[int, int]:
    """Return the highest offset in each non-empty partition."""
    return dict(
        topic.known_ends()
        or topic.read().groupBy("partition_no").agg(F.max("record_offset")).collect()
    )


def to_kafka(records: DataFrame, ties: Sequence[str], num_partitions: int) -> DataFrame:
    """Convert records to the Kafka sink schema, with a single task per topic partition to preserve ordering.

    The connector cannot set a record's timestamp, so `record_time` is sent as a header, along with `origin`.
    """
    headers = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("record_time", "origin")
    )
    partitioned_records = _assign_partition_and_order(
        records, ties, num_partitions
    ).withColumn("partition", col("partition_no").cast("int"))
    return (
        partitioned_records.repartitionById(num_partitions, "partition")
        .sortWithinPartitions(*_SEND_ORDER)
        .withColumn("headers", array(*headers))
        .selectExpr(
            "partition", "record_key AS key", "record_value AS value", "headers"
        )
    )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, using the broker timestamp if there is no valid `record_time` header."""

    def build_header_sql(name: str) -> str:
        return f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"

    header_time = expr(f"try_cast({build_header_sql('record_time')} AS timestamp_ntz)")
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        coalesce(header_time, from_instant("timestamp")).alias("record_time"),
        expr(f"{build_header_sql('origin')} AS origin"),
    )


def open_topic(
    spark: SparkSession,
    address: str,
    partitions: int = TOPIC_PARTITIONS,
    batch_records: int = BATCH_RECORDS,
) -> Topic:
    """Open the Kafka topic at `kafka://host:port[,host:port]/name`. Any other address is treated as a directory."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(
            spark, address, partitions=partitions, batch_records=batch_records
        )
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {address}")
    return KafkaTopic(spark, servers, name, partitions, batch_records)
