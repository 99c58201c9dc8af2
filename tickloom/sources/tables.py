"""Input tables, each stored as one Parquet file or directory and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder

# All timestamps are timezone-naive UTC.
SCHEMAS = {
    "ticks": """
        message_id bigint, symbol string, price double, event_time timestamp_ntz, volume int,
        received_at timestamp_ntz""",
    "tick_records": """
        topic string, partition_no bigint, record_offset bigint, record_key binary, record_value binary,
        record_time timestamp_ntz""",
    "price_quotes": """
        quote_no bigint, datacenter_id int, machine_id int, symbol string, price double, volume int,
        quoted_at timestamp_ntz""",
    "consumer_commits": """
        group_name string, topic string, partition_no bigint, next_offset bigint, committed_at timestamp_ntz""",
    "bar_emissions": """
        emission_no bigint, symbol string, window_start timestamp_ntz, window_end timestamp_ntz,
        open double, high double, low double, close double, event_count int,
        first_message_id bigint, last_message_id bigint, emitted_at timestamp_ntz""",
    "stored_bars": """
        symbol string, window_start timestamp_ntz, window_end timestamp_ntz,
        open decimal(12,2), high decimal(12,2), low decimal(12,2), close decimal(12,2), event_count int,
        first_message_id bigint, last_message_id bigint, created_at timestamp_ntz""",
    "stored_anomalies": """
        id bigint, symbol string, window_start timestamp_ntz, price_change_pct decimal(8,4),
        open decimal(12,2), close decimal(12,2), detected_at timestamp_ntz""",
    "text_objects": "put_no bigint, path string, body binary, put_at timestamp_ntz",
    "stored_chunks": "id bigint, content string, embedding array<float>",
    "pending_chunks": "entry_no bigint, path string, chunk_no int, content string, embedding array<float>",
    "search_questions": "question_id bigint, question string, embedding array<float>",
    "documents": "doc_id bigint, text string",
}
SCHEMAS["relay_records"] = SCHEMAS["tick_records"]


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` with the schema of the named input table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def load_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream an input table directly from `data_dir`, with no ordering guarantee."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = table_path(data_dir, table_name)
    # The file stream source requires a directory or glob, so pass a single file as a glob matching only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_plain_file() else path
    )
