"""Tests that salted joins preserve all rows and distribute a hot key across partitions."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tickloom.llm.salting import join_salted


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(6000).selectExpr(
        "id", "IF(id < 2000, 0, id div 2) AS key", "IF(id < 2000, 2000, 2) AS size"
    )
    lookup_df = skewed_df.groupBy("key", "size").agg(F.max("id").alias("last"))
    joined_df = join_salted(
        skewed_df, lookup_df, ["key", "size"], col("size") / 16, spread_by=["id"]
    )
    rows = joined_df.select("id", "last", spark_partition_id().alias("task")).collect()
    assert sorted(row[:2] for row in rows) == [
        (row_id, max(row_id | 1, 1999)) for row_id in range(6000)
    ]
    assert max(Counter(row.task for row in rows if row.id < 2000).values()) < 600
