import pytest
from pyspark.sql.functions import spark_partition_id

from feedwharf.operators.joins import lookup_join, materialise_unless_small, semi_join
from tests.support import row_multiset, initial_physical_plan, settings

SKEWED_ROWS = (
    [("hot",)] * 300
    + [(None,)] * 300
    + [("unmatched",)] * 300
    + [("rare",), ("alone",)]
)
LOOKUP_VALUES = {"hot": 1, None: 2, "rare": 3, "unused": 4}

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    with settings(spark, NO_BROADCASTS):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        rows_per_task = row_multiset(joined_df.select(spark_partition_id()))
    assert max(rows_per_task.values()) < 30_000 / 4


def test_lookup_join_broadcasts_small_aggregate_without_shuffling_input(spark):
    df = spark.range(30_000).selectExpr("id % 100 AS key", "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = initial_physical_plan(
            lookup_join(
                df, materialise_unless_small(df.groupBy("key").count()), ["key"]
            )
        )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_hot_key_threshold_adapts_to_shuffle_partition_count(spark):
    df = spark.range(300_000, numPartitions=32).selectExpr(
        "IF(id % 111 = 0, -1, id) AS key"
    )
    with settings(spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": "1000"}):
        joined_df = semi_join(df, spark.range(-1, 300_000).toDF("key"), ["key"])
        rows_per_task = row_multiset(joined_df.select(spark_partition_id()))
    assert sum(rows_per_task.values()) == 300_000
    assert max(rows_per_task.values()) < 2 * 300


def test_salting_does_not_prevent_column_pruning(spark):
    df = spark.range(1000).selectExpr("id % 3 AS key", "sha1(string(id)) AS unused")
    with settings(spark, NO_BROADCASTS):
        joined_df = semi_join(df, spark.range(3).toDF("key"), ["key"])
        assert "sha1" not in initial_physical_plan(joined_df.select("key"))
