from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id

from feedwharf.operators.ordering import with_lag_and_lead
from tests.support import row_multiset, settings


def test_lag_and_lead_match_window_functions_when_hot_key_spans_partitions(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 50) AS key",
        "xxhash64(id) AS time",
        "nullif(id % 3, 0) AS value",
    )
    window = Window.partitionBy("key").orderBy("time")
    window_columns = (
        expr.over(window) for expr in (row_number(), lag("value"), lead("value"))
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_lag_and_lead(df, ["key"], ["time"], col("value"))
        assert row_multiset(result_df) == row_multiset(df.select("*", *window_columns))
        rows_with_partition_id = result_df.withColumn(
            "task", spark_partition_id()
        ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key is None}) > 1
