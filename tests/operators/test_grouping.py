from collections import Counter

import pytest

from feedwharf.operators.grouping import ROWS_PER_TASK_CONF, reduce_by_key
from tests.support import settings


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        yield


def get_key_partitions(df):
    """Return each row's key and the ID of the partition in which it is reduced."""
    return reduce_by_key(
        df,
        ["key"],
        lambda subset_df: subset_df.selectExpr("key", "spark_partition_id() AS task"),
    ).collect()


@pytest.mark.parametrize("n_rows", [1000, 4000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    rows = get_key_partitions(spark.range(n_rows, numPartitions=1).toDF("key"))
    assert sorted(row.key for row in rows) == list(range(n_rows))
    assert max(Counter(row.task for row in rows).values()) < 150


def test_hot_key_is_reduced_map_side(spark):
    df = spark.range(2000, numPartitions=4).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    hot_rows_per_task = Counter(
        row.task for row in get_key_partitions(df) if row.key == 0
    )
    assert list(hot_rows_per_task.values()) == [250] * 4
