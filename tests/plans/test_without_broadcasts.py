"""Test that jobs with joins return the same results when automatic broadcasting is disabled."""

import pytest

from feedwharf.plans.index import discover_jobs, load_equivalent_sql
from tests.support import assert_same_table, run_sql, settings


@pytest.mark.parametrize(
    "name",
    [
        "cars_batch_changes",
        "cars_upsert",
        "redelivered_files",
        "stocks_merge_late_quotes",
    ],
)
def test_job_with_salted_joins_matches_equivalent_sql(spark, odd_data, name):
    job = discover_jobs()[name]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = job(spark, odd_data).toArrow()
    assert_same_table(actual, run_sql(load_equivalent_sql(job), odd_data))
