"""Tests for required and optional Spark session configuration."""

from types import SimpleNamespace

import pytest

from feedwharf import storage
from feedwharf.concurrency import run_concurrently
from feedwharf.database import Database, get_default_database
from feedwharf.errors import ConfigurationError


def fake_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_outputs_use_unique_folders_on_shared_storage():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        storage.output_folder(session, None, "job") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/feedwharf/job-")
    assert first_path != second_path


def test_cluster_does_not_fall_back_to_local_storage_or_database():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        storage.shared_folder(fake_cluster_session({}))
    with pytest.raises(ConfigurationError, match="spark.feedwharf.jdbc.url"):
        get_default_database(fake_cluster_session({}))


def test_database_uses_session_conf_and_hides_password_in_repr():
    # The URL and credentials are dummy test values.
    jdbc_options = {
        "url": "jdbc:postgresql://db.invalid/x",
        "user": "someone",
        "password": "made-up",
    }
    conf = {f"spark.feedwharf.jdbc.{key}": value for key, value in jdbc_options.items()}

    database = get_default_database(
        fake_cluster_session(conf | {"spark.feedwharf.jdbc.connections": 3})
    )

    assert database == Database(**jdbc_options, connections=3)
    assert database.properties == {"user": "someone", "password": "made-up"}
    assert "made-up" not in repr(database)


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, [lambda: spark_context.getLocalProperty("owner"), spark.range(3).count]
    )
    spark_context.setLocalProperty("owner", None)
    assert results == ["nightly", 3]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
