"""Build a Spark session with the configuration that the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every Column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "feedwharf",
    master: str | None = None,
    jars: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a Spark session, or reuse the active one.

    If ``master`` is omitted, it is taken from ``spark-submit`` or ``spark-defaults.conf``.
    ``jars`` are distributed to all executors; use them to provide a JDBC driver.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if jars:
        builder = builder.config("spark.jars", ",".join(jars))
    return builder.getOrCreate()
