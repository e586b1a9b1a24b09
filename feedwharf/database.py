"""JDBC connection settings and SQL dialect helpers."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import SparkSession

from feedwharf import storage
from feedwharf.errors import ConfigurationError

JDBC_CONF_PREFIX = "spark.feedwharf.jdbc."

_DERBY_DRIVER_CLASS = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

# The embedded database only lives as long as its process, so it can skip disk syncs.
_DERBY_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "4000",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    Attributes:
        url: JDBC URL, such as ``jdbc:postgresql://host/name``.
        driver: JDBC driver class, if it cannot be inferred from the URL.
        schema: Database schema containing the tables, if not the user's default.
        connections: Maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str | None = None
    connections: int = 8

    @property
    def properties(self) -> dict[str, str]:
        """The connection properties for Spark's JDBC reader and writer."""
        props = {"driver": self.driver, "user": self.user, "password": self.password}
        return {key: value for key, value in props.items() if value is not None}

    def qualify(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def quote(self, column: str) -> str:
        """Quote a column name in this database's dialect to preserve its case."""
        quote_char = "`" if self._is_mysql else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def rename(self, table: str, new_name: str) -> str:
        """Return the SQL statement that renames a table within its schema."""
        old_name = self.qualify(table)
        unqualified_name = new_name.rpartition(".")[2]
        if self._is_derby:
            return f"RENAME TABLE {old_name} TO {unqualified_name}"
        return f"ALTER TABLE {old_name} RENAME TO {self.qualify(new_name) if self._is_mysql else unqualified_name}"

    def time_as_text(self, expr: str) -> str:
        """Return SQL that formats a timestamp without time zone as a string.

        JDBC converts these timestamps through each process's time zone, which shifts values in
        DST gaps and overlaps. Transferring them as strings avoids this.
        """
        if not self._is_derby:
            return f"CAST({expr} AS CHAR(32))"
        # Derby's built-in cast also converts through the process's time zone.
        seconds = f"CAST(SECOND({expr}) + 1E-10 AS DECIMAL(8, 6))"
        parts = [
            f"{unit}({expr})" for unit in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE")
        ]
        year = f"SUBSTR(CHAR(10000 + {parts.pop(0)}), 2, 4)"
        rest = (
            f"'{sep}' || TRIM(CHAR({part}))"
            for sep, part in zip("-- ::", [*parts, seconds])
        )
        return " || ".join([year, *rest])

    def time_from_text(self, expr: str) -> str:
        """Return SQL that parses an ISO string as a timestamp without time zone."""
        if self._is_derby:
            return f"TIMESTAMP(CAST({expr} AS VARCHAR(32)))"
        return f"CAST({expr} AS {'DATETIME(6)' if self._is_mysql else 'TIMESTAMP'})"

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def get_default_database(spark: SparkSession) -> Database:
    """The database that the session names in its ``spark.feedwharf.jdbc.*`` settings.

    A single-process session that names none gets an empty schema in an embedded database.
    """
    settings = {
        name: spark.conf.get(JDBC_CONF_PREFIX + name, None)
        for name in ("url", "driver", "user", "password", "schema")
    }
    if not settings["url"]:
        return create_embedded_database(spark)
    max_connections = spark.conf.get(
        JDBC_CONF_PREFIX + "connections", str(Database.connections)
    )
    return Database(**settings, connections=int(max_connections))


def create_embedded_database(spark: SparkSession, name: str = "feedwharf") -> Database:
    """Return a new, empty schema in Spark's bundled Apache Derby, for testing jobs locally.

    Derby runs in the driver process and opens no port, so cluster executors cannot connect to it.
    Each ``name`` identifies a separate database.
    """
    if not storage.is_local_mode(spark):
        raise ConfigurationError(
            f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    url = _embedded_url(spark, name)
    return Database(
        url, _DERBY_DRIVER_CLASS, schema=f"run_{uuid.uuid4().hex}", connections=4
    )


@cache
def _embedded_url(spark: SparkSession, name: str) -> str:
    scheme, _, scratch_dir = storage.qualify_path(
        spark, storage.create_scratch_folder(spark)
    ).partition(":")
    if scheme != "file":
        return f"jdbc:derby:memory:{name};create=true"
    properties = spark._jvm.System.getProperties()
    for key, value in {
        **_DERBY_SETTINGS,
        "derby.stream.error.file": f"{scratch_dir}/derby.log",
    }.items():
        properties.putIfAbsent(key, value)
    return f"jdbc:derby:{scratch_dir}/{name};create=true"
