"""Database access from the session configuration, with an embedded fallback for local trial runs."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from placekin.scratch import create_scratch_dir
from placekin.session import is_local_mode
from placekin.sinks.database import DatabaseTables

# Config prefix for JDBC options such as ``url``, ``user`` and ``password``.
SETTING_PREFIX = "spark.placekin.database."
# Bulk loading a temporary database needs no row locks, disk syncs or error log.
DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
    "derby.system.durability": "test",
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}


@contextmanager
def session_database(spark: SparkSession) -> Iterator[DatabaseTables]:
    """Yield the database configured by ``spark.placekin.database.url``.

    If unset in local mode, create an embedded Derby database in the scratch directory. It is visible only
    to this process, so writers cannot be lost independently of it and no staging table is needed.
    """
    jdbc_options = {
        key.removeprefix(SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTING_PREFIX)
    }
    if "url" in jdbc_options:
        yield DatabaseTables(jdbc_options)
        return
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SETTING_PREFIX}url to a database that every executor can reach"
        )

    for key, value in DERBY_PROPERTIES.items():
        spark._jvm.java.lang.System.setProperty(key, value)
    scratch_uri = urlparse(create_scratch_dir(spark, "database"))
    url = f"jdbc:derby:{'' if scratch_uri.scheme in ('', 'file') else 'memory:'}{scratch_uri.path}/derby"
    try:
        yield DatabaseTables({"url": f"{url};create=true"} | jdbc_options, staged=False)
    finally:
        # Derby throws an exception even on a successful shutdown.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
