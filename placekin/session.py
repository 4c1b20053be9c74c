"""SparkSession helpers and default settings tuned for this workload."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression nearly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of cross-sections, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "placekin", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings and restore them on exit.

    Settings that already have the requested value are skipped, so concurrent threads applying the same
    override do not leak it.
    """
    original_values = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) != settings[key]
    }
    for key in original_values:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
