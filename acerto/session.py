"""Spark session configuration tuned for these jobs.

The jobs give the same results in any session; these settings only affect speed and robustness.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings that must be in place before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Backfills and streams repeatedly run more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults applied only if neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    # Streams accept rows that arrive months late, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session or return the active one. Omit `master` under spark-submit."""
    conf = SparkConf().setAppName("acerto")
    conf.setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
