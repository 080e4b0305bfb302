"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk instead of on the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "skytally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit configuration take precedence over `DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
