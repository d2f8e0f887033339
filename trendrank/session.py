"""A Spark session configured for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings never affect results; they only speed up jobs or allow state larger than memory.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create the session. ``options`` and ``spark-submit`` override ``DEFAULT_SPARK_CONF``."""
    builder = (
        SparkSession.builder.appName("trendrank")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(options or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
