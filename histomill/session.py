"""SparkSession setup for the command line. The library works with any session passed to it."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Defaults for large workloads. Values from spark-submit or spark-defaults.conf take precedence.
RECOMMENDED_SETTINGS = {
    # Streaming state holds every tile key, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A 256-pixel tile takes 200 KB, so the default 4096 rows per batch would take 800 MB.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Spark holds several off-heap copies of each Arrow batch for Python, 64 MB each by default.
    BATCH_BYTES_SETTING: str(5 << 20),
    "spark.sql.session.timeZone": "UTC",
}


def get_session(job_name: str) -> SparkSession:
    """Return the active session, or create one with `RECOMMENDED_SETTINGS` for any unset keys."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = SparkSession.builder.appName(f"histomill {job_name}").getOrCreate()
    user_conf = SparkConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not user_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Set `BATCH_BYTES_SETTING` to the recommended value unless it is already configured.

    Intended for entry points that receive an existing session. Operators never change settings.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, RECOMMENDED_SETTINGS[BATCH_BYTES_SETTING])
