"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from curbline.sources.csv_files import MIN_SPLITS_SETTING

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The revision stream's state grows with the number of revised trips, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Unset options fall back to ``spark-submit`` and Spark defaults."""
    builder = SparkSession.builder.appName("curbline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
    if spark.conf.get(MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    return spark
