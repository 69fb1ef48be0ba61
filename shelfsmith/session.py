"""SparkSession creation and tuning configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings only affect performance, not results.
SPARK_TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot product, store or member key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A full job generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on executor disks instead of the JVM heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column costs seconds on the larger plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_TASKS_PER_CORE = 3


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``conf`` overrides ``SPARK_TUNING_CONF``; ``master`` defaults to spark-submit's."""
    spark_conf = (
        SparkConf()
        .setAppName("shelfsmith")
        .setAll(list({**SPARK_TUNING_CONF, **(conf or {})}.items()))
    )
    if master:
        spark_conf.setMaster(master)
    return SparkSession.builder.config(conf=spark_conf).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a Spark config value. The change is visible to all threads sharing the session."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_compute_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work on small inputs, which Spark would otherwise under-parallelize."""
    return min(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
