"""SparkSession setup for the CLI. Library functions use the session passed to them."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
_STARTUP_CONFIG = {
    # Unattended jobs don't need the Spark UI; the event log serves the same purpose.
    "spark.ui.enabled": "false",
    # One pass of an iterative job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that spark-submit or the cluster configuration can override.
_DEFAULT_CONFIG = {
    # Prefer a shuffled hash join to a sort-merge join if every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical stages reuse generated code regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Late rows are never dropped, so streaming state outgrows the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def off_heap_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already set."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding all other config."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        return spark
    startup_config = {**_STARTUP_CONFIG, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_config).getOrCreate()
    )

    defaults = dict(_DEFAULT_CONFIG)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    spark_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
