"""Spark session defaults and source platform settings."""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# These take effect only when a session starts.
_STARTUP = {
    # Every micro-batch runs the same few plans per table. These two settings let Spark compile each plan only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The web UI would expose record IDs in query plans to anyone who can reach its port.
    "spark.ui.enabled": "false",
}

_DEFAULTS = {
    # Author, parent and case IDs are skewed join keys: split their partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A batch is cached only while it is processed, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Sketches are small, so a task can hold many before it falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Each Arrow batch sent to Python is copied several times off-heap, so its size drives memory overhead.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state has an entry per record or message, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The source platform's form namespace prefix and case document type. The session config can override both.
DEFAULT_NAMESPACE_PREFIX = "http://forms.example/formdesigner/"
DEFAULT_CASE_DOC_TYPE = "CaseRecord"


def start(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the library's defaults and any extra ``settings``. Jobs also work with any other session."""
    return apply_defaults(
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP, **(settings or {})})
        .getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults without overriding values already set on the session."""
    for key, value in (
        _DEFAULTS | _get_shuffle_settings(spark) | _get_file_listing_settings(spark)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_namespace_prefix(spark: SparkSession) -> str:
    """Return the prefix that is stripped from a form's namespace to derive its record type."""
    return spark.conf.get("spark.millpond.namespacePrefix", DEFAULT_NAMESPACE_PREFIX)


def get_case_doc_type(spark: SparkSession) -> str:
    """Return the ``doc_type`` of case documents, which use ``opened_on`` as their record time."""
    return spark.conf.get("spark.millpond.caseDocType", DEFAULT_CASE_DOC_TYPE)


def _get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    # By default Spark runs a task per partition directory, and each task result is far larger than the names it lists.
    settings = {f"{prefix}.parallelism": str(max(8, sc.defaultParallelism))}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or ""
    )
    scheme = (
        urlsplit(checkpoint_dir).scheme
        or urlsplit(spark._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    )
    if is_local(spark) or scheme == "file":
        # On a local or mounted file system, listing from the driver is faster than launching a job.
        settings[f"{prefix}.threshold"] = "100000"
    return settings


def _get_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return {"spark.sql.shuffle.partitions": str(num_cores)}
    if spark.conf.get("spark.sql.shuffle.partitions", None) is not None:
        return {}
    # AQE coalesces small partitions but does not split large ones in an aggregation, so start with a high count.
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(2000, 4 * num_cores)
        )
    }
