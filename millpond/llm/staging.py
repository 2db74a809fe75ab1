"""Checkpoint the corpus operators' intermediate tables to shared storage, so losing an executor reruns only one step."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, count, pmod, xxhash64

from millpond.llm.arrays import release_memory
from millpond.scratch import Scratch
from millpond.session import is_local

_WHILE_SAVING = {
    # Upstream shuffle files are not needed once a table is written, and would otherwise accumulate on local disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SMALLEST_GROUP = 128
# Fraction of the driver's maximum heap that may stay allocated between steps.
_IDLE_HEAP_SHARE = 0.4


class Staging(Scratch):
    """A folder under ``spark.checkpoint.dir``. Close it only after an operator's result has been used."""

    def save(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` and read them back, releasing the shuffle files and memory used to compute them."""
        with self.configured(_WHILE_SAVING):
            saved = super().save(rows, partition_by)
        _release_finished_plans(self.spark)
        return saved

    @contextmanager
    def configured(self, settings: Mapping[str, str]) -> Iterator[None]:
        """Temporarily override the session config, restoring the previous values on exit."""
        previous_settings = {key: self.spark.conf.get(key) for key in settings}
        self._configure(settings)
        try:
            yield
        finally:
            self._configure(previous_settings)

    def sliced(
        self, rows: DataFrame, keys: Sequence[str], salt_by: str, size: int
    ) -> DataFrame:
        """Salt skewed keys by adding ``slice`` and ``n_slices``, limiting each slice to roughly ``size`` rows.

        ``rows`` is scanned twice, so it should be a saved table. Only the few skewed keys are joined back.
        """
        slice_counts = rows.groupBy(*keys).agg(
            ceil(count("*") / size).cast("int").alias("n_slices")
        )
        joined = rows.join(
            self.save(slice_counts.filter("n_slices > 1")), list(keys), "left"
        ).fillna({"n_slices": 1})
        return joined.withColumn(
            "slice", pmod(xxhash64(salt_by), "n_slices").cast("int")
        )

    def group_size(self, total_rows: int, max_size: int) -> int:
        """Return the row limit per group: ``max_size``, or less if such a group would dominate a shuffle partition."""
        return min(
            max_size,
            max(_SMALLEST_GROUP, total_rows // (2 * _shuffle_partitions(self.spark))),
        )

    def spread(self, rows: DataFrame, *keys: str, finer: int = 1) -> DataFrame:
        """Repartition small, compute-heavy rows to ``finer`` times the shuffle partitions, without AQE coalescing."""
        return rows.repartition(finer * _shuffle_partitions(self.spark), *keys)

    def _configure(self, settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            self.spark.conf.set(key, value)


def _release_finished_plans(spark: SparkSession) -> None:
    """Release unused driver memory to the OS if the heap is large. Skipped in local mode, where tasks share the heap.

    Spark cleans up a finished step's plans and broadcasts only after a GC, which it triggers every 30 minutes. A running
    session cannot change that interval, and many short steps would fill the heap before then and leave it allocated.
    """
    runtime = getattr(spark._jvm, "java.lang.Runtime").getRuntime()
    if (
        not is_local(spark)
        and runtime.totalMemory() > _IDLE_HEAP_SHARE * runtime.maxMemory()
    ):
        release_memory()
        runtime.gc()


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
