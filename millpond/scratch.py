"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import atexit
import tempfile
from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession

from millpond.files import Files
from millpond.functions.sql import exprs
from millpond.session import is_local

_WRITE_OPTIONS = {
    # Skip the _SUCCESS marker: a directory is never read before its write completes.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Parquet has its own checksums, so skip the .crc files Hadoop writes on a local or mounted file system.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Scratch:
    """A new folder under ``spark.checkpoint.dir``. It lasts until it is closed or the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        checkpoint_dir = _get_checkpoint_dir(spark)
        self._files = Files(spark, checkpoint_dir)
        self._root = self._files.new_folder(checkpoint_dir, "millpond-")
        atexit.register(self._close_at_exit)

    def path(self, prefix: str) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._root}/{prefix}-{uuid4().hex[:12]}"

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back.

        This truncates its lineage and gives Spark accurate size statistics for planning broadcast joins.
        """
        path = self.path("rows")
        parquet_writer(df).partitionBy(*partition_by).save(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_measured(
        self,
        df: DataFrame,
        count_exprs: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> tuple[DataFrame, Counter[str]]:
        """Materialize the DataFrame and collect the aliased SQL ``count_exprs`` as metrics in the same pass."""
        observation = Observation()
        return self.save(
            df.observe(observation, *exprs(*count_exprs)), partition_by
        ), Counter(observation.get)

    def split(self, df: DataFrame, partition_expr: str) -> dict[str, DataFrame]:
        """Write ``df`` in one pass and return a DataFrame per value of the SQL ``partition_expr``, sorted by value.

        The values must be plain strings, since they are read back from partition directory names.
        """
        path = self.path("parts")
        partitioned_df = df.selectExpr("*", f"{partition_expr} AS part").hint(
            "rebalance", "part"
        )
        parquet_writer(partitioned_df).partitionBy("part").save(path)
        reader = self.spark.read.schema(df.schema)
        return {
            name.removeprefix("part="): reader.parquet(f"{path}/{name}")
            for name in self._files.names(path)
        }

    def close(self) -> None:
        """Delete the scratch directory. DataFrames that were saved in it can no longer be read."""
        atexit.unregister(self._close_at_exit)
        self._files.remove_own(self._root)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def _close_at_exit(self) -> None:
        with suppress(Py4JError, OSError):
            self._files.remove_own(self._root)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for a new directory, with success markers and local checksum files disabled."""
    return df.write.format("parquet").options(**_WRITE_OPTIONS)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
