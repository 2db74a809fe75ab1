"""Append-only tables, such as the quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from millpond.files import Files
from millpond.operators.compaction import rebalance_for_write
from millpond.operators.frames import FEW_ROWS, to_ddl
from millpond.scratch import parquet_writer


class Journal:
    """An append-only table at ``path``. Appends never read existing data, and rows are deduplicated on read.

    This makes it safe for concurrent writers and idempotent when a failed batch is retried.
    """

    def __init__(self, spark: SparkSession, path: str, columns: dict[str, str]):
        self._spark = spark
        self._path = path
        self._columns = columns

    def add(self, df: DataFrame, source_row_count: int | None = None) -> None:
        """Append ``df``, projected to the journal's columns. Skips the shuffle if ``source_row_count`` is small."""
        df = df.selectExpr(*self._columns)
        is_small = source_row_count is not None and source_row_count <= FEW_ROWS
        parquet_writer(
            df.coalesce(1) if is_small else rebalance_for_write(df, ())
        ).save(Files.new_folder(self._path))

    def read(self) -> DataFrame:
        """Return all distinct rows appended so far."""
        Files(self._spark, self._path).make_folder(self._path)
        reader = self._spark.read.schema(to_ddl(self._columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._path).distinct()
