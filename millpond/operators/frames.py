"""DataFrame utilities. ``columns`` always maps column names to SQL types."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from millpond.functions.sql import quote_identifier

# A single task processes this many rows in about the time Spark needs to set up a shuffle.
FEW_ROWS = 50_000
# Broadcasts go through the driver, once for every table and query that uses them.
MAX_BROADCAST_ROWS = 5_000


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of table or version metadata. Uses Arrow, so executors need no Python workers."""
    schema = DataType.fromDDL(to_ddl(columns))
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Spark recomputes any partitions lost with an executor."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def coalesce_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce to one partition if ``count`` is small, so that grouping needs no shuffle."""
    return rows.coalesce(1) if count <= FEW_ROWS else rows


def shuffle_if_large(rows: DataFrame, count: int | None) -> DataFrame:
    """Hint a sort-merge join if ``count`` is unknown or too large to broadcast, regardless of Spark's size estimate."""
    return rows.hint("merge") if count is None or count > MAX_BROADCAST_ROWS else rows


def create_global_view(rows: DataFrame) -> str:
    """Create a unique global temp view and return its name. Any session in the application can read it, including a stream's."""
    name = f"rows_{uuid4().hex}"
    rows.createGlobalTempView(name)
    return f"{rows.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{name}"


def rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to ``spark`` to regain adaptive query execution, which stateful streams disable."""
    view = create_global_view(rows)
    try:
        return spark.table(view)
    finally:
        spark.catalog.dropGlobalTempView(view.rpartition(".")[2])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames as a balanced tree, which keeps the query plan shallow for many inputs."""
    mid = len(frames) // 2
    return union_all(frames[:mid]).union(union_all(frames[mid:])) if mid else frames[0]


def union_or_empty(
    spark: SparkSession, frames: Sequence[DataFrame], columns: Mapping[str, str]
) -> DataFrame:
    """Union DataFrames that have the given columns, or return an empty DataFrame if there are none."""
    return union_all(frames) if frames else create_small_df(spark, [], columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal."""
    key_expr = f"struct({', '.join(key)}) AS _key"
    return (
        left.selectExpr("*", key_expr)
        .join(right.selectExpr("*", key_expr).drop(*key), "_key", how)
        .drop("_key")
    )
