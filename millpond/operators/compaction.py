"""Repartition rows for writes and compaction to avoid small files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millpond.functions.sql import exprs, quote_identifier

ROWS_PER_FILE = 1_000_000


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by partition columns. Adaptive query execution splits large partitions across tasks."""
    return rows.hint("rebalance", *map(quote_identifier, partition_by))


def is_fragmented(
    df: DataFrame, partition_by: Sequence[str], max_files: int | None
) -> bool:
    """Return whether any partition spans more files (distinct ``_file`` values) than its target file count."""
    per_partition = df.groupBy(*exprs(_partition(partition_by))).agg(
        *exprs(
            f"count(DISTINCT _file) > {_files_needed('count(*)', max_files)} AS is_fragmented"
        )
    )
    return not per_partition.filter("is_fragmented").isEmpty()


def repartition_for_compaction(
    rows: DataFrame, partition_by: Sequence[str], max_files: int | None
) -> DataFrame:
    """Hash each partition's rows into one bucket per target file, up to ``max_files`` per partition."""
    keyed = rows.selectExpr("*", _partition(partition_by))
    file_counts = keyed.groupBy("_partition").agg(
        *exprs(f"{_files_needed('count(*)', max_files)} AS _files_needed")
    )
    salted = keyed.join(file_counts, "_partition").repartition(
        "_partition", expr("pmod(xxhash64(_id), _files_needed)")
    )
    return salted.drop("_partition", "_files_needed")


def _partition(partition_by: Sequence[str]) -> str:
    # Null and empty values are written to the same partition directory.
    values = [
        f"nullif(CAST({quote_identifier(column)} AS string), '')"
        for column in partition_by
    ]
    return f"struct({', '.join(values) or 0}) AS _partition"


def _files_needed(row_count_expr: str, max_files: int | None) -> str:
    file_count_expr = f"ceil({row_count_expr} / {ROWS_PER_FILE})"
    return (
        file_count_expr
        if max_files is None
        else f"least({file_count_expr}, {max_files})"
    )
