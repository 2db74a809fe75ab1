"""Row-level diff between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millpond.functions.sql import quote_identifier
from millpond.lake.table import Table


def diff(
    table: Table, from_version: int, to_version: int, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``_id`` that differs in the given columns, with the ``old`` and ``new`` values as structs.

    ``change`` is 'insert', 'update' or 'delete'. Rows shared by both versions are not compared.
    """
    struct_expr = f"struct({', '.join(map(quote_identifier, columns))})"
    removed_df, added_df = table.read_changes(from_version, to_version)
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        removed_df.selectExpr("_id", f"{struct_expr} AS old")
        .join(added_df.selectExpr("_id", f"{struct_expr} AS new"), "_id", "full")
        .filter("NOT (old <=> new)")
        .selectExpr("_id", f"{change_type} AS change", "old", "new")
    )
