"""Helpers for merging changes into stored rows by ``_id``.

Changes have one row per ``_id`` and a ``_delete`` flag that is true for a delete and false for an upsert.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from millpond.functions.leaves import leaf_entries
from millpond.functions.sql import aliased_exprs, is_in, quote_identifier
from millpond.operators.evolution import (
    ALL_FIELDS,
    DIGEST,
    JSON_OPTIONS,
    ORIGINAL_KINDS,
)


def with_digest(rows: DataFrame) -> DataFrame:
    """Add a hash of each row's non-null values and their column names, unless the digest column already exists."""
    if DIGEST in rows.columns:
        return rows
    hash_cols = ", ".join(
        quote_identifier(column)
        for column in sorted(rows.columns)
        if column not in ("_delete", "_effect")
    )
    return rows.selectExpr(
        "*", f"xxhash64(to_json(struct({hash_cols}), {JSON_OPTIONS})) AS {DIGEST}"
    )


def preserve_stored_values(
    upserts: DataFrame, stored: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Fill ``columns`` in the upserts from the stored rows they replace. Both DataFrames must have the same schema."""
    values = {
        name: (
            f"_old.{quote_identifier(name)}"
            if name in columns
            else quote_identifier(name)
        )
        for name in upserts.columns
    }
    stored_cols = list(columns)
    if ORIGINAL_KINDS in values:
        stored_cols.append(ORIGINAL_KINDS)
        old_kinds = f"map_filter(_old.{ORIGINAL_KINDS}, (name, kind) -> {is_in('name', columns)})"
        values[ORIGINAL_KINDS] = (
            f"map_concat(coalesce({ORIGINAL_KINDS}, map()), coalesce({old_kinds}, map()))"
        )
    # A row that retains a stored value differs from the incoming row, so clear its digest to prevent a false match.
    not_null_checks = ", ".join(
        f"{quote_identifier(name)} IS NOT NULL" for name in columns
    )
    values[DIGEST] = f"IF(_old._filled, NULL, {DIGEST})"
    old_values = f"struct({', '.join(map(quote_identifier, stored_cols))}, array_contains(array({not_null_checks}), true) AS _filled)"
    return upserts.join(
        stored.selectExpr("_id", f"{old_values} AS _old"), "_id", "left"
    ).selectExpr(*aliased_exprs(values))


def preserve_stored_fields(
    upserts: DataFrame, replaced: DataFrame, changes: DataFrame
) -> DataFrame:
    """Append fields of the ``replaced`` rows that are absent from all ``changes`` to the upserts' :data:`ALL_FIELDS`."""
    incoming_fields = (
        changes.select(inline(leaf_entries(ALL_FIELDS)))
        .select("column_name")
        .distinct()
    )
    missing_fields = replaced.select("_id", inline(leaf_entries(ALL_FIELDS))).join(
        incoming_fields, "column_name", "left_anti"
    )
    preserved_entries = missing_fields.groupBy("_id").agg(
        expr("sort_array(collect_list(entry)) AS _old")
    )
    merged_entries = f"concat_ws(', ', nullif(substr({ALL_FIELDS}, 2, length({ALL_FIELDS}) - 2), ''), _old)"
    values = {name: quote_identifier(name) for name in upserts.columns}
    values[ALL_FIELDS] = (
        f"IF(_old IS NULL, {ALL_FIELDS}, concat('{{', {merged_entries}, '}}'))"
    )
    values[DIGEST] = f"IF(_old IS NULL, {DIGEST}, NULL)"
    return upserts.join(preserved_entries, "_id", "left").selectExpr(
        *aliased_exprs(values)
    )
