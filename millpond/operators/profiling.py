"""Profile documents across all their leaf fields. Each function takes rows with a ``doc`` column and ``group_cols``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from millpond.functions.leaves import leaf_paths
from millpond.functions.sql import exprs
from millpond.operators.flatten import cells
from millpond.operators.sketches import distinct_sketch
from millpond.scratch import Scratch

_DATA_TYPE = """
    CASE WHEN filled_rows = 0 THEN 'string'
         WHEN booleans = filled_rows THEN 'boolean'
         WHEN lists = filled_rows THEN 'array'
         WHEN integers + fractions < filled_rows THEN 'string'
         WHEN fractions > 0 THEN 'double'
         WHEN wide_integers > 0 THEN 'decimal'
         ELSE 'bigint' END"""

_CHANGE_TYPE = "CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'dropped' ELSE 'retyped' END"


def infer_column_types(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Infer each column's ``data_type``, and count the records where it is present and where it is non-null."""
    agg_exprs = exprs(
        "count(*) AS present_rows",
        "count_if(kind != 'null') AS filled_rows",
        "count_if(kind = 'boolean') AS booleans",
        "count_if(kind = 'list') AS lists",
        "count_if(kind = 'integer') AS integers",
        "count_if(kind = 'integer' AND try_cast(text AS bigint) IS NULL) AS wide_integers",
        "count_if(kind = 'fraction') AS fractions",
    )
    column_stats = (
        cells(records, *group_cols).groupBy(*group_cols, "column_name").agg(*agg_exprs)
    )
    return column_stats.selectExpr(
        *group_cols,
        "column_name",
        f"{_DATA_TYPE} AS data_type",
        "present_rows",
        "filled_rows",
    )


def profile_list_columns(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Profile columns that hold an array in any record. ``kept`` is false if every non-null value is an empty array."""
    agg_exprs = exprs(
        "count(list_length) AS list_rows",
        "count_if(list_length = 0) AS empty_rows",
        "sum(list_length) AS element_count",
        "count_if(kind != 'null') > count_if(list_length = 0) AS kept",
    )
    return (
        cells(records, *group_cols)
        .groupBy(*group_cols, "column_name")
        .agg(*agg_exprs)
        .filter("list_rows > 0")
    )


def profile_string_cardinality(
    records: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the count, maximum length and approximate distinct count of each column's string values."""
    agg_exprs = exprs(
        "count(*) AS value_count",
        "bigint(max(length(text))) AS max_length",
        f"hll_sketch_estimate({distinct_sketch('text')}) AS distinct_estimate",
    )
    return (
        cells(records, *group_cols)
        .filter("kind = 'string'")
        .groupBy(*group_cols, "column_name")
        .agg(*agg_exprs)
    )


def find_name_collisions(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find lowercased column names that multiple field paths map to, and count the affected records."""
    path_counts = (
        records.select(*group_cols, inline(leaf_paths("doc")))
        .groupBy(*group_cols, "folded_name", "name", "path")
        .agg(
            *exprs(
                "count_if(occurrence = 1) AS firsts",
                "count_if(occurrence = 2) AS seconds",
            )
        )
    )
    agg_exprs = exprs(
        "count(*) AS path_count",
        "count(DISTINCT name) AS spelling_count",
        "sum(firsts) AS record_count",
        "sum(seconds) AS colliding_records",
    )
    return (
        path_counts.groupBy(*group_cols, "folded_name")
        .agg(*agg_exprs)
        .filter("path_count > 1")
    )


def detect_schema_drift(
    records: DataFrame, group_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Find columns whose value kinds in a ``period`` differ from those in the group's previous period."""
    # Use an outer explode so that the period of a record without leaves is still included.
    leaves = cells(records, *group_cols, "period", outer=True)
    observed_kinds = scratch.save(
        leaves.select(*group_cols, "period", "column_name", "kind").distinct()
    )
    period_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY period)"
    periods = observed_kinds.select(*group_cols, "period").distinct()
    adjacent_periods = periods.selectExpr(
        "*",
        f"lag(period) {period_window} AS before",
        f"lead(period) {period_window} AS after",
    )
    kinds = (
        observed_kinds.filter("kind != 'null'")
        .groupBy(*group_cols, "period", "column_name")
        .agg(*exprs("array_join(array_sort(collect_list(kind)), ',') AS kinds"))
    )
    # Emit each period's kinds twice: as `new` for its own comparison and as `old` for the next period's.
    stack_expr = "stack(2, IF(before IS NULL, NULL, period), NULL, kinds, after, kinds, NULL) AS (period, old, new)"
    return (
        kinds.join(adjacent_periods, [*group_cols, "period"])
        .selectExpr(*group_cols, "column_name", stack_expr)
        .filter("period IS NOT NULL")
        .groupBy(*group_cols, "period", "column_name")
        .agg(*exprs("max(old) AS old_kinds", "max(new) AS new_kinds"))
        .filter("NOT (old_kinds <=> new_kinds)")
        .selectExpr(
            *group_cols,
            "period",
            "column_name",
            f"{_CHANGE_TYPE} AS change",
            "old_kinds",
            "new_kinds",
        )
    )
