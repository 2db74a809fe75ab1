"""Approximate aggregations using mergeable sketches. They shuffle only a few KB per group and task at any row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millpond.functions.sql import exprs
from millpond.functions.times import day_label

# 2^15 registers give a standard error of 0.6%.
_HLL_BITS = 15
# Tracking this many items limits the error of each count to 0.04% of the rows.
_TRACKED_ITEMS = 10_000


def distinct_sketch(value_expr: str) -> str:
    """Return a SQL aggregate that builds a HyperLogLog sketch. Values are hashed because it skips empty strings."""
    return f"hll_sketch_agg(xxhash64({value_expr}), {_HLL_BITS})"


def approx_distinct_by_period(
    df: DataFrame, group_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the exact ``row_count`` and a distinct count ``estimate`` per ``period``: each day, each month and 'all'.

    Sketches are built once per day, then merged for the longer periods.
    """
    daily_df = df.groupBy(*exprs(*group_cols, f"{day_label(time_col)} AS day")).agg(
        *exprs("count(*) AS row_count", f"{distinct_sketch(value_col)} AS sketch")
    )
    return (
        daily_df.selectExpr("*", "explode(array(day, left(day, 7), 'all')) AS period")
        .groupBy(*group_cols, "period")
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS estimate",
            )
        )
    )


def find_frequent_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, min_share: float
) -> DataFrame:
    """Return values that make up at least ``min_share`` of their group, with a count ``estimate`` and ``group_rows``.

    To allow for sketch error, values down to 75% of ``min_share`` may also be returned.
    """
    threshold = 0.75 * min_share
    top_k_expr = (
        f"approx_top_k({value_col}, {int(1 / threshold) + 1}, {_TRACKED_ITEMS}) AS top"
    )
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols)
        .agg(*exprs("count(*) AS group_rows", top_k_expr))
        .selectExpr(
            *group_cols, f"inline(top) AS ({value_col}, estimate)", "group_rows"
        )
        .filter(f"estimate >= {threshold}D * group_rows")
    )
