"""Order-dependent operators that scale to large or skewed groups.

A window over a whole topic or a hot key would run in a single task. These operators split each group into
bounded slices, process the slices independently, and combine the results using one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millpond.functions.sql import exprs
from millpond.scratch import Scratch

_SLICE_BITS = 20


def with_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_expr: str,
    scratch: Scratch,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight_expr`` within each group, and ``group_total``."""
    group_sql = ", ".join(group_cols)
    # Range boundaries are sampled, so materialize the slices to ensure both uses below see the same partitioning.
    sliced = scratch.save(
        rows.repartitionByRange(*group_cols, *order_cols).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    slice_key = f"struct({group_sql}, _slice) AS _slice_key"
    offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*exprs(f"sum({weight_expr}) AS _weight"))
        .selectExpr(
            slice_key,
            f"sum(_weight) OVER (PARTITION BY {group_sql} ORDER BY _slice) - _weight AS _before",
            f"sum(_weight) OVER (PARTITION BY {group_sql}) AS group_total",
        )
    )
    slice_window = f"PARTITION BY {group_sql}, _slice ORDER BY {', '.join(order_cols)} ROWS UNBOUNDED PRECEDING"
    return (
        sliced.selectExpr(
            "*", slice_key, f"sum({weight_expr}) OVER ({slice_window}) AS _within"
        )
        .join(offsets, "_slice_key")
        .selectExpr(*rows.columns, "_before + _within AS running_total", "group_total")
    )


def exact_median(
    rows: DataFrame, group_cols: Sequence[str], value_expr: str, scratch: Scratch
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, averaging the middle two for an even count."""
    values = rows.selectExpr(
        *group_cols, f"CAST({value_expr} AS double) AS value"
    ).filter("value IS NOT NULL")
    ranked = with_running_total(
        values.groupBy(*group_cols, "value").count(),
        group_cols,
        ["value"],
        "count",
        scratch,
    )
    middle = ranked.filter(
        "2 * (running_total - count) <= group_total AND group_total <= 2 * running_total"
    )
    return middle.groupBy(*group_cols).agg(*exprs("avg(value) AS median"))


def summarize_sequence_gaps(
    rows: DataFrame, group_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Summarize the range and gaps of each group's integer sequence.

    Returns ``row_count``, ``distinct_count``, ``lowest`` and ``highest``, plus ``gap_count`` and ``longest_gap`` for
    the runs of missing numbers in that range.
    """
    spans = (
        rows.groupBy(*group_cols, sequence_col)
        .count()
        .selectExpr(
            *group_cols,
            f"shiftright({sequence_col}, {_SLICE_BITS}) AS _slice",
            "count AS row_count",
            "1L AS distinct_count",
            f"{sequence_col} AS lowest",
            f"{sequence_col} AS highest",
            "0L AS gap_count",
            "0L AS longest_gap",
        )
    )
    return _merge_spans(_merge_spans(spans, [*group_cols, "_slice"]), group_cols)


def _merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    previous_highest = (
        f"lag(highest) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY lowest)"
    )
    return (
        spans.selectExpr(
            "*", f"coalesce(lowest - {previous_highest} - 1, 0) AS gap_before"
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                "sum(distinct_count) AS distinct_count",
                "min(lowest) AS lowest",
                "max(highest) AS highest",
                "sum(gap_count) + count_if(gap_before > 0) AS gap_count",
                "max(greatest(longest_gap, gap_before)) AS longest_gap",
            )
        )
    )


def find_earliest_in_range(
    probes: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    position_col: str,
    reach: int,
) -> DataFrame:
    """For each distinct probe key and position, find that key's ``earliest`` event within ``reach`` on either side.

    Unmatched probes are dropped. A range join would pair every probe of a hot key with all its nearby events.
    Instead, both inputs are sorted together in slices as wide as a probe's range, which overlaps at most two slices.
    """
    width = 2 * reach + 1
    key_sql = ", ".join(key_cols)

    def build_slice_expr(position: str) -> str:
        return f"({position}) - pmod({position}, {width}L)"

    range_starts = probes.selectExpr(
        *key_cols,
        f"explode(array({build_slice_expr(f'{position_col} - {reach}L')}, {build_slice_expr(f'{position_col} + {reach}L')})) AS _slice",
        f"{position_col} - {reach}L AS position",
        "false AS is_event",
    )
    event_rows = events.selectExpr(
        *key_cols,
        f"{build_slice_expr(position_col)} AS _slice",
        f"{position_col} AS position",
        "true AS is_event",
    )
    lookahead_window = f"PARTITION BY {key_sql}, _slice ORDER BY position DESC, is_event DESC ROWS UNBOUNDED PRECEDING"
    return (
        range_starts.union(event_rows)
        .distinct()
        .selectExpr(
            "*",
            f"min(IF(is_event, position, NULL)) OVER ({lookahead_window}) AS next_event",
        )
        .filter(f"NOT is_event AND next_event < position + {width}L")
        .selectExpr(*key_cols, f"position + {reach}L AS {position_col}", "next_event")
        .groupBy(*key_cols, position_col)
        .agg(*exprs("min(next_event) AS earliest"))
    )


def get_latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_expr: str
) -> DataFrame:
    """Return the row with the greatest ``order_expr`` per key. Partial aggregation reduces hot keys before the shuffle."""
    return (
        rows.groupBy(*key_cols)
        .agg(*exprs(f"max_by(struct(*), {order_expr}) AS latest"))
        .selectExpr("latest.*")
    )
