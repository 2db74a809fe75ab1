"""Two simple models fitted using only aggregations, so training takes one or two passes at any data volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from millpond.functions.sql import exprs
from millpond.operators.frames import null_safe_join


def forecast_week(
    daily_counts: DataFrame,
    group_col: str,
    series_col: str,
    first_day: date,
    start: date,
) -> DataFrame:
    """Forecast each series' ``count`` for the seven ``feed_day``s from ``start``, using all earlier days.

    ``series_col`` identifies a series within ``group_col``, such as a partition of a topic. ``daily_counts`` begins at
    ``first_day`` and omits zero-count days. The forecast is the group's level in the last week, times a day-of-week
    seasonal ratio, times the series' share of the group. Level and ratios are medians, so they are robust to spikes.
    """
    max_age = (start - first_day).days - 1
    age_expr = f"datediff(DATE '{start}', feed_day) - 1"
    history = daily_counts.selectExpr(
        group_col, series_col, f"{age_expr} AS age", "count"
    ).filter(f"age BETWEEN 0 AND {max_age}")
    zero_counts = (
        history.select(group_col)
        .distinct()
        .selectExpr(group_col, f"explode(sequence(0, {max_age})) AS age", "0L")
    )
    group_counts = (
        history.drop(series_col)
        .union(zero_counts)
        .groupBy(group_col, "age")
        .agg(*exprs("sum(count) AS count"))
    )

    # Days in a partial week are merged into the oldest full week.
    week_mean = f"avg(count) OVER (PARTITION BY {group_col}, least(age DIV 7, {(max_age + 1) // 7 - 1}))"
    weekday_stats = (
        group_counts.selectExpr("*", f"try_divide(count, {week_mean}) AS ratio")
        .groupBy(
            *exprs(group_col, f"date_add(DATE '{start}', 6 - age % 7) AS feed_day")
        )
        .agg(*exprs("median(ratio) AS ratio", "min_by(count, age) AS last_count"))
    )
    level_expr = f"percentile(try_divide(last_count, ratio), 0.5) OVER (PARTITION BY {group_col})"
    forecast = weekday_stats.selectExpr(
        group_col, "feed_day", f"coalesce({level_expr} * ratio, last_count) AS expected"
    )
    shares = (
        history.groupBy(group_col, series_col)
        .agg(*exprs("sum(count * pow(0.5, age DIV 7)) AS weight"))
        .selectExpr(
            group_col,
            series_col,
            f"weight / sum(weight) OVER (PARTITION BY {group_col}) AS share",
        )
    )
    return shares.join(forecast, group_col).selectExpr(
        group_col, series_col, "feed_day", "expected * share AS predicted_count"
    )


def predict_rates(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label: str,
    features: Sequence[str],
    prior_weight: float = 50,
) -> DataFrame:
    """Add to ``scoring_df`` the ``probability`` that the boolean ``label`` is true, or null if there is no training data.

    The estimate starts at the overall rate, then uses the rate among rows that share the first feature. Each further
    feature narrows the group, whose rate is smoothed towards the previous estimate with a pseudocount of ``prior_weight``.
    """
    counts = training_df.groupBy(*features).agg(
        *exprs("count(*) AS seen", f"count_if({label}) AS hits")
    )
    result = scoring_df.withColumn(
        "probability", counts.selectExpr("sum(hits) / sum(seen)").scalar()
    )
    for depth in range(1, len(features) + 1):
        weight = prior_weight if depth > 1 else 0
        rates = counts.groupBy(*features[:depth]).agg(
            *exprs("sum(seen) AS seen", "sum(hits) AS hits")
        )
        smoothed_rate = f"coalesce((hits + {weight}D * probability) / (seen + {weight}D), probability) AS probability"
        result = null_safe_join(result, rates, features[:depth], "left").selectExpr(
            *scoring_df.columns, smoothed_rate
        )
    return result
