"""Estimates and forecasts for capacity planning: change volume, arrival lag and weekly message volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.json_fields import Field
from millpond.functions.sql import exprs, literal
from millpond.functions.times import micros_between, month_label
from millpond.model import FORM_TOPIC
from millpond.operators import learning, notices, records, sketches
from millpond.operators.frames import create_small_df
from millpond.plans.workspace import Workspace

_HOT_KEY_THRESHOLD = 0.01
_FORECAST_COLUMNS = {
    "topic": "string",
    "msg_partition": "int",
    "feed_day": "date",
    "actual_count": "bigint",
    "predicted_count": "double",
}


def changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records changed per day, per month and overall, to size batches and merges."""
    changes_df = notices.parse_valid_notices(
        Workspace(spark, data_dir).inputs.messages()
    )
    estimates_df = sketches.approx_distinct_by_period(
        changes_df, ["topic", "tenant"], "msg_time", "_id"
    )
    return estimates_df.withColumnRenamed("estimate", "record_estimate")


def feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail latency, in microseconds, from a change's publication to its arrival in the feed."""
    published_df = notices.parse_valid_notices(
        Workspace(spark, data_dir).inputs.messages()
    ).filter("published_at IS NOT NULL")
    lag_expr = micros_between("published_at", "msg_time")
    return (
        notices.deduplicate_messages(
            published_df, f"{month_label('msg_time')} AS period", f"{lag_expr} AS lag"
        )
        .groupBy("topic", "period")
        .agg(
            *exprs(
                "count(*) AS n",
                "percentile_approx(lag, array(0.5, 0.95, 0.99)) AS lags",
                "max(lag) AS max_lag",
            )
        )
        .selectExpr(
            "topic",
            "period",
            "n AS message_count",
            "lags[0] AS p50_lag",
            "lags[1] AS p95_lag",
            "lags[2] AS p99_lag",
            "max_lag",
        )
    )


def hot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: records that account for at least 1% of their topic's messages."""
    messages_df = Workspace(spark, data_dir).inputs.table("change_feed")
    hot_keys_df = sketches.find_frequent_values(
        messages_df, ["topic"], "msg_key", _HOT_KEY_THRESHOLD
    )
    return hot_keys_df.toDF("topic", "msg_key", "row_estimate", "topic_rows")


def feed_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's daily message counts per broker partition from earlier days, alongside the actuals.

    At least one week of training data is required, so a feed spanning fewer than 14 days returns no rows.
    """
    workspace = Workspace(spark, data_dir)
    series_key = ["topic", "msg_partition"]
    messages_df = notices.deduplicate_messages(
        workspace.inputs.table("change_feed"), "date(msg_time) AS feed_day"
    )
    daily_df = workspace.scratch.save(
        messages_df.groupBy(*series_key, "feed_day").count()
    )
    first_day, last_day = daily_df.selectExpr("min(feed_day)", "max(feed_day)").first()
    if first_day is None or (last_day - first_day).days < 13:
        return create_small_df(spark, [], _FORECAST_COLUMNS)
    week_start = last_day - timedelta(days=6)
    days_expr = f"explode(transform(sequence(0, 6), ahead -> date_add(DATE '{week_start}', ahead))) AS feed_day"
    return (
        daily_df.select(*series_key)
        .distinct()
        .selectExpr("*", days_expr)
        .join(
            daily_df.withColumnRenamed("count", "actual_count"),
            [*series_key, "feed_day"],
            "left",
        )
        .join(
            learning.forecast_week(daily_df, *series_key, first_day, week_start),
            [*series_key, "feed_day"],
            "left",
        )
        .fillna(0)
    )


def late_form_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each latest-month form's probability of reaching the server over a day late. Trains on earlier months."""
    workspace = Workspace(spark, data_dir)
    fields = {
        "network": Field("form.meta.network"),
        "device": Field("form.meta.deviceID"),
    }
    complete_df = records.parse_headers(
        workspace.inputs.records(FORM_TOPIC), fields
    ).filter(records.IS_COMPLETE)
    label_exprs = (
        f"{records.IS_LATE} AS is_late",
        f"{month_label('saved_at')} AS period",
    )
    forms_df = workspace.scratch.save(
        complete_df.selectExpr("_id", "tenant", *fields, *label_exprs)
    )
    latest_period = literal(forms_df.selectExpr("max(period)").first()[0] or "")
    train_df = forms_df.filter(f"period < {latest_period}")
    holdout_df = forms_df.filter(f"period = {latest_period}")
    predictions_df = learning.predict_rates(
        train_df, holdout_df, "is_late", ["network", "tenant", "device"]
    )
    return predictions_df.filter("probability IS NOT NULL").selectExpr(
        "_id AS form_id", "tenant", "is_late", "probability AS late_probability"
    )
