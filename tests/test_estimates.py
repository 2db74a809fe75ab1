"""Test estimates against their error bounds, and predictions against naive baselines on held-out data."""

from datetime import date, timedelta
from statistics import fmean

import pytest

from millpond.operators import learning, sketches
from millpond.plans import documents, documents_sql, estimates, estimates_sql
from tests import made_up
from tests.comparing import run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(table, *key_columns: str) -> dict[tuple, dict]:
    rows = table.to_pylist()
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def is_close(estimate: int, true_count: int) -> bool:
    return abs(estimate - true_count) <= max(0.05 * true_count, 2)


def test_changed_records(spark, data_dir):
    key_columns = ("topic", "tenant", "period")
    approx = index_by_key(
        estimates.changed_records(spark, data_dir).toArrow(), *key_columns
    )
    exact = index_by_key(
        run_sql(estimates_sql.EXACT_CHANGED_RECORDS, data_dir), *key_columns
    )
    assert approx.keys() == exact.keys()
    for group, row in approx.items():
        assert row["row_count"] == exact[group]["row_count"]
        assert is_close(row["record_estimate"], exact[group]["record_count"])


def test_column_cardinality(spark, data_dir):
    key_columns = ("record_type", "column_name")
    approx = index_by_key(
        documents.column_cardinality(spark, data_dir).toArrow(), *key_columns
    )
    exact = index_by_key(
        run_sql(documents_sql.EXACT_COLUMN_CARDINALITY, data_dir), *key_columns
    )
    assert approx.keys() == exact.keys()
    for column, row in approx.items():
        assert (row["value_count"], row["max_length"]) == (
            exact[column]["value_count"],
            exact[column]["max_length"],
        )
        assert is_close(row["distinct_estimate"], exact[column]["distinct_count"])


def test_distinct_estimates_are_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "1 AS topic", "DATE '2024-01-01' + int(id % 2) AS day", "id DIV 3 AS value"
    )
    approx = index_by_key(
        sketches.approx_distinct_by_period(df, ["topic"], "day", "value").toArrow(),
        "period",
    )
    assert len(approx) == 4
    assert all(is_close(row["estimate"], 200_000) for row in approx.values())


def test_feed_lag(spark, data_dir):
    approx = index_by_key(
        estimates.feed_lag(spark, data_dir).toArrow(), "topic", "period"
    )
    exact = index_by_key(run_sql(estimates_sql.FEED_LAGS, data_dir), "topic", "period")
    assert approx.keys() == exact.keys()
    for group, row in approx.items():
        lags = exact[group]["lags"]
        assert (row["message_count"], row["max_lag"]) == (len(lags), max(lags))
        for column, quantile in {
            "p50_lag": 0.5,
            "p95_lag": 0.95,
            "p99_lag": 0.99,
        }.items():
            assert row[column] in lags
            assert sum(lag < row[column] for lag in lags) <= (quantile + 0.005) * len(
                lags
            )
            assert sum(lag <= row[column] for lag in lags) >= (quantile - 0.005) * len(
                lags
            )


def test_hot_records(spark, data_dir):
    approx = index_by_key(
        estimates.hot_records(spark, data_dir).toArrow(), "topic", "msg_key"
    )
    exact = index_by_key(
        run_sql(estimates_sql.KEY_COUNTS, data_dir), "topic", "msg_key"
    )
    assert approx.keys() >= {
        key for key, row in exact.items() if row["key_rows"] >= 0.01 * row["topic_rows"]
    }
    for key, row in approx.items():
        tolerance = 0.005 * row["topic_rows"]
        assert row["topic_rows"] == exact[key]["topic_rows"]
        assert exact[key]["key_rows"] >= tolerance
        assert abs(row["row_estimate"] - exact[key]["key_rows"]) <= tolerance


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END) AS value"
    frequent_df = sketches.find_frequent_values(
        spark.range(300_000).selectExpr("1 AS topic", value_expr),
        ["topic"],
        "value",
        0.01,
    )
    counts = {row.value: row.estimate for row in frequent_df.collect()}
    assert counts == pytest.approx({"-1": 100_000, "-2": 4_000}, abs=0.005 * 300_000)


def test_volume_forecast_against_seasonal_naive_baseline(spark, data_dir):
    key_columns = ("topic", "msg_partition", "feed_day")
    predictions = index_by_key(
        estimates.feed_volume_forecast(spark, data_dir).toArrow(), *key_columns
    )
    daily_volume = index_by_key(
        run_sql(estimates_sql.DAILY_VOLUME, data_dir), *key_columns
    )

    def get_count(topic: str, partition: int, day: date) -> int:
        return daily_volume.get((topic, partition, day), {}).get("message_count", 0)

    holdout_days = [
        max(day for *_, day in daily_volume) - timedelta(days=offset)
        for offset in range(7)
    ]
    assert predictions.keys() == {
        (*series, day) for *series, _ in daily_volume for day in holdout_days
    }
    assert all(
        row["actual_count"] == get_count(*key) and row["predicted_count"] >= 0
        for key, row in predictions.items()
    )
    mae = fmean(
        abs(row["predicted_count"] - row["actual_count"])
        for row in predictions.values()
    )
    baseline_mae = fmean(
        abs(get_count(*series, day - timedelta(weeks=1)) - get_count(*series, day))
        for *series, day in predictions
    )
    assert mae <= 1.5 * baseline_mae + 0.5


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    history_start = date(2024, 1, 1)
    forecast_start = date(2024, 1, 29)
    days = [history_start + timedelta(days=offset) for offset in range(35)]
    history = [
        ("t", 0, day, 9_999 if day >= forecast_start else 10 * (day.weekday() + 1))
        for day in days
    ]
    daily_df = made_up.make_dataframe(
        spark, history, "topic string, part int, feed_day date, count bigint"
    )
    forecast = learning.forecast_week(
        daily_df, "topic", "part", history_start, forecast_start
    ).collect()
    expected = {day: 10 * (day.weekday() + 1) for day in days[-7:]}
    assert {row.feed_day: row.predicted_count for row in forecast} == pytest.approx(
        expected
    )


def test_forecast_uses_earliest_day_of_history(spark):
    history_start = date(2024, 1, 1)
    forecast_start = date(2024, 3, 14)
    constant_rows = [
        ("t", partition, history_start + timedelta(days=offset), 10)
        for offset in range(1, 73)
        for partition in (0, 1)
    ]

    def forecast_weekly_total(first_day_count: int) -> float:
        rows = [("t", 0, history_start, first_day_count), *constant_rows]
        daily_df = made_up.make_dataframe(
            spark, rows, "topic string, part int, feed_day date, count bigint"
        )
        forecast_df = learning.forecast_week(
            daily_df, "topic", "part", history_start, forecast_start
        ).filter("part = 0")
        return sum(row.predicted_count for row in forecast_df.collect())

    assert forecast_weekly_total(10_000) > forecast_weekly_total(10)


def test_insufficient_history_returns_no_forecast(spark, tmp_path):
    feed = [
        made_up.make_message(1, "01-01", "a"),
        made_up.make_message(2, "01-13", "a"),
    ]
    assert estimates.feed_volume_forecast(
        spark, made_up.write_inputs(tmp_path, change_feed=feed)
    ).isEmpty()


def test_late_form_predictions_against_per_network_baseline(spark, data_dir):
    predictions = index_by_key(
        estimates.late_form_predictions(spark, data_dir).toArrow(),
        "form_id",
        "tenant",
        "is_late",
    )
    baseline = index_by_key(
        run_sql(estimates_sql.LATE_SHARE_BY_NETWORK, data_dir),
        "form_id",
        "tenant",
        "is_late",
    )
    assert predictions.keys() == baseline.keys()
    assert all(0 <= row["late_probability"] <= 1 for row in predictions.values())
    brier_score = fmean(
        (row["late_probability"] - row["is_late"]) ** 2 for row in predictions.values()
    )
    baseline_brier_score = fmean(
        (row["late_share"] - row["is_late"]) ** 2 for row in baseline.values()
    )
    assert brier_score <= baseline_brier_score + 0.01 + 1 / len(predictions)


def test_single_month_of_forms_returns_no_predictions(spark, tmp_path):
    input_dir = made_up.write_inputs(tmp_path, form_docs=[made_up.make_form("only")])
    assert estimates.late_form_predictions(spark, input_dir).isEmpty()
