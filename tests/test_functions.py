"""Tests for column helpers: typed JSON extraction, timestamp parsing, table naming and SQL quoting."""

from datetime import datetime

from millpond.functions import naming, times
from millpond.functions.json_fields import (
    Field,
    extract_validated_json_fields,
    extract_json_fields,
)
from millpond.functions.sql import literal, is_in, quote_identifier
from millpond.model import Route
from tests.made_up import make_dataframe, collect_sorted_rows


def test_json_type_mismatch_returns_null(spark):
    expected = {
        '"5"': ("5", None, None, None),
        '"true"': ("true", None, None, None),
        '""': ("", None, None, None),
        '"\\u00e9\\n"': ("é\n", None, None, None),
        "true": (None, True, None, None),
        "5": (None, None, 5, 5.0),
        "5.0": (None, None, None, 5.0),
        "5e0": (None, None, None, 5.0),
        str(2**63): (None, None, None, 2.0**63),
        "null": (None, None, None, None),
        '["5"]': (None, None, None, None),
        '{"b": "5"}': (None, None, None, None),
    }
    docs_df = make_dataframe(
        spark,
        [(value, f'{{"a": {{"b": {value}}}}}') for value in expected],
        "value string, doc string",
    )
    fields = {
        f"as_{data_type}": Field("a.b", data_type)
        for data_type in ("string", "boolean", "bigint", "double")
    }
    for extract in (extract_json_fields, extract_validated_json_fields):
        assert {
            value: tuple(rest)
            for value, *rest in collect_sorted_rows(
                extract(docs_df, "doc", fields), "value", *fields
            )
        } == expected


def test_json_keys_are_case_sensitive_and_fields_are_parsed_independently(spark):
    docs_df = make_dataframe(
        spark, [('{"a": "flat", "ID": "upper", "id": "lower"}',)], "doc string"
    )
    for extract in (extract_json_fields, extract_validated_json_fields):
        result_df = extract(docs_df, "doc", {"inner": Field("a.b"), "id": Field("id")})
        assert collect_sorted_rows(result_df, "inner", "id") == [(None, "lower")]


def test_is_object_requires_single_well_formed_json_object(spark):
    # Only the first two inputs are valid JSON objects; the rest are intentionally invalid.
    texts = [
        '{"a": "x"}',
        ' \n{"a": "x"} ',
        '{"a": "x"} 1',
        '{"a": "x"},2',
        '{"a": "x"}]',
        '{"a": "x"',
        "{'a': 'x'}",
    ]
    texts += ['[{"a": "x"}]', '"{}"', "", None]
    result_df = extract_validated_json_fields(
        make_dataframe(spark, [(text,) for text in texts], "text string"),
        "text",
        {"a": Field("a")},
    )
    assert {
        row.text: row.a for row in result_df.filter("is_object").collect()
    } == dict.fromkeys(texts[:2], "x")
    assert (
        result_df.filter("is_object IS NOT TRUE AND a IS NULL").count()
        == len(texts) - 2
    )


def test_parses_valid_timestamps_and_derives_partition_month(spark):
    valid = {
        "2021-03-05T01:02:03.1Z": (datetime(2021, 3, 5, 1, 2, 3, 100_000), "2021-03-1"),
        "2024-02-29T23:59:59.999999Z": (
            datetime(2024, 2, 29, 23, 59, 59, 999_999),
            "2024-02-1",
        ),
    }
    invalid = [
        "2021-03-05T01:02:03Z",
        "2021-03-05T01:02:03.1+05:30",
        "2021-03-05T01:02:03.1234567Z",
        "2021-03-05T01:02:03.1Z\n",
        "2021-03-05T24:00:00.0Z",
        "2023-02-29T00:00:00.0Z",
        "",
    ]
    input_df = make_dataframe(
        spark, [(text,) for text in (*valid, *invalid)], "text string"
    )
    timestamp = times.try_parse_timestamp("text")
    actual = {
        text: tuple(rest)
        for text, *rest in collect_sorted_rows(
            input_df, "text", timestamp, times.partition_month(timestamp)
        )
    }
    assert actual == valid | dict.fromkeys(invalid, (None, None))


def test_table_name_and_path_expressions_match_route_properties(spark):
    routes = [
        Route("North-Side", "case-sql", "Baby-Check"),
        Route("ÉTÉ", "form-sql", "a/b c"),
        Route("", "x", ""),
    ]
    routes_df = make_dataframe(
        spark,
        [route.parts for route in routes],
        "tenant string, topic string, record_type string",
    )
    expected = {(route.table_name, route.table_path) for route in routes}
    assert (
        set(collect_sorted_rows(routes_df, naming.TABLE_NAME, naming.TABLE_PATH))
        == expected
    )
    assert routes[0].table_name == "north_side_case_sql_baby_check"


def test_quoting_prevents_sql_injection(spark):
    texts = [
        "o'hara",
        "') OR true --",
        "back\\slash\\",
        "${spark.master}",
        "line\nbreak",
        "😀",
        "",
    ]
    assert collect_sorted_rows(spark.range(1), *map(literal, texts)) == [tuple(texts)]
    assert collect_sorted_rows(
        spark.range(1), is_in("'other'", texts), is_in("''", texts), is_in("''", [])
    ) == [(False, True, False)]
    assert spark.range(1).selectExpr(
        f"id AS {quote_identifier('a.b `c`')}"
    ).columns == ["a.b `c`"]
