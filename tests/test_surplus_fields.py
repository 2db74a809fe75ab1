"""Tests that overflow fields beyond a table's column limit behave like fields with their own column."""

import json

import pytest

from millpond.lake.catalog import Lake
from millpond.lake.writer import write_batch
from millpond.operators import flatten
from millpond.plans import documents, evolving, evolving_sql
from tests.comparing import assert_same_table, run_sql
from tests.made_up import make_case, make_dataframe, collect_sorted_rows, write_inputs


@pytest.fixture(autouse=True)
def narrow_tables(monkeypatch):
    monkeypatch.setattr(flatten, "MAX_COLUMNS", 6)


@pytest.fixture
def crowded_dir(spark, tmp_path) -> str:
    old_properties = {
        "a": {"all": "1", "gone": "x", "note": "old", "size": 1, "tags": []},
        "b": {"all": "2", "flag": True},
    }
    new_properties = {
        "a": {"size": 2.0, "void": None},
        "c": {"all": "3", "note": "new", "flag": "yes", "tags": "none"},
    }
    dump_lines = [
        dict(
            line_no=line_no,
            line_text=make_case(case_id, properties=old_properties[case_id])["doc"],
        )
        for line_no, case_id in enumerate(old_properties)
    ]
    return write_inputs(
        tmp_path,
        case_dump=dump_lines,
        case_docs=[
            make_case(case_id, properties=new_properties[case_id])
            for case_id in new_properties
        ],
    )


@pytest.mark.parametrize(
    "job", ["merge_keeping_old_columns", "merge_replacing_rows", "merge_widening_types"]
)
def test_merge_results_include_overflow_fields(spark, crowded_dir, job):
    expected = run_sql(getattr(evolving_sql, job.upper()), crowded_dir)
    assert_same_table(getattr(evolving, job)(spark, crowded_dir).toArrow(), expected)


def test_wide_tables_report_includes_overflow_fields(spark, crowded_dir):
    columns_df = documents.wide_tables(spark, crowded_dir).filter(
        "startswith(column_name, 'properties__')"
    )
    assert collect_sorted_rows(
        columns_df, "substr(column_name, 13)", "data_type", "row_count", "filled_rows"
    ) == [
        ("all", "string", 2, 1),
        ("flag", "string", 2, 1),
        ("note", "string", 2, 1),
        ("size", "double", 2, 1),
        ("tags", "string", 2, 1),
        ("void", "string", 2, 0),
    ]


def test_sparse_fields_are_readable_with_or_without_dedicated_column(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake", None)
    common_fields = {f"key{i}": i for i in range(9)}
    for docs in (
        {"a": {"rare": "old", "Rare": "old"}},
        {"a": {"rare": "x", "Rare": "y", **common_fields}, "b": common_fields},
    ):
        docs_df = make_dataframe(
            spark,
            [(doc_id, json.dumps(doc)) for doc_id, doc in docs.items()],
            "_id string, doc string",
        )
        routed_df = docs_df.selectExpr(
            "*", "'north' AS tenant", "'case-sql' AS topic", "'home' AS record_type"
        )
        write_batch(lake, routed_df, documents=["doc"])
    fields = {"rare": "string", "key8": "bigint", "key7": "string"}
    assert collect_sorted_rows(lake.read_fields(fields), "_id", *fields) == [
        ("a", "x", 8, None),
        ("b", None, 8, None),
    ]
    assert collect_sorted_rows(lake.read_fields({"Rare": "string"}), "_id", "Rare") == [
        ("a", "y"),
        ("b", None),
    ]
