"""Test that flattening is lossless: every leaf value of a document can be read back from its table."""

import json
import random
from collections import Counter
from decimal import Decimal

from millpond.lake.catalog import Lake
from millpond.lake.writer import write_batch
from millpond.operators import flatten
from millpond.operators.evolution import ORIGINAL_KINDS, find_column_for_field
from millpond.plans import documents
from tests import made_up
from tests.made_up import make_dataframe, collect_sorted_rows

_KEYS = [
    "a",
    "A",
    "b",
    "a__b",
    "c.d",
    "e f",
    "@g",
    "`",
    "i",
    "İ",
    "_file",
    "_corrupt_record",
]
_VALUES = [None, True, False, 0, -7, 2**63, 1.5, "", "7", "x: []\n😀", ["x", "y"], {}]


def make_random_document(rng: random.Random, depth: int = 2) -> dict:
    return {
        key: (
            make_random_document(rng, depth - 1)
            if depth and rng.random() < 0.2
            else rng.choice(_VALUES)
        )
        for key in rng.sample(_KEYS, rng.randint(0, 4))
    }


def get_leaf_values(document: dict) -> dict:
    leaves = {}
    stack = [([key], value) for key, value in document.items()]
    while stack:
        path, value = stack.pop(0)
        if isinstance(value, dict):
            stack[:0] = [([*path, key], child) for key, child in value.items()]
        else:
            leaves["__".join(path)] = value
    return leaves


def store(lake: Lake, docs: dict[str, dict]):
    rows = [
        ("north", "case-sql", "home", record_id, json.dumps(doc))
        for record_id, doc in docs.items()
    ]
    records_df = make_dataframe(
        lake.spark,
        rows,
        "tenant string, topic string, record_type string, _id string, doc string",
    )
    (write_result,) = write_batch(lake, records_df, documents=["doc"])
    return lake.table(write_result.route).read()


def test_cells_match_document_leaf_values(spark):
    rng = random.Random(1)
    docs = [make_random_document(rng) for _ in range(300)]
    records_df = make_dataframe(
        spark, list(enumerate(map(json.dumps, docs))), "number int, doc string"
    )
    actual = {
        (doc_index, name): (
            text
            if value_type == "string"
            else length if value_type == "list" else json.loads(text or "null")
        )
        for doc_index, name, value_type, text, length in flatten.cells(
            records_df, "number"
        ).collect()
    }
    assert actual == {
        (doc_index, name): len(value) if isinstance(value, list) else value
        for doc_index, doc in enumerate(docs)
        for name, value in get_leaf_values(doc).items()
    }


def test_documents_round_trip_with_schema_evolution(spark, tmp_path):
    rng = random.Random(2)
    lake = Lake(spark, str(tmp_path), database=None)
    batches = [
        {f"{batch_id}-{i}": make_random_document(rng) for i in range(12)}
        for batch_id in range(2)
    ]
    store(lake, batches[0])
    table_df = store(lake, batches[1])
    docs = batches[0] | batches[1]
    column_by_field = {
        name: find_column_for_field(name, table_df.schema)
        for doc in docs.values()
        for name in get_leaf_values(doc)
    }

    def restore_source_value(row: dict, column: str):
        value = row[column]
        if column in dict(row[ORIGINAL_KINDS] or ()):
            return json.loads(value)
        return int(value) if isinstance(value, Decimal) else value

    rows = table_df.toArrow().to_pylist()
    assert len(rows) == len(docs)
    for row in rows:
        expected = dict.fromkeys(column_by_field) | get_leaf_values(docs[row["_id"]])
        assert {
            name: restore_source_value(row, column)
            for name, column in column_by_field.items()
        } == expected


def test_type_inference_is_deferred_for_empty_arrays(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), database=None)
    assert "items" not in store(lake, {"a": {"items": [], "unset": None}}).columns
    table_df = store(
        lake, {"b": {"items": [{"count": 1}], "unset": 4}, "c": {"items": []}}
    )
    assert dict(table_df.dtypes) == {
        "_id": "string",
        "unset": "bigint",
        "items": "array<struct<count:bigint>>",
    }
    assert collect_sorted_rows(table_df, "_id", "items.count") == [
        ("a", None),
        ("b", [1]),
        ("c", []),
    ]


def test_wide_table_non_null_counts_match_source_documents(spark, awkward_dir):
    tables = made_up.make_edge_case_tables()
    expected = Counter()
    for topic, table_name, type_field in (
        ("case-sql", "case_docs", "type"),
        ("form-sql", "form_docs", "xmlns"),
    ):
        for row in tables[table_name]:
            values = get_leaf_values(json.loads(row["doc"]))
            if (raw_type := values[type_field]) is not None:
                table_key = topic, row["tenant"], raw_type.rpartition("/")[2]
                expected.update(
                    (*table_key, field)
                    for field, value in values.items()
                    if value is not None
                )
    del expected["case-sql", made_up.TENANT, "home", "tags"]

    report_df = documents.wide_tables(spark, awkward_dir).filter(
        f"filled_rows > 0 AND column_name != '{ORIGINAL_KINDS}'"
    )
    field_expr = "regexp_replace(column_name, '_[0-9a-f]{8}$', '')"
    non_null_counts = collect_sorted_rows(
        report_df, "topic", "tenant", "record_type", field_expr, "filled_rows"
    )
    assert {
        tuple(column_key): count for *column_key, count in non_null_counts
    } == expected
