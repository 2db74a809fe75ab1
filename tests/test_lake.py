"""Tests for multi-table writes: batch routing, table naming and catalog publishing."""

import json
from pathlib import Path

import pytest

from millpond.lake import writer
from millpond.lake.catalog import Lake
from millpond.lake.publishing import TableNameClash
from millpond.lake.writer import delete_batch, write_batch
from millpond.model import Route
from millpond.operators import flatten
from tests.made_up import make_dataframe, collect_sorted_rows


@pytest.fixture
def database(tmp_path) -> str:
    return tmp_path.name


@pytest.fixture
def lake(spark, tmp_path, database) -> Lake:
    return Lake(spark, f"{tmp_path}/lake", database)


def records(spark, *rows: tuple[str, str, str]):
    df = make_dataframe(
        spark, list(rows), "record_type string, _id string, owner string"
    )
    return df.selectExpr("*", "'north' AS tenant", "'case-sql' AS topic")


def contents(lake: Lake) -> list[tuple]:
    return collect_sorted_rows(
        lake.read_fields({"owner": "string"}), "record_type", "_id", "owner"
    )


def test_write_batch_routes_rows_and_applies_deletes_after_upserts(
    spark, lake, database
):
    write_batch(
        lake,
        records(spark, ("home", "a", "red"), ("well", "a", "red")),
        partition_by=["owner"],
    )
    upserts_df = records(
        spark, ("home", "a", "blue"), ("home", "b", "blue"), ("barn", "c", "red")
    )
    deletes_df = records(
        spark, ("home", "b", None), ("well", "a", None), ("barn", "c", None)
    )
    results = write_batch(
        Lake(spark, lake.base, database), upserts_df, deletes_df, partition_by=["owner"]
    )
    assert [
        (result.route.record_type, result.version.operation, result.matched)
        for result in results
    ] == [
        ("barn", "create", 0),
        ("home", "merge", 1),
        ("well", "merge", 0),
    ]
    assert contents(lake) == [("home", "a", "blue")]
    reader_session = spark.newSession()
    published_rows = [
        collect_sorted_rows(
            reader_session.table(f"{database}.north_case_sql_{record_type}")
        )
        for record_type in ("barn", "home", "well")
    ]
    assert published_rows == [[], [("a", "blue")], []]


def test_lookup_is_repeated_after_concurrent_table_change(spark, lake, monkeypatch):
    (result,) = write_batch(
        lake, records(spark, ("home", "a", "red"), ("home", "b", "red"))
    )
    original_with_effects = writer.with_effects

    def look_up_with_concurrent_delete(*args):
        lake.table(result.route).delete(make_dataframe(spark, [("a",)], "_id string"))
        return original_with_effects(*args)

    monkeypatch.setattr(writer, "with_effects", look_up_with_concurrent_delete)
    write_batch(lake, records(spark, ("home", "a", "red"), ("home", "b", "blue")))
    assert contents(lake) == [("home", "a", "red"), ("home", "b", "blue")]


def test_columns_differing_only_by_case_stay_distinct(spark, lake):
    write_batch(lake, records(spark, ("home", "a", "red")))
    write_batch(
        lake, records(spark, ("home", "b", "blue")).withColumnRenamed("owner", "Owner")
    )
    assert contents(lake) == [("home", "a", "red"), ("home", "b", None)]
    assert collect_sorted_rows(
        lake.read_fields({"Owner": "string"}), "_id", "Owner"
    ) == [("a", None), ("b", "blue")]


def test_deletes_for_missing_table_are_logged_without_creating_it(spark, lake, caplog):
    (result,) = delete_batch(
        lake, records(spark, ("home", "a", None), ("home", "a", None))
    )
    assert (result.deletes, result.version, lake.tables()) == (1, None, {})
    assert "north/case-sql/home" in caplog.text


def test_table_name_collision_raises_only_when_publishing(spark, lake):
    colliding_df = records(spark, ("a-b", "1", "red"), ("A_b", "2", "red"))
    with pytest.raises(TableNameClash, match="north_case_sql_a_b"):
        write_batch(lake, colliding_df)
    assert lake.tables() == {}

    unpublished_lake = Lake(spark, lake.base, database=None)
    write_batch(unpublished_lake, colliding_df)
    assert contents(unpublished_lake) == [("A_b", "2", "red"), ("a-b", "1", "red")]


def test_record_type_cannot_cause_path_traversal(spark, lake, tmp_path):
    record_types = ["../../../out", "..", "_hidden", "http://x/y", ""]
    write_batch(
        lake,
        records(spark, *((record_type, "a", "red") for record_type in record_types)),
    )
    assert list(Lake(spark, lake.base).tables()) == sorted(
        Route("north", "case-sql", record_type) for record_type in record_types
    )
    assert {file.parents[4] for file in tmp_path.rglob("*.parquet")} == {
        Path(lake.base, "north", "case-sql")
    }


def test_published_table_reflects_merges_deletes_and_new_columns_without_copying(
    spark, lake, database
):
    filler_rows = [("shown", f"x{i:02}", "grey") for i in range(20)]
    initial_df = records(
        spark, ("shown", "a", "007"), ("shown", "b", None), *filler_rows
    )
    (result,) = write_batch(lake, initial_df, partition_by=["owner"])
    reader_session = spark.newSession()
    query = f"SELECT * FROM {database}.north_case_sql_shown WHERE _id < 'x'"
    assert collect_sorted_rows(reader_session.sql(query)) == [("a", "007"), ("b", None)]

    evolved_df = records(spark, ("shown", "a", "red")).selectExpr(
        "*", "array(struct(1 AS `a b`)) AS `odd. name`"
    )
    write_batch(lake, evolved_df, records(spark, ("shown", "b", None)))
    assert (
        collect_sorted_rows(reader_session.sql(query))
        == collect_sorted_rows(spark.newSession().sql(query))
        == [("a", "red", [(1,)])]
    )
    assert sorted(reader_session.sql(query).inputFiles()) == sorted(
        lake.table(result.route).read().inputFiles()
    )


def test_publishing_does_not_overwrite_unrelated_tables(spark, tmp_path):
    spark.sql("CREATE TABLE default.north_case_sql_taken (id int) USING parquet")
    write_batch(
        Lake(spark, f"{tmp_path}/first"), records(spark, ("shared", "a", "red"))
    )
    second_lake = Lake(spark, f"{tmp_path}/second")
    for record_type in ("taken", "shared"):
        with pytest.raises(TableNameClash, match="does not stand for"):
            write_batch(second_lake, records(spark, (record_type, "a", "red")))
    assert second_lake.tables() == {}


def test_dynamic_json_keys_are_preserved_without_blocking_other_tables(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(flatten, "MAX_COLUMNS", 8)
    docs = {str(i): {"name": "wide", f"key{i}": [i]} for i in range(40)}
    for batch_ids in (list(docs)[:20], list(docs)[20:]):
        rows = [
            *(("wide", doc_id, json.dumps(docs[doc_id])) for doc_id in batch_ids),
            ("plain", "a", '{"name": "plain"}'),
        ]
        write_batch(
            lake,
            records(spark, *rows).withColumnRenamed("owner", "doc"),
            documents=["doc"],
        )
    plain_df, wide_df = (table.read() for table in lake.tables().values())
    assert (
        plain_df.columns,
        collect_sorted_rows(wide_df.select("name").distinct()),
    ) == (["_id", "name"], [("wide",)])
    assert len(wide_df.columns) <= 10
    assert {
        doc_id: json.loads(fields)
        for doc_id, fields in collect_sorted_rows(wide_df, "_id", "_all_fields")
    } == docs
