"""Tests for the command-line entry point."""

import json

import pytest
from millpond.__main__ import main
from millpond.lake.catalog import Lake
from tests import made_up
from tests.made_up import make_case, make_message, collect_sorted_rows, make_user


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, f"{tmp_path}/lake", database=None)


def read_non_null_cells(lake: Lake) -> dict:
    rows = (
        (route, row)
        for route, table in lake.tables().items()
        for row in table.read().toJSON().collect()
    )
    return {(route, json.loads(row)["_id"]): json.loads(row) for route, row in rows}


def test_cli_runs_lake_operations_end_to_end(spark, lake, tmp_path, capsys):
    def run_cli(*args: str, **tables: list[dict]) -> list[tuple]:
        input_dir = made_up.write_inputs(tmp_path / "inputs", **tables)
        main(
            [
                *args,
                f"--inputs={input_dir}",
                f"--lake={tmp_path}/lake",
                f"--checkpoints={tmp_path}/checkpoints",
            ]
        )
        return collect_sorted_rows(
            lake.read_fields({"supervisor_id": "string"}), "_id", "supervisor_id"
        )

    messages = [make_message(1, "01-01", "a")]
    assert run_cli("ingestion", "case-sql", change_feed=messages) == []
    assert (
        run_cli(
            "ingestion", "case-sql", change_feed=messages, case_docs=[make_case("a")]
        )
        == []
    )
    run_cli("reset", "case-sql")
    assert run_cli(
        "ingestion", "case-sql", change_feed=messages, case_docs=[make_case("a")]
    ) == [("a", "east")]
    assert run_cli("backfill", "case-sql", case_docs=[make_case("b")]) == [
        ("a", "east"),
        ("b", "east"),
    ]
    assert run_cli(
        "resync", "case-sql", case_docs=[make_case("a", deleted=True), make_case("b")]
    ) == [("b", "east")]
    assert run_cli("relocation", field_users=[make_user("ana", "ford")]) == [
        ("b", "west")
    ]
    assert run_cli("maintenance") == [("b", "west")]
    assert [len(table.version_numbers()) for table in lake.tables().values()] == [1]

    run_cli("publication")
    assert "`default`.`north_side_case_sql_home`" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.table("default.north_side_case_sql_home"), "_id"
    ) == [("b",)]


def test_cli_does_not_truncate_long_reports(spark, tmp_path, capsys):
    cases = [
        make_case(str(year), opened_on=f"{year}-01-01T00:00:00.0Z")
        for year in range(1700, 2000)
    ]
    args = [
        "aggregation",
        f"--inputs={made_up.write_inputs(tmp_path, case_docs=cases)}",
    ]
    main(args)
    main([*args, f"--report={tmp_path}/report"])
    assert (
        len(capsys.readouterr().out.splitlines()) - 1
        == spark.read.parquet(f"{tmp_path}/report").count()
        == 1200
    )
