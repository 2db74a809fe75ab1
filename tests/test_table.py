"""Tests for Table: merge by ID, schema evolution, versioning, maintenance, and concurrent or failed writes."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from millpond.concurrency import run_in_parallel
from millpond.files import Files
from millpond.lake.diff import diff
from millpond.lake.history import ConcurrentWrite, History, VersionUnavailable
from millpond.lake.publishing import CatalogName, Database
from millpond.lake.table import Table
from millpond.operators.evolution import field_value_sql
from tests.made_up import make_dataframe, collect_sorted_rows

SCHEMA = "_id string, owner string, size bigint"
INITIAL_ROWS = [("a", "red", 1), ("b", "red", 2), ("c", "blue", 3)]
FILLER_ROWS = [(f"x{i:03}", "grey", 0) for i in range(300)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    small_table = Table(spark, f"{tmp_path}/with space")
    small_table.create(
        make_dataframe(spark, INITIAL_ROWS, SCHEMA),
        ["owner"],
        committed_at=datetime(2024, 1, 1),
    )
    return small_table


@pytest.fixture
def large(spark, tmp_path) -> Table:
    """Create a table large enough that small merges are written incrementally."""
    large_table = Table(
        spark, f"{tmp_path}/large", CatalogName(Database(spark), tmp_path.name.lower())
    )
    large_table.create(
        make_dataframe(spark, [*INITIAL_ROWS, *FILLER_ROWS], SCHEMA), ["owner"]
    )
    return large_table


def list_data_folders(table: Table) -> set[str]:
    return {folder.name for folder in Path(table.path, "_data").iterdir()}


def get_referenced_folders(table: Table, *versions: int) -> set[str]:
    return {
        write.folder for version in versions for write in table.version(version).writes
    }


def test_merge_moves_rows_across_partitions_and_writes_only_changed_rows(spark, large):
    version = large.upsert(
        make_dataframe(
            spark, [("a", "green", None), ("c", "blue", 3), ("d", "red", 4)], SCHEMA
        )
    )
    assert collect_sorted_rows(large.read()) == [
        ("a", "green", None),
        ("b", "red", 2),
        ("c", "blue", 3),
        ("d", "red", 4),
        *FILLER_ROWS,
    ]
    assert (version.notes["updated"], version.notes["unchanged"]) == (1, 1)
    snapshot, increment = version.writes
    assert ((snapshot,), increment.rows, increment.outdates) == (
        large.version(1).writes,
        2,
        1,
    )
    assert collect_sorted_rows(large.read(1)) == [*INITIAL_ROWS, *FILLER_ROWS]
    assert collect_sorted_rows(diff(large, 1, 2, ["owner"]), "_id", "change") == [
        ("a", "update"),
        ("d", "insert"),
    ]


def test_repeated_small_merges_keep_folder_count_bounded_and_rows_correct(spark, large):
    rng = random.Random(1)
    expected_states = [{row[0]: row for row in [*INITIAL_ROWS, *FILLER_ROWS]}]
    for step in range(15):
        owner = rng.choice(["red", "007", None])
        changes = [
            (record_id, owner, step, rng.random() < 0.3)
            for record_id in rng.sample("abcde", 2)
        ]
        large.merge(make_dataframe(spark, changes, f"{SCHEMA}, _delete boolean"))
        merged = expected_states[-1] | {row[0]: row[:3] for row in changes}
        expected_states.append(
            {
                record_id: row
                for record_id, row in merged.items()
                if (*row, True) not in changes
            }
        )
    assert (
        large.version().writes[0] == large.version(1).writes[0]
        and len(large.version().writes) < 8
    )
    assert (
        collect_sorted_rows(large.read())
        == collect_sorted_rows(spark.newSession().table(str(large.name)))
        == sorted(expected_states[-1].values())
    )
    for from_version, to_version in [(1, 16), (4, 12), (12, 13), (10, 15)]:
        before = set(expected_states[from_version - 1].values())
        after = set(expected_states[to_version - 1].values())
        assert [
            *map(collect_sorted_rows, large.read_changes(from_version, to_version))
        ] == [sorted(before - after), sorted(after - before)]


def test_merge_without_broadcast_produces_same_rows(unbroadcast, table):
    changes = [
        ("a", "green", 5, False),
        ("b", None, None, True),
        ("c", "blue", 3, False),
    ]
    Table(unbroadcast, table.path).merge(
        make_dataframe(unbroadcast, changes, f"{SCHEMA}, _delete boolean"), ["owner"]
    )
    assert collect_sorted_rows(table.read()) == [("a", "green", 5), ("c", "blue", 3)]


@pytest.mark.parametrize(("replace_rows", "size"), [(False, 1), (True, None)])
def test_upsert_preserves_or_nulls_column_missing_from_updates(
    spark, table, replace_rows, size
):
    updates_df = make_dataframe(
        spark, [("a", "red", "new")], "_id string, owner string, note string"
    )
    table.upsert(updates_df, replace_rows=replace_rows)
    assert collect_sorted_rows(table.read()) == [
        ("a", "red", size, "new"),
        ("b", "red", 2, None),
        ("c", "blue", 3, None),
    ]


def test_wide_table_supports_full_and_partial_upserts_with_type_changes(
    spark, scratch, tmp_path
):
    def make_wide_dataframe(value: int | str, sql_type: str, num_columns: int):
        columns = ", ".join(f"c{i} {sql_type}" for i in range(num_columns))
        return scratch.save(
            make_dataframe(
                spark, [("a", *[value] * num_columns)], f"_id string, {columns}"
            )
        )

    table = Table(spark, str(tmp_path))
    for df in (
        make_wide_dataframe(0, "bigint", 300),
        make_wide_dataframe(1, "bigint", 300),
        make_wide_dataframe("2", "string", 150),
    ):
        table.upsert(df)
    assert collect_sorted_rows(table.read(), "c149", "c150") == [("2", 1)]


def test_type_widening_preserves_values_without_rewriting_files(spark, large):
    version = large.upsert(
        make_dataframe(
            spark, [("a", "red", "7")], "_id string, owner string, size string"
        )
    )
    assert (version.notes["type_changes"], len(version.writes)) == (
        {"size": ["bigint", "string", "string"]},
        2,
    )
    for df in (large.read(), spark.newSession().table(str(large.name))):
        original_value_exprs = (
            field_value_sql("size", sql_type, df.schema)
            for sql_type in ("string", "bigint")
        )
        first_rows = collect_sorted_rows(df, "_id", "size", *original_value_exprs)[:3]
        assert first_rows == [
            ("a", "7", "7", None),
            ("b", "2", None, 2),
            ("c", "3", None, 3),
        ]


def test_upsert_does_not_overwrite_newer_row_with_older_row(spark, table):
    table.upsert(
        make_dataframe(spark, [("a", "late", 0), ("b", "fresh", 9)], SCHEMA),
        newer_by="size",
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", "red", 1),
        ("b", "fresh", 9),
        ("c", "blue", 3),
    ]


def test_table_can_be_emptied_and_repopulated(spark, table):
    table.delete(
        make_dataframe(
            spark,
            [(record_id,) for record_id in ("a", "a", "b", "c", "unknown")],
            "_id string",
        )
    )
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        ["_id", "owner", "size"],
        [],
    )
    table.upsert(make_dataframe(spark, INITIAL_ROWS, SCHEMA))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_partition_values_support_arbitrary_strings(spark, tmp_path):
    owners = [
        "007",
        "a/b=c d",
        "50%",
        "%41",
        "a+b",
        "{x,y}",
        "}",
        "[*?]",
        "back\\slash",
        "_hidden",
        "_write=1",
        None,
    ]
    owners += ["é😀", " padded ", "a:b#c", "line\nbreak", ".."]
    rows = [
        (f"{i}{suffix}", owner, 0) for i, owner in enumerate(owners) for suffix in "xy"
    ]
    table = Table(spark, str(tmp_path))
    table.create(make_dataframe(spark, rows, SCHEMA), ["owner"])
    table.delete(make_dataframe(spark, rows[::2], SCHEMA))
    table.drop_old_versions()
    assert collect_sorted_rows(Table(spark, table.path).read()) == sorted(
        rows[1::2], key=repr
    )


def test_recreating_table_replaces_rows_schema_and_view(spark, table):
    recreated = Table(spark, table.path, CatalogName(Database(spark), "recreated"))
    recreated.create(make_dataframe(spark, [("z", True)], "_id string, flag boolean"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table("recreated"))
        == [("z", True)]
    )


def test_failed_merge_leaves_table_unchanged(spark, table):
    failing_df = make_dataframe(spark, INITIAL_ROWS[:1], SCHEMA).selectExpr(
        "*", "raise_error('lost') = 0 AS x", "0L AS _digest"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df)
    assert (list(table.version_numbers()), collect_sorted_rows(table.read())) == (
        [1],
        INITIAL_ROWS,
    )


def test_concurrent_writers_do_not_lose_updates(spark, table):
    def make_upsert_task(record_id: str):
        return lambda: Table(spark, table.path).upsert(
            make_dataframe(spark, [(record_id, "red", 0)], SCHEMA)
        )

    assert sorted(
        version.number
        for version in run_in_parallel(spark, map(make_upsert_task, "ab"))
    ) == [2, 3]
    assert collect_sorted_rows(table.read()) == [
        ("a", "red", 0),
        ("b", "red", 0),
        ("c", "blue", 3),
    ]


def test_committing_existing_version_raises_concurrent_write(spark, table):
    with pytest.raises(ConcurrentWrite):
        History(Files(spark, table.path), table.path).add(table.version())


def test_compaction_skips_large_snapshot_unless_max_files_is_set(spark, large):
    large.append(make_dataframe(spark, [("d", "red", 4)], SCHEMA))
    large.delete(make_dataframe(spark, [("a",)], "_id string"))
    expected = [*INITIAL_ROWS[1:], ("d", "red", 4), *FILLER_ROWS]
    compacted = large.compact()
    assert (compacted.writes[:-1], collect_sorted_rows(large.read())) == (
        large.version(1).writes,
        expected,
    )
    assert large.compact().number == compacted.number

    fully_compacted = large.compact(max_files=1)
    assert (
        len(fully_compacted.writes),
        len(large.read().inputFiles()),
        collect_sorted_rows(large.read()),
    ) == (1, 3, expected)
    assert large.compact(max_files=1).number == fully_compacted.number


def test_retention_period_starts_when_version_is_superseded(spark, table):
    for day in (2, 9):
        table.upsert(
            make_dataframe(spark, [("a", "red", day)], SCHEMA),
            committed_at=datetime(2024, 1, day),
        )
    assert table.drop_old_versions(
        7 * 24, now=datetime(2024, 1, 9)
    ).dropped_versions == [1]
    assert list_data_folders(table) == get_referenced_folders(table, 2, 3)
    assert collect_sorted_rows(table.read(2)) == [("a", "red", 2), *INITIAL_ROWS[1:]]
    with pytest.raises(VersionUnavailable, match="dropped"):
        table.read(1)
    assert table.drop_old_versions().dropped_versions == [2]
    assert table.drop_old_versions().dropped_versions == []


def test_retention_period_protects_external_readers(spark, large):
    reader_dfs = [
        Table(spark, large.path).read(),
        spark.newSession().table(str(large.name)),
    ]
    large.create(make_dataframe(spark, [], SCHEMA))
    assert large.drop_old_versions(retention_hours=1).dropped_versions == []
    assert [*map(collect_sorted_rows, reader_dfs)] == [
        [*INITIAL_ROWS, *FILLER_ROWS]
    ] * 2
    assert (
        large.drop_old_versions().removed_folders,
        collect_sorted_rows(spark.newSession().table(str(large.name))),
    ) == (1, [])


def test_folders_from_previous_run_are_reported_but_not_deleted(
    spark, table, monkeypatch
):
    monkeypatch.setattr("millpond.files._own_paths", set())
    (previous_folder,) = list_data_folders(table)
    Path(table.path, "_data", "foreign").touch()
    table.create(make_dataframe(spark, INITIAL_ROWS, SCHEMA))
    assert [table.drop_old_versions().left_behind for _ in range(2)] == [
        [f"{table.path}/_data/{previous_folder}"]
    ] * 2
    assert list_data_folders(table) == {
        previous_folder,
        "foreign",
        *get_referenced_folders(table, 2),
    }


def test_missing_table_or_version_raises_version_unavailable(spark, table, tmp_path):
    with pytest.raises(VersionUnavailable, match="no version 2"):
        table.read(2)
    with pytest.raises(VersionUnavailable, match="no table"):
        Table(spark, f"{tmp_path}/elsewhere").compact()
