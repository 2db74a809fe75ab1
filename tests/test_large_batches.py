"""Tests that large batches stay on the executors and produce the same results as small batches."""

import re

import pytest
from pyspark.sql import DataFrame

from millpond.lake import folders, lookup
from millpond.lake.catalog import Lake
from millpond.lake.writer import write_batch
from millpond.operators import frames, narrowing
from millpond.plans import streams, streams_sql
from millpond.scratch import Scratch
from tests.comparing import assert_same_table, run_sql
from tests.made_up import collect_sorted_rows


@pytest.fixture
def broadcast_keys(monkeypatch) -> set[str]:
    """Set the broadcast row limit to zero and capture the broadcast join keys in each saved DataFrame's plan."""
    join_keys, original_save = set(), Scratch.save

    def save_spy(scratch: Scratch, df: DataFrame, *args) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan().toString()
        join_keys.update(
            *(
                re.findall(r"(\w+)#\d+", join)
                for join in re.findall("BroadcastHashJoin .*", plan)
            )
        )
        return original_save(scratch, df, *args)

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(Scratch, "save", save_spy)
    return join_keys


def make_homes_df(spark, start: int, end: int, size: int = 1) -> DataFrame:
    route_exprs = "'north' AS tenant", "'case-sql' AS topic", "'home' AS record_type"
    field_exprs = "string(id) AS _id", "string(id % 40) AS owner", f"{size} AS size"
    return spark.range(start, end).selectExpr(*route_exprs, *field_exprs)


def test_stream_does_not_broadcast_requests_or_deletes(
    spark, awkward_dir, broadcast_keys
):
    actual = streams.ingest_in_feed_order(spark, awkward_dir).toArrow()
    assert_same_table(actual, run_sql(streams_sql.INGEST_IN_FEED_ORDER, awkward_dir))
    assert "tenant" not in broadcast_keys


def test_changes_are_matched_without_scanning_every_partition(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), None)
    write_batch(lake, make_homes_df(spark, 0, 400), partition_by=["owner"])
    upserts_df = make_homes_df(spark, 380, 390).union(
        make_homes_df(spark, 390, 420, size=2)
    )
    (result,) = write_batch(
        lake, upserts_df, make_homes_df(spark, 0, 5), partition_by=["owner"]
    )
    assert [result.version.notes[effect] for effect in lookup.EFFECTS] == [
        20,
        10,
        10,
        5,
    ]

    table = Lake(spark, lake.base, None).table(result.route)
    deletes_df = make_homes_df(spark, 0, 500).selectExpr(
        "_id", "'this' AS _table", "true AS _delete", "0L AS _digest"
    )
    matched_df = lookup.with_effects(
        deletes_df,
        {"this": (table.folders, table.version())},
        None,
        narrowing.no_op_filter,
    )
    assert collect_sorted_rows(matched_df, "count(_effect)") == [(415,)]
    assert len(matched_df.inputFiles()) < 10 < 40 < len(table.read().inputFiles())

    table.upsert(
        make_homes_df(spark, 385, 395, size=2).select("_id", "owner", "size"),
        newer_by="size",
    )
    assert [table.version().notes[effect] for effect in lookup.EFFECTS] == [0, 5, 5, 0]
    assert collect_sorted_rows(
        table.read(), "count(*)", "count(owner)", "sum(size)"
    ) == [(415, 415, 450)]


def test_flattened_documents_are_shuffled_only_once(spark, tmp_path, monkeypatch):
    shuffles, original_save = [], Scratch.save

    def save_spy(scratch: Scratch, df: DataFrame, *args) -> DataFrame:
        plan_after_flattening, _, _ = (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .rpartition("ArrowEvalPython")
        )
        shuffles.extend(re.findall("Exchange hashpartitioning", plan_after_flattening))
        return original_save(scratch, df, *args)

    monkeypatch.setattr(Scratch, "save", save_spy)
    lake = Lake(spark, str(tmp_path), None)
    docs_df = make_homes_df(spark, 0, 10).selectExpr(
        "*", """'{"a": {"b": 2}}' AS doc"""
    )
    (result,) = write_batch(
        lake,
        docs_df,
        make_homes_df(spark, 0, 3),
        partition_by=["owner"],
        documents=["doc"],
    )
    assert collect_sorted_rows(
        lake.table(result.route).read(), "count(*)", "sum(a__b)"
    ) == [(7, 14)]
    assert len(shuffles) == 1
