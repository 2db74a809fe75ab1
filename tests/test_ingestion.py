"""Tests for ingestion behaviour: quarantine, restarts, transform hooks, ordering and live feeds."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from millpond.model import CASE_TOPIC, Route
from millpond.operators import allow_list
from millpond.plans.workspace import Workspace, add_columns_step
from millpond.sources import feeds
from millpond.sources.paced import RateLimitedFeed
from millpond.streaming.kinds import CentreHandler, DocumentHandler, TransformHooks
from tests import made_up
from tests.made_up import (
    make_case,
    location,
    make_message,
    make_raw_message,
    collect_sorted_rows,
)

HOMES_ROUTE = Route(made_up.TENANT, CASE_TOPIC, "home")
# A change notice with intentionally truncated JSON.
MALFORMED_MESSAGE = make_raw_message(99, "01-01", '{"domain": ')


@pytest.fixture
def workspace(spark, tmp_path):
    return lambda **tables: Workspace(spark, made_up.write_inputs(tmp_path, **tables))


def read_home_rows(ws: Workspace, *columns: str) -> list[tuple]:
    return collect_sorted_rows(ws.lake.table(HOMES_ROUTE).read(), "_id", *columns)


def make_paced_feed(ws: Workspace, messages_per_batch: int) -> RateLimitedFeed:
    return RateLimitedFeed(
        partial(ws.inputs.messages, CASE_TOPIC), messages_per_batch, idle_seconds=0.1
    )


def test_invalid_messages_and_records_are_quarantined_and_counted(workspace):
    undated_case = make_case("undated", opened_on="soon")
    messages = [
        make_message(1, "01-02", "good"),
        make_message(2, "01-02", "undated"),
        MALFORMED_MESSAGE,
        MALFORMED_MESSAGE,
    ]
    ws = workspace(change_feed=messages, case_docs=[make_case("good"), undated_case])
    reports = []
    ws.ingest_monthly(
        ws.ingestion(DocumentHandler(ws.inputs, CASE_TOPIC), on_batch=reports.append)
    )

    assert read_home_rows(ws, "month", "supervisor_id") == [
        ("good", "2023-12-1", "east")
    ]
    (data_file,) = ws.lake.table(HOMES_ROUTE).read().inputFiles()
    assert "/month=2023-12-1/supervisor_id=east/" in data_file
    assert collect_sorted_rows(
        ws.lake.rejected_messages.read(), "reason", "msg_value"
    ) == [("not_object", MALFORMED_MESSAGE["msg_value"])]
    assert collect_sorted_rows(ws.lake.rejected_records.read(), "reason", "doc") == [
        ("invalid_time", undated_case["doc"])
    ]
    ((counts,),) = (report.tables for report in reports)
    assert (
        reports[0].messages,
        reports[0].rejected,
        counts.upsert_ids,
        counts.rows_written,
    ) == (4, 2, 2, 1)


def test_strict_mode_fails_before_writing_tables(workspace):
    ws = workspace(
        change_feed=[make_message(1, "01-02", "good"), MALFORMED_MESSAGE],
        case_docs=[make_case("good")],
    )
    live_feed = feeds.FolderFeed(ws.spark, ws.scratch.path("feed"))
    ws.inputs.messages().write.parquet(live_feed.folder)
    job = ws.ingestion(DocumentHandler(ws.inputs, CASE_TOPIC, tree=None), strict=True)
    with pytest.raises(StreamingQueryException, match="1 malformed notices"):
        job.run(live_feed)
    assert ws.spark.streams.active == []
    assert (ws.lake.tables(), ws.lake.rejected_messages.read().count()) == ({}, 1)


def test_transform_hooks_run_in_order(workspace):
    messages = [
        make_message(1, "01-01", "a"),
        make_message(2, "01-01", "b"),
        make_message(3, "02-01", "c"),
    ]
    docs = [
        make_case(case_id, properties={"rooms": rooms})
        for case_id, rooms in zip("abc", (2, 0, 3))
    ]
    ws = workspace(
        change_feed=[*messages, make_message(4, "02-01", "a", delete=True)],
        case_docs=docs,
    )
    hooks = TransformHooks(
        before_enrichment=[add_columns_step("upper(author_id) AS signature")],
        after_enrichment=[add_columns_step("concat(signature, '@', flwc_id) AS stamp")],
        after_flattening=[
            add_columns_step("properties__rooms * 10 AS area"),
            lambda df: df.filter("area > 0"),
        ],
    )
    ws.ingest_monthly(ws.ingestion(DocumentHandler(ws.inputs, CASE_TOPIC, steps=hooks)))
    assert read_home_rows(ws, "stamp", "area") == [("c", "ANA@mill", 30)]


def test_adds_columns_for_custom_location_levels(workspace):
    tree = [location("camp", None, "Out Post"), location("mill", "camp", "flwc")]
    messages = [
        make_message(1, "01-01", "a"),
        make_message(1, "01-01", "camp", "location"),
    ]
    ws = workspace(change_feed=messages, case_docs=[make_case("a")], locations=tree)
    for handler in (DocumentHandler(ws.inputs, CASE_TOPIC), CentreHandler(ws.inputs)):
        ws.ingest_monthly(ws.ingestion(handler))
    assert read_home_rows(ws, "`Out Post_id`", "supervisor_id") == [("a", "camp", None)]
    (centres_table,) = ws.lake.tables("location").values()
    assert collect_sorted_rows(centres_table.read(), "_id", "`Out Post_site_code`") == [
        ("mill", "c-camp")
    ]


def test_ancestor_upsert_in_later_batch_restores_deleted_centre(workspace):
    changes = [
        ("01-01", "mill", True),
        ("02-01", "top", False),
        ("02-01", "ford", True),
    ]
    messages = [
        make_message(offset, day, location_id, "location", delete=delete)
        for offset, (day, location_id, delete) in enumerate(changes)
    ]
    ws = workspace(change_feed=messages)
    ws.ingest_monthly(ws.ingestion(CentreHandler(ws.inputs)))
    assert collect_sorted_rows(ws.lake.read_fields({}), "_id") == [("mill",)]


def test_filters_notices_with_large_allow_lists(workspace):
    padding = range(2 * allow_list.MAX_WRITTEN_ENTRIES)
    messages = [
        make_message(1, "01-01", "a"),
        make_message(2, "01-01", "b", document_subtype="barn"),
        MALFORMED_MESSAGE,
    ]
    ws = workspace(
        change_feed=[*messages, make_message(3, "01-01", "c", domain="south")],
        case_docs=[make_case("a"), make_case("b"), make_case("c", "south")],
        allowed_tenants=[
            {"tenant": name}
            for name in (*map(str, padding), made_up.TENANT, made_up.TENANT)
        ],
        allowed_types=[
            {"topic": CASE_TOPIC, "raw_type": name}
            for name in (*map(str, padding), "home", "home")
        ],
    )
    ws.ingest_monthly(ws.ingestion(DocumentHandler(ws.inputs, CASE_TOPIC, tree=None)))
    assert collect_sorted_rows(ws.lake.read_fields({}), "record_type", "_id") == [
        ("home", "a")
    ]


def test_converts_kafka_rows_to_messages(spark):
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary('é') AS value, 'case-sql' AS topic, 2 AS partition, 7L AS offset,
                  TIMESTAMP '2024-01-31 23:30:00.000001Z' AS timestamp"""
    )
    assert collect_sorted_rows(feeds.from_kafka(kafka_df)) == [
        (7, "case-sql", 2, datetime(2024, 1, 31, 23, 30, 0, 1), "k", "é")
    ]
    assert (
        feeds.KafkaFeed(spark, "broker.example:9092", CASE_TOPIC).options[
            "maxOffsetsPerTrigger"
        ]
        == "500"
    )
