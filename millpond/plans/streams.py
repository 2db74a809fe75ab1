"""Streaming jobs whose results are independent of message arrival order and micro-batch boundaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millpond.concurrency import run_in_parallel
from millpond.functions.times import month_label
from millpond.model import CASE_TOPIC, DOCUMENT_PARTITIONS, DOCUMENT_TOPICS, RECORD_KEY
from millpond.plans.workspace import (
    Workspace,
    add_columns_step,
    read_or_empty,
    string_columns,
)
from millpond.sources.feeds import ReplayFeed, replay_by_month
from millpond.sources.paced import RateLimitedFeed
from millpond.streaming import service, sinks
from millpond.streaming.form_case_match import FormCaseMatcher
from millpond.streaming.kinds import DocumentHandler, TransformHooks
from millpond.streaming.orderings import CheckedIngestion, FeedOrderIngestion, verdicts
from millpond.streaming.supervisor_totals import SupervisorTotals

_ROW_KEY = ("topic", "tenant", "record_type", "_id")


def ingest_in_feed_order(
    spark: SparkSession, data_dir: str, messages_per_batch: int | None = None
) -> DataFrame:
    """Ingest cases and forms, applying each record's latest change notice in feed order.

    Batches by calendar month unless ``messages_per_batch`` is set.
    """
    workspace = Workspace(spark, data_dir)
    position_schema = {
        "msg_time": "timestamp_ntz",
        "msg_partition": "int",
        "msg_offset": "bigint",
    }
    hooks = TransformHooks(
        [add_columns_step(*(f"notice.{column}" for column in position_schema))]
    )

    def run_ingestion(job: FeedOrderIngestion) -> None:
        if messages_per_batch is None:
            return workspace.ingest_monthly(job)
        feed = RateLimitedFeed(
            partial(workspace.inputs.messages, job.kind.topic), messages_per_batch
        )
        with service.running({job: feed}) as (query,):
            service.catch_up(query, feed)

    handlers = (
        DocumentHandler(workspace.inputs, topic, steps=hooks)
        for topic in DOCUMENT_TOPICS
    )
    run_in_parallel(
        spark,
        (
            partial(run_ingestion, workspace.ingestion(handler, FeedOrderIngestion))
            for handler in handlers
        ),
    )
    fields = {**position_schema, **string_columns(*DOCUMENT_PARTITIONS)}
    return workspace.lake.read_fields(fields).selectExpr(*_ROW_KEY, *fields)


def ingest_with_checked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cases and forms, checking every notice against the record store, and return each record's verdict."""
    workspace = Workspace(spark, data_dir)
    handlers = (
        DocumentHandler(workspace.inputs, topic, tree=None) for topic in DOCUMENT_TOPICS
    )
    run_in_parallel(
        spark,
        (
            partial(
                workspace.ingest_monthly, workspace.ingestion(handler, CheckedIngestion)
            )
            for handler in handlers
        ),
    )
    verdicts_df = verdicts(workspace.lake).join(
        workspace.lake.read_fields({}), list(RECORD_KEY), "left"
    )
    return verdicts_df.selectExpr(
        *_ROW_KEY, "verdict", "table_name IS NOT NULL AS in_table", "refused_deletes"
    )


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the highest revision of each case from a stream of full records with late arrivals and duplicates."""
    workspace = Workspace(spark, data_dir)
    revisions_df = workspace.inputs.table("case_revisions").withColumnRenamed(
        "case_id", "_id"
    )
    table = workspace.new_table()
    feed = ReplayFeed(revisions_df, ("_id", "revision_no"), month_label("arrived_at"))
    feed.run(
        partial(sinks.upsert_latest, table, "revision_no"),
        workspace.checkpoints.location("revisions"),
    )
    return (table.read() if table.exists() else revisions_df.limit(0)).selectExpr(
        "_id AS case_id",
        "revision_no",
        "tenant",
        "case_type",
        "arrived_at",
        "owner_id",
        "is_closed",
        "details.contact.phone",
    )


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tenant's change notices by publication hour, updating earlier hours as late data arrives."""
    workspace = Workspace(spark, data_dir)
    table = workspace.new_table()
    replay_by_month(workspace.inputs.messages()).run(
        partial(sinks.write_hourly_counts, table),
        workspace.checkpoints.location("hourly-counts"),
    )
    count_schema = dict.fromkeys(
        ("upsert_count", "delete_count", "late_count"), "bigint"
    )
    return read_or_empty(
        table,
        {
            **string_columns("topic", "tenant"),
            "hour_start": "timestamp_ntz",
            **count_schema,
        },
    )


def supervisor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of total and open cases per supervisor as change notices arrive."""
    workspace = Workspace(spark, data_dir)
    job = SupervisorTotals(
        workspace.inputs, workspace.allowed, workspace.scratch.path("supervisors")
    )
    replay_by_month(workspace.inputs.messages(CASE_TOPIC)).run(
        job.sink, workspace.checkpoints.location("supervisor-totals")
    )
    count_schema = dict.fromkeys(("case_count", "open_count"), "bigint")
    return read_or_empty(
        job.totals,
        {**string_columns("tenant", "record_type", "supervisor_id"), **count_schema},
    )


def form_case_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each form upsert has a change notice for its case within ten minutes before or after it."""
    workspace = Workspace(spark, data_dir)
    job = FormCaseMatcher(
        workspace.inputs, workspace.allowed, workspace.scratch.path("matches")
    )
    replay_by_month(workspace.inputs.messages(*DOCUMENT_TOPICS)).run(
        job.sink, workspace.checkpoints.location("form-case-match")
    )
    form_schema = {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "msg_time": "timestamp_ntz",
    }
    form_schema |= string_columns("tenant", "form_id", "case_id")
    forms_df = read_or_empty(
        job.forms, {**form_schema, "first_match_time": "timestamp_ntz"}
    )
    return forms_df.selectExpr(
        *form_schema, "first_match_time IS NOT NULL AS matched", "first_match_time"
    )
