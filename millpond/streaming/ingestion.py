"""Streaming ingestion of one topic's messages into lake tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millpond.concurrency import run_in_parallel
from millpond.functions.sql import exprs, literal
from millpond.lake.catalog import Lake
from millpond.lake.writer import BatchScope, Step, TableWrite, run_steps
from millpond.model import ROUTE_KEY, Route
from millpond.operators import narrowing, notices
from millpond.operators.frames import cached, rebind_to_session, coalesce_if_small
from millpond.sources.feeds import Feed, LiveFeed, await_termination
from millpond.sources.paced import RateLimitedFeed
from millpond.streaming.batch_log import BatchLog, BatchReport, TableCounts
from millpond.streaming.checkpoints import Checkpoints
from millpond.streaming.kinds import RecordHandler

_BATCH_METRIC_EXPRS = (
    "count(*) AS messages",
    "count(reason) AS rejected",
    "string(max(msg_time)) AS last_time",
)


class NotificationFilter(Protocol):
    """Selects which change notices are ingested."""

    @property
    def condition(self) -> str:
        """SQL predicate on a notice's ``tenant``, ``topic``, ``raw_type`` and ``record_type``."""


class MalformedMessagesError(ValueError):
    """Raised in strict mode when a batch contains messages that cannot be decoded."""


class IngestionPipeline:
    """Keeps the tables for one kind of record up to date.

    A notice only signals that a record changed, so an upsert fetches the record's current state. Within a batch,
    deletes are applied after upserts. Batches are idempotent, so after a failure the stream simply retries the
    interrupted batch.

    :param name: checkpoint name, defaulting to the topic. Instances that share a topic need distinct names.
    :param strict: fail the batch on a malformed notice, after quarantining it.
    :param routing: steps that may route accepted notices to another table by changing ``tenant`` and ``record_type``.
    :param on_batch: callback invoked with the report of each completed batch.
    """

    def __init__(
        self,
        lake: Lake,
        kind: RecordHandler,
        notice_filter: NotificationFilter,
        checkpoints: Checkpoints,
        *,
        name: str | None = None,
        strict: bool = False,
        routing: Sequence[Step] = (),
        on_batch: Callable[[BatchReport], None] | None = None,
    ):
        self.lake = lake
        self.kind = kind
        self.name = name or kind.topic
        self.batch_log = BatchLog(lake)
        self._accepted = f"reason IS NULL AND {notice_filter.condition}"
        self._checkpoints = checkpoints
        self._strict = strict
        self._routing = routing
        self._on_batch = on_batch

    def run(self, feed: Feed | RateLimitedFeed) -> None:
        """Ingest the feed until it ends. Blocks indefinitely for a live feed."""
        if isinstance(feed, RateLimitedFeed):
            return await_termination(self.start(feed))
        checkpoint = self._checkpoints.location(self.name)
        run_in_parallel(
            self.lake.spark,
            [lambda: feed.run(self._sink, checkpoint), self.kind.prepare],
        )

    def start(self, feed: LiveFeed | RateLimitedFeed) -> StreamingQuery:
        """Ingest a live feed in the background, until the returned query is stopped."""
        checkpoint = self._checkpoints.location(self.name)
        if isinstance(feed, RateLimitedFeed):
            return feed.start(
                lambda messages, batch_id: self._process(
                    self.decode(messages), batch_id
                ),
                checkpoint,
            )
        return feed.start(self._sink, checkpoint)

    def reset_checkpoint(self) -> None:
        """Make the next run reprocess the feed from the beginning, merging into the existing tables."""
        self._checkpoints.reset(self.name)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode the topic's messages. This stage runs on the stream itself, so it may keep state across batches."""
        return notices.decode(
            messages.filter(f"topic = {literal(self.kind.topic)}")
        ).selectExpr(
            *ROUTE_KEY,
            "_id",
            *notices.FEED_ORDER,
            "is_deletion",
            f"{self._accepted} AS is_accepted",
            "reason",
            "IF(reason IS NULL, NULL, msg_value) AS msg_value",
        )

    def apply(
        self, accepted_df: DataFrame, actions_df: DataFrame, scope: BatchScope
    ) -> list[TableWrite]:
        """Apply a batch's accepted notices to the tables. ``actions_df`` is ``accepted_df`` aggregated by record."""
        return self.kind.apply(self.lake, actions_df, scope)

    def _sink(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.decode(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(rebind_to_session(batch_df, self.lake.spark)) as decoded_df:
            observation = Observation()
            decoded_df.observe(observation, *exprs(*_BATCH_METRIC_EXPRS)).write.save(
                format="noop", mode="append"
            )
            metrics = observation.get

            def quarantine() -> None:
                if metrics["rejected"]:
                    self.lake.rejected_messages.add(
                        notices.get_malformed_messages(decoded_df), metrics["messages"]
                    )

            if self._strict and metrics["rejected"]:
                quarantine()
                raise MalformedMessagesError(
                    f"batch {batch_id} of {self.name} has {metrics['rejected']} malformed notices"
                )
            accepted_df = run_steps(decoded_df.filter("is_accepted"), self._routing)
            apply_changes = partial(
                self._apply_and_count, accepted_df, metrics["messages"]
            )
            table_counts, _ = run_in_parallel(
                self.lake.spark, [apply_changes, quarantine]
            )
        batch_key = self.name, self._checkpoints.generation(self.name), batch_id
        report = BatchReport(
            *batch_key, self.kind.topic, **metrics, tables=table_counts
        )
        self.batch_log.add(report)
        if self._on_batch is not None:
            self._on_batch(report)

    def _apply_and_count(
        self, accepted_df: DataFrame, message_count: int
    ) -> list[TableCounts]:
        with cached(
            notices.aggregate_net_actions(coalesce_if_small(accepted_df, message_count))
        ) as actions_df:
            agg_exprs = exprs("sum(upsert_count)", "sum(delete_count)", "count(*)")
            count_rows = (
                coalesce_if_small(actions_df, message_count)
                .groupBy(*ROUTE_KEY)
                .agg(*agg_exprs)
                .collect()
            )
            if not (
                counts_by_route := {
                    Route(*row[:3]): row[3:] for row in sorted(count_rows)
                }
            ):
                return []
            record_count = sum(count for *_, count in counts_by_route.values())
            scope = BatchScope(
                counts_by_route,
                narrowing.build_pushdown_filter(actions_df, record_count),
                record_count,
            )
            rows_written = {
                write.route: write.upserts
                for write in self.apply(accepted_df, actions_df, scope)
            }
        return [
            TableCounts(
                route.tenant,
                route.record_type,
                upserts,
                deletes,
                rows_written.get(route, 0),
            )
            for route, (upserts, deletes, _) in counts_by_route.items()
        ]
