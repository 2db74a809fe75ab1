"""Rate-limited streaming from a growing table of messages."""

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millpond.files import Files
from millpond.functions.sql import exprs
from millpond.model import MESSAGES_PER_BATCH
from millpond.operators.notices import with_batch_numbers
from millpond.scratch import Scratch, parquet_writer
from millpond.sources.feeds import start_stream
from millpond.sources.inputs import MESSAGE_SCHEMA


@dataclass(frozen=True)
class RateLimitedFeed:
    """Streams one topic's ``messages`` in feed order, for tables whose files are too large for a single batch.

    Spark's ``rate-micro-batch`` source triggers the batches, and the stream's checkpoint tracks the next batch ID.
    When a batch has no messages assigned, one Spark job assigns batch IDs to all new messages. New messages are
    identified by partition and offset, regardless of file arrival order. The assignments are stored with the
    checkpoint, so a retried batch gets the same messages. ``caught_up`` is set while there are no new messages.
    """

    messages: Callable[[], DataFrame]
    messages_per_batch: int = MESSAGES_PER_BATCH
    idle_seconds: float = 1.0
    caught_up: Event = field(default_factory=Event)

    def start(
        self, process_batch: Callable[[DataFrame, int], None], checkpoint: str
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch and its ID in the background, until the query is stopped."""
        spark = self.messages().sparkSession
        plan = _BatchPlan(self, f"{checkpoint}/batches")

        def handle_trigger(_: DataFrame, batch_id: int) -> None:
            if (batch_df := plan.batch(batch_id)) is None:
                self.caught_up.set()
                time.sleep(self.idle_seconds)
            else:
                self.caught_up.clear()
                process_batch(batch_df, batch_id)

        self.caught_up.clear()
        trigger_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return start_stream(
            trigger_df.writeStream.foreachBatch(handle_trigger), checkpoint
        )


class _BatchPlan:
    """Stores messages with their batch IDs, sorted so that a filter on ``batch_no`` skips most of the data."""

    def __init__(self, feed: RateLimitedFeed, folder: str):
        self._feed = feed
        self._folder = folder
        self._spark = feed.messages().sparkSession
        self._files = Files(self._spark, folder)
        self._files.make_folder(folder)
        self._open()

    def batch(self, batch_id: int) -> DataFrame | None:
        if batch_id > self._last:
            self._extend(batch_id)
        return (
            self._planned.filter(f"batch_no = {batch_id}").drop("batch_no")
            if batch_id <= self._last
            else None
        )

    def _open(self) -> None:
        reader = self._spark.read.schema(f"{MESSAGE_SCHEMA}, batch_no bigint")
        self._planned = reader.parquet(self._folder, recursiveFileLookup=True)
        (self._last,) = self._planned.agg(*exprs("coalesce(max(batch_no), -1)")).first()

    def _extend(self, first_batch_id: int) -> None:
        known_offsets_df = self._planned.selectExpr(
            "msg_partition AS known_partition", "msg_offset AS known_offset"
        )
        join_condition = exprs(
            "msg_partition <=> known_partition", "msg_offset <=> known_offset"
        )
        new_df = self._feed.messages().join(
            known_offsets_df, join_condition, "left_anti"
        )
        if new_df.isEmpty():
            return
        staging_dir = self._files.new_folder(self._folder, ".draft-")
        with Scratch(self._spark) as scratch:
            numbered_df = with_batch_numbers(
                new_df.distinct(), self._feed.messages_per_batch, scratch
            )
            assigned_df = numbered_df.selectExpr(
                *new_df.columns, f"batch_no + {first_batch_id} AS batch_no"
            )
            parquet_writer(
                assigned_df.repartitionByRange("batch_no").sortWithinPartitions(
                    "batch_no"
                )
            ).save(staging_dir)
        self._files.move(staging_dir, f"{self._folder}/from-{first_batch_id}")
        self._open()
