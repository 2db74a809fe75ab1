"""Streaming sources and their micro-batching behavior."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millpond.files import Files
from millpond.functions.times import month_label
from millpond.model import MESSAGE_KEY, MESSAGES_PER_BATCH
from millpond.scratch import parquet_writer
from millpond.sources.inputs import MESSAGE_SCHEMA

type Sink = Callable[[DataFrame], DataStreamWriter]

# Small row groups preserve parallelism: Parquet splits only by row group, and a sorted table yields few files per batch.
_ROW_GROUP_BYTES = 1 << 20


class Feed(ABC):
    """A source that delivers rows in micro-batches."""

    @abstractmethod
    def run(self, sink: Sink, checkpoint: str) -> None:
        """Stream to the sink, resuming from the checkpoint, and block until the feed ends."""


class LiveFeed(Feed):
    """An unbounded feed."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def start(self, sink: Sink, checkpoint: str) -> StreamingQuery:
        """Start streaming to the sink in the background."""
        return start_stream(sink(self.stream()), checkpoint)

    def run(self, sink: Sink, checkpoint: str) -> None:
        await_termination(self.start(sink, checkpoint))


@dataclass(frozen=True)
class KafkaFeed(LiveFeed):
    """Streams a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    topic: str
    messages_per_batch: int = MESSAGES_PER_BATCH
    starting_offsets: str = "earliest"

    @property
    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "startingOffsets": self.starting_offsets,
        }

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka").options(**self.options).load()
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the feed message schema."""
    return df.selectExpr(
        "offset AS msg_offset",
        "topic",
        "partition AS msg_partition",
        "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS msg_time",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
    )


@dataclass(frozen=True)
class FolderFeed(LiveFeed):
    """Streams messages from Parquet files as they arrive in a directory, oldest file first."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        return reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch
        ).parquet(self.folder)


@dataclass(frozen=True)
class ReplayFeed(Feed):
    """Replays stored rows as a stream, one batch per value of the SQL expression ``batch_by``, in lexicographic order.

    A single job partitions the rows into one directory per batch, shuffling only if there are fewer input files than
    cores. The directories are then moved, one at a time, into an inbox that the stream watches. The inbox is stored
    with the checkpoint, so a later run finishes any interrupted batch and then replays only the rows whose ``key`` has
    not been delivered yet.
    """

    rows: DataFrame
    key: Sequence[str]
    batch_by: str

    def run(self, sink: Sink, checkpoint: str) -> None:
        spark = self.rows.sparkSession
        inbox_dir = f"{checkpoint}/inbox"
        files = Files(spark, checkpoint)
        files.make_folder(inbox_dir)
        staging_dir = files.new_folder(checkpoint, "waiting-")
        stream_df = (
            spark.readStream.schema(self.rows.schema)
            .option("recursiveFileLookup", True)
            .parquet(inbox_dir)
        )
        try:
            self._sort_into_batches(
                staging_dir, inbox_dir if files.names(inbox_dir) else None
            )
            query = start_stream(sink(stream_df), checkpoint)
            try:
                drain(query)
                for batch_dir in files.names(staging_dir):
                    files.move(
                        f"{staging_dir}/{batch_dir}", f"{inbox_dir}/{uuid4().hex}"
                    )
                    drain(query)
            finally:
                query.stop()
        finally:
            files.remove_own(staging_dir)

    def _sort_into_batches(self, staging_dir: str, delivered_dir: str | None) -> None:
        df = self.rows
        if delivered_dir is not None:
            reader = df.sparkSession.read.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            df = df.join(reader.parquet(delivered_dir), list(self.key), "left_anti")
        if len(self.rows.inputFiles()) < (
            parallelism := df.sparkSession.sparkContext.defaultParallelism
        ):
            df = df.repartition(parallelism)
        writer = parquet_writer(df.selectExpr("*", f"{self.batch_by} AS batch"))
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy("batch").save(
            staging_dir
        )


def replay_by_month(messages: DataFrame) -> ReplayFeed:
    """Return a feed that replays archived messages, one calendar month per batch."""
    return ReplayFeed(messages, MESSAGE_KEY, month_label("msg_time"))


def await_termination(query: StreamingQuery) -> None:
    """Block until the query fails or is stopped. An interrupt stops the query."""
    try:
        while not query.awaitTermination(1):
            pass
    finally:
        query.stop()


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that reached its source before this call."""
    # The first call may return early because of a source poll that was already in progress. The second cannot.
    query.processAllAvailable()
    query.processAllAvailable()


def start_stream(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that stores its progress under the ``checkpoint`` directory."""
    return writer.option("checkpointLocation", f"{checkpoint}/stream").start()
