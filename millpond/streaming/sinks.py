"""Streaming sinks that incrementally update a single table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millpond.functions.sql import exprs
from millpond.functions.times import hour_start, partition_month
from millpond.lake.table import Table
from millpond.model import MESSAGE_KEY
from millpond.operators import notices
from millpond.operators.ordered import get_latest_per_key
from millpond.scratch import Scratch


def for_each_materialized_batch(
    spark: SparkSession,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Scratch], object],
) -> DataStreamWriter:
    """Return a writer that materializes each batch to scratch storage before processing it.

    Streaming state is then updated only once, however many times the batch is read. Processing also runs in ``spark``,
    so it can use adaptive query execution, which Spark disables in a stateful stream's own session.
    """

    def materialize_and_process(batch_df: DataFrame, _: int) -> None:
        with Scratch(spark) as scratch:
            process_batch(scratch.save(batch_df), scratch)

    return stream_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_process
    )


def upsert_latest(table: Table, order: str, rows: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts the row with the highest ``order`` per ``_id``, despite late or duplicate rows."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(table.spark) as scratch:
            table.upsert(
                scratch.save(get_latest_per_key(batch_df, ["_id"], order)),
                newer_by=order,
            )

    return rows.writeStream.foreachBatch(upsert_batch)


def write_hourly_counts(table: Table, messages: DataFrame) -> DataStreamWriter:
    """Return a writer that maintains upsert, delete and late notice counts per topic, tenant and publication hour.

    Notices and redeliveries can arrive weeks late, so there is no watermark: the state store retains every message key
    for deduplication and every hour's counts, and a late notice updates the row for its hour.
    """
    events_df = notices.parse_valid_notices(messages).selectExpr(
        *MESSAGE_KEY,
        "msg_time",
        "tenant",
        "is_deletion",
        "coalesce(published_at, msg_time) AS event_time",
    )
    count_exprs = exprs(
        "count_if(NOT is_deletion) AS upsert_count",
        "count_if(is_deletion) AS delete_count",
        "count_if(msg_time > event_time + INTERVAL 1 HOUR) AS late_count",
    )
    id_expr = "to_json(array(topic, tenant, string(hour_start))) AS _id"
    hourly_df = (
        events_df.dropDuplicates(list(MESSAGE_KEY))
        .groupBy(*exprs("topic", "tenant", f"{hour_start('event_time')} AS hour_start"))
        .agg(*count_exprs)
        .selectExpr("*", id_expr, f"{partition_month('hour_start')} AS month")
    )
    return for_each_materialized_batch(
        table.spark, hourly_df, lambda batch_df, _: table.upsert(batch_df, ["month"])
    )
