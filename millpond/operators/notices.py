"""Parse broker messages into change notices and aggregate them into one net action per record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millpond.functions import naming
from millpond.functions.json_fields import Field, extract_validated_json_fields
from millpond.functions.sql import exprs
from millpond.functions.times import try_parse_timestamp
from millpond.model import LOCATION_TOPIC, MESSAGE_KEY, RECORD_KEY
from millpond.operators.allow_list import AllowList
from millpond.operators.ordered import with_running_total
from millpond.scratch import Scratch

NOTICE_SCHEMA = {
    "tenant": Field("domain"),
    "document_type": Field("document_type"),
    "document_subtype": Field("document_subtype"),
    "_id": Field("document_id"),
    "is_deletion": Field("is_deletion", "boolean"),
    "published_text": Field("published_at"),
}

# Sort order of messages within a topic.
FEED_ORDER = ("msg_time", "msg_partition", "msg_offset")
_FEED_POSITION = f"struct({', '.join(FEED_ORDER)}, is_deletion)"

# Predicates on net actions. If a record matches both, the delete takes precedence.
IS_UPSERTED = "upsert_count > 0"
IS_DELETED = "delete_count > 0"

_REJECT_REASON = """
    CASE WHEN msg_value IS NULL OR msg_value = '' THEN 'no_payload'
         WHEN is_object IS NOT TRUE THEN 'not_object'
         WHEN tenant IS NULL THEN 'bad_domain'
         WHEN raw_type IS NULL THEN 'bad_type'
         WHEN _id IS NULL THEN 'bad_id'
         WHEN is_deletion IS NULL THEN 'bad_flag' END"""


def decode(messages: DataFrame, *extra_exprs: str) -> DataFrame:
    """Decode batch or streaming messages, also selecting ``extra_exprs``. ``reason`` says why a message is malformed."""
    return (
        extract_validated_json_fields(messages, "msg_value", NOTICE_SCHEMA)
        .selectExpr(
            "*",
            f"IF(topic = '{LOCATION_TOPIC}', document_type, document_subtype) AS raw_type",
        )
        .selectExpr(
            *MESSAGE_KEY,
            "msg_time",
            "msg_value",
            "tenant",
            "raw_type",
            f"{naming.record_type(messages.sparkSession)} AS record_type",
            "_id",
            "is_deletion",
            f"{try_parse_timestamp('published_text')} AS published_at",
            f"{_REJECT_REASON} AS reason",
            *extra_exprs,
        )
    )


def parse_valid_notices(messages: DataFrame) -> DataFrame:
    """Parse messages into notices, dropping malformed ones."""
    return decode(messages).filter("reason IS NULL").drop("reason", "msg_value")


def accepted(messages: DataFrame, allow_list: AllowList) -> DataFrame:
    """Return the valid notices whose tenant and type are on the allow list."""
    return parse_valid_notices(messages).filter(allow_list.condition)


def get_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the malformed messages with their rejection reason and raw payload."""
    return decoded.filter("reason IS NOT NULL").selectExpr(
        *MESSAGE_KEY, "msg_time", "reason", "msg_value"
    )


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Select the message key and the given columns, dropping duplicate deliveries."""
    return messages.selectExpr(*dict.fromkeys((*MESSAGE_KEY, *columns))).distinct()


def aggregate_net_actions(
    notices: DataFrame, key_cols: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Aggregate each record's notices into ``upsert_count``, ``delete_count`` and the latest ``notice`` in feed order.

    These are plain aggregates, so partial aggregation reduces hot keys before the shuffle.
    Spark uses a sort-based aggregate, which is fast when the first key resolves most comparisons, so ``_id`` comes first.
    """
    return (
        deduplicate_messages(notices, *key_cols, "msg_time", "is_deletion")
        .groupBy(*sorted(key_cols, key=lambda column: column != "_id"))
        .agg(
            *exprs(
                "count_if(NOT is_deletion) AS upsert_count",
                "count_if(is_deletion) AS delete_count",
                f"max({_FEED_POSITION}) AS notice",
            )
        )
        .select(*key_cols, "upsert_count", "delete_count", "notice")
    )


def get_latest_notices(
    notices: DataFrame, key_cols: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return each record's latest notice in feed order. On a stream, it is kept as state across micro-batches."""
    return (
        notices.groupBy(*key_cols)
        .agg(*exprs(f"max({_FEED_POSITION}) AS notice"))
        .selectExpr(*key_cols, "notice.*")
    )


def with_batch_numbers(
    messages: DataFrame, batch_size: int, scratch: Scratch
) -> DataFrame:
    """Add a zero-based ``batch_no`` that splits each topic's distinct messages into batches in feed order."""
    if batch_size < 1:
        raise ValueError(
            f"a batch needs room for at least one message, not {batch_size}"
        )
    numbered = with_running_total(messages, ["topic"], FEED_ORDER, "1", scratch)
    return numbered.selectExpr(
        *messages.columns, f"(running_total - 1) DIV {batch_size} AS batch_no"
    )
