"""Parse header metadata from case and form documents, and look up documents by key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millpond.functions import naming
from millpond.functions.json_fields import Field, extract_json_fields
from millpond.functions.sql import exprs, literal
from millpond.functions.times import partition_month, try_parse_timestamp
from millpond.model import FORM_TOPIC
from millpond.operators.allow_list import AllowList
from millpond.operators.narrowing import Filter
from millpond.session import get_case_doc_type

IS_COMPLETE = "defect IS NULL"
IS_LATE = "saved_at > record_time + INTERVAL 24 HOURS"

# The ID comes first because sorting is faster when the leading key resolves most comparisons.
_STORE_KEY = ["_id", "topic", "tenant"]
_TYPE_FIELDS = {"_case_type": Field("type"), "_xmlns": Field("xmlns")}
_RAW_TYPE = f"IF(topic = '{FORM_TOPIC}', _xmlns, _case_type) AS raw_type"

_HEADER_FIELDS = {
    **_TYPE_FIELDS,
    "doc_type": Field("doc_type"),
    "_deleted": Field("deleted", "boolean"),
    "_user": Field("user_id"),
    "_meta_user": Field("meta.userID"),
    "_opened": Field("opened_on"),
    "_ended": Field("form.meta.timeEnd"),
}

_DEFECT_REASON = f"""
    CASE WHEN time_text IS NULL THEN 'missing_time'
         WHEN record_time IS NULL THEN 'invalid_time'
         WHEN topic = '{FORM_TOPIC}' AND raw_type IS NULL THEN 'missing_xmlns' END"""


def author_id_sql(user_id: str, meta_user_id: str) -> str:
    """Return a SQL expression for the first of the two user IDs that is neither null nor empty."""
    return f"CASE WHEN {user_id} != '' THEN {user_id} WHEN {meta_user_id} != '' THEN {meta_user_id} END"


def with_record_type(df: DataFrame) -> DataFrame:
    """Add only the ``raw_type`` and ``record_type`` columns of :func:`parse_headers`."""
    typed_df = extract_json_fields(df, "doc", _TYPE_FIELDS).selectExpr(
        *df.columns, _RAW_TYPE
    )
    return typed_df.selectExpr(
        "*", f"{naming.record_type(df.sparkSession)} AS record_type"
    )


def parse_headers(
    df: DataFrame, fields: Mapping[str, Field] | None = None
) -> DataFrame:
    """Extract the header and any extra ``fields`` from each ``doc`` in a single parse. Requires a ``topic`` column.

    Adds the columns:

    - ``doc_type``, ``raw_type`` and ``record_type``: the type declared in the document;
    - ``author_id``: the user ID, falling back to the one in the top-level metadata;
    - ``time_text``, ``record_time`` and ``month``: when the case was opened or the form was completed;
    - ``is_flagged``: whether the document is marked as deleted;
    - ``defect``: the reason the document cannot be stored, or null if it is complete.
    """
    spark, fields = df.sparkSession, fields or {}
    return (
        extract_json_fields(df, "doc", {**_HEADER_FIELDS, **fields})
        .selectExpr(
            *df.columns,
            *fields,
            "doc_type",
            _RAW_TYPE,
            f"{author_id_sql('_user', '_meta_user')} AS author_id",
            f"IF(doc_type = {literal(get_case_doc_type(spark))}, _opened, _ended) AS time_text",
            "coalesce(_deleted, false) AS is_flagged",
        )
        .selectExpr(
            "*",
            f"{naming.record_type(spark)} AS record_type",
            f"{try_parse_timestamp('time_text')} AS record_time",
        )
        .selectExpr(
            "*",
            f"{partition_month('record_time')} AS month",
            f"{_DEFECT_REASON} AS defect",
        )
    )


def get_allowed_records(
    df: DataFrame, allow_list: AllowList, fields: Mapping[str, Field] | None = None
) -> DataFrame:
    """Return parsed documents whose own tenant and type are allowed. Other tenants are filtered out before parsing."""
    return parse_headers(df.filter(allow_list.tenant_condition), fields).filter(
        allow_list.condition
    )


def fetch(
    requests_df: DataFrame,
    store_df: DataFrame,
    prefilter: Filter,
    fields: Mapping[str, Field] | None = None,
) -> DataFrame:
    """Join requests to their current documents on ``topic``, ``tenant`` and ``_id``, and parse the headers.

    Requests with no document in the same tenant are dropped. ``record_type`` keeps the requested type, and ``own_type``
    holds the document's. Only documents that pass ``prefilter`` are shuffled, and only requested ones are parsed.
    """
    return _parse_with_requested_type(
        requests_df.join(prefilter(store_df), _STORE_KEY), fields
    )


def fetch_as_of(
    requests_df: DataFrame,
    store_df: DataFrame,
    history_df: DataFrame,
    as_of: str,
    prefilter: Filter,
) -> DataFrame:
    """Like :func:`fetch`, but look up each document at the point in time given by the SQL expression ``as_of``.

    Selects the latest version in ``history_df`` saved by that time, ordered by ``saved_at`` and ``state_no``. Falls
    back to ``store_df`` only for records with no history. Versions of a hot key are partially aggregated before they
    are combined.
    """
    versions_df = prefilter(history_df).unionByName(
        prefilter(store_df), allowMissingColumns=True
    )
    version_order = f"IF(saved_at <= {as_of}, struct(state_no IS NOT NULL, saved_at, state_no), NULL)"
    latest_df = (
        requests_df.join(versions_df, _STORE_KEY)
        .groupBy(*requests_df.columns)
        .agg(
            *exprs(
                f"max_by(struct(state_no, saved_at, doc), {version_order}) AS state",
                "count(state_no) AS state_count",
            )
        )
    )
    matched_df = latest_df.filter(
        "state.doc IS NOT NULL AND (state.state_no IS NOT NULL OR state_count = 0)"
    )
    return _parse_with_requested_type(
        matched_df.select(*requests_df.columns, "state.saved_at", "state.doc")
    )


def _parse_with_requested_type(
    df: DataFrame, fields: Mapping[str, Field] | None = None
) -> DataFrame:
    parsed_df = parse_headers(df.withColumnRenamed("record_type", "_requested"), fields)
    return parsed_df.withColumnsRenamed(
        {"record_type": "own_type", "_requested": "record_type"}
    )
