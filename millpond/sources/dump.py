"""Parsing for JSON Lines case exports. Rows have a ``line_no`` and ``line_text``, and may be malformed or stale."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millpond.functions.json_fields import Field, extract_validated_json_fields
from millpond.functions.sql import exprs
from millpond.model import CASE_TOPIC

_IDENTITY_FIELDS = {
    "_id": Field("_id"),
    "tenant": Field("domain"),
    "record_type": Field("type"),
}

_REJECT_REASON = """
    CASE WHEN trim(line_text) = '' THEN 'blank'
         WHEN is_object IS NOT TRUE THEN 'not_object'
         WHEN _id IS NULL THEN 'bad_id'
         WHEN tenant IS NULL THEN 'bad_domain'
         WHEN record_type IS NULL THEN 'bad_type' END"""


def parse_lines(
    lines_df: DataFrame, extra_fields: Mapping[str, Field] | None = None
) -> DataFrame:
    """Extract ``_id``, ``tenant``, ``record_type`` and any extra fields, with a reject ``reason`` for invalid lines."""
    parsed_df = extract_validated_json_fields(
        lines_df, "line_text", {**_IDENTITY_FIELDS, **(extra_fields or {})}
    )
    return parsed_df.selectExpr("*", f"{_REJECT_REASON} AS reason").drop("is_object")


def deduplicate_lines(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the last valid line per ``_id``, with its valid line count as ``copies``."""
    return (
        parsed_df.filter("reason IS NULL")
        .groupBy("_id")
        .agg(
            *exprs(
                f"max_by(struct({', '.join(columns)}), line_no) AS last",
                "count(*) AS copies",
            )
        )
        .selectExpr("_id", "last.*", "copies")
    )


def parse_dump_records(lines_df: DataFrame) -> DataFrame:
    """Parse the export into the record store schema: one row per case with ``topic``, ``tenant``, ``_id`` and ``doc``."""
    latest_df = deduplicate_lines(parse_lines(lines_df), "tenant", "line_text")
    return latest_df.selectExpr(
        f"'{CASE_TOPIC}' AS topic", "tenant", "_id", "line_text AS doc"
    )
