"""Jobs that analyze the archived change feed: parsing, data quality checks, routing and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.naming import TABLE_NAME, TABLE_PATH
from millpond.functions.sql import exprs
from millpond.functions.times import month_label
from millpond.model import DOCUMENT_TOPICS, MESSAGES_PER_BATCH, TOPICS
from millpond.operators import narrowing, notices, records
from millpond.operators.ordered import summarize_sequence_gaps
from millpond.plans.workspace import Workspace


def parsed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message that contains a well-formed notice into typed columns."""
    columns = (
        "msg_time",
        "tenant",
        "raw_type",
        "_id AS document_id",
        "is_deletion",
        "published_at",
    )
    return notices.deduplicate_messages(
        notices.parse_valid_notices(Workspace(spark, data_dir).inputs.messages()),
        *columns,
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be decoded, and return them with their rejection reason and text."""
    workspace = Workspace(spark, data_dir)
    workspace.lake.rejected_messages.add(
        notices.get_malformed_messages(notices.decode(workspace.inputs.messages()))
    )
    return workspace.lake.rejected_messages.read()


def accepted_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages accepted for ingestion, each labeled as an upsert or a delete."""
    action_expr = "IF(is_deletion, 'delete', 'upsert') AS action"
    return notices.deduplicate_messages(
        Workspace(spark, data_dir).accepted(),
        "tenant",
        "record_type",
        "_id",
        action_expr,
    )


def dropped_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize messages dropped by the allow lists. A ``near_miss`` matches except for case or surrounding spaces."""
    workspace = Workspace(spark, data_dir)
    route_key = ("topic", "tenant", "raw_type")
    dropped_df = notices.parse_valid_notices(workspace.inputs.messages()).filter(
        f"NOT {workspace.allowed.condition}"
    )
    agg_exprs = exprs(
        f"IF({workspace.allowed.tenant_condition}, 'type', 'tenant') AS reason",
        "count(*) AS message_count",
        "count(DISTINCT _id) AS record_count",
        "min(msg_time) AS first_seen",
        "max(msg_time) AS last_seen",
        f"{workspace.allowed.lenient_condition} AS near_miss",
    )
    return (
        notices.deduplicate_messages(dropped_df, *route_key, "_id", "msg_time")
        .groupBy(*route_key)
        .agg(*agg_exprs)
    )


def table_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table name, path and number of name collisions for each tenant and type in the feed."""
    workspace = Workspace(spark, data_dir)
    routes_df = notices.parse_valid_notices(workspace.inputs.messages(*TOPICS)).select(
        "topic", "tenant", "raw_type", "record_type"
    )
    return routes_df.distinct().selectExpr(
        "*",
        f"{TABLE_NAME} AS table_name",
        f"{TABLE_PATH} AS table_path",
        f"{workspace.allowed.condition} AS allowed",
        f"count(*) OVER (PARTITION BY {TABLE_NAME}) - 1 AS clash_count",
    )


def net_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's net action per monthly batch. ``order_conflict`` flags a delete overriding a later upsert."""
    group_cols = ("topic", "batch", "tenant", "record_type", "_id")
    accepted_df = (
        Workspace(spark, data_dir)
        .accepted()
        .selectExpr("*", f"{month_label('msg_time')} AS batch")
    )
    return notices.aggregate_net_actions(accepted_df, group_cols).selectExpr(
        *group_cols,
        "upsert_count",
        "delete_count",
        "IF(delete_count > 0, 'delete', 'upsert') AS action",
        "notice.msg_time AS last_time",
        "delete_count > 0 AND NOT notice.is_deletion AS order_conflict",
    )


def rate_limited_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the workload of each batch if the backlog were consumed at the default limit of messages per batch."""
    workspace = Workspace(spark, data_dir)
    is_accepted = f"reason IS NULL AND {workspace.allowed.condition}"
    target_expr = f"IF({is_accepted}, struct(struct(tenant, record_type) AS route, _id), NULL) AS target"
    messages_df = workspace.scratch.save(
        notices.deduplicate_messages(
            notices.decode(workspace.inputs.messages()), "msg_time", target_expr
        )
    )
    # Batch size is bounded, so it is safe to use collect_set on the targets.
    agg_exprs = exprs(
        "count(*) AS message_count",
        "min(msg_time) AS first_time",
        "max(msg_time) AS last_time",
        "count(target) AS accepted_count",
        "bigint(size(collect_set(target.route))) AS table_count",
        "bigint(size(collect_set(target))) AS record_count",
    )
    batched_df = notices.with_batch_numbers(
        messages_df, MESSAGES_PER_BATCH, workspace.scratch
    )
    return batched_df.groupBy("topic", "batch_no").agg(*agg_exprs)


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered and missing offsets for each broker partition, and the offset to resume from."""
    messages_df = Workspace(spark, data_dir).inputs.table("change_feed")
    return summarize_sequence_gaps(
        messages_df, ["topic", "msg_partition"], "msg_offset"
    ).selectExpr(
        "topic",
        "msg_partition",
        "distinct_count AS message_count",
        "row_count - distinct_count AS redelivered_rows",
        "lowest AS first_offset",
        "highest + 1 AS next_offset",
        "gap_count",
        "highest + 1 - lowest - distinct_count AS missing_offsets",
        "longest_gap",
    )


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upserted ID's current document, or why it has none. Documents are never returned across tenants."""
    workspace = Workspace(spark, data_dir)
    requests_df = (
        workspace.accepted(*DOCUMENT_TOPICS)
        .filter("NOT is_deletion")
        .select("topic", "tenant", "_id")
        .distinct()
    )
    requests_df, metrics = workspace.scratch.save_measured(
        requests_df, ["count(*) AS rows"]
    )
    store_df = narrowing.build_pushdown_filter(requests_df, metrics["rows"])(
        workspace.inputs.records()
    ).withColumnRenamed("tenant", "owner")
    return requests_df.join(store_df, ["topic", "_id"], "left").selectExpr(
        "topic",
        "tenant",
        "_id",
        "CASE WHEN owner IS NULL THEN 'missing' WHEN owner = tenant THEN 'found' ELSE 'other_tenant' END AS status",
        "IF(owner = tenant, saved_at, NULL) AS saved_at",
        "IF(owner = tenant, doc, NULL) AS doc",
    )


def misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose notice type differs from their document type, routing them to the wrong table or to two."""
    workspace = Workspace(spark, data_dir)
    record_key = ("topic", "tenant", "_id")
    upserts_df = notices.deduplicate_messages(
        workspace.accepted(*DOCUMENT_TOPICS).filter("NOT is_deletion"),
        *record_key,
        "record_type",
    )
    # Only allow-listed types are accepted, so each record's map of types stays small.
    type_counts_df = (
        upserts_df.groupBy(*record_key, "record_type")
        .count()
        .groupBy(*record_key)
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(record_type, count))) AS announced"
            )
        )
    )
    return (
        records.with_record_type(workspace.inputs.records())
        .selectExpr(*record_key, "record_type AS own_type")
        .join(type_counts_df, list(record_key))
        .selectExpr("*", "explode(announced) AS (record_type, message_count)")
        .filter("NOT (record_type <=> own_type)")
        .selectExpr(
            "topic",
            "tenant",
            "record_type",
            "_id",
            "own_type",
            "message_count",
            "map_contains_key(announced, own_type) IS TRUE AS also_in_own_table",
        )
    )


def unannounced_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records saved after their latest upsert notice arrived. They must be republished to be up to date."""
    workspace = Workspace(spark, data_dir)
    record_key = ["topic", "tenant", "_id"]
    upserts_df = workspace.accepted(*DOCUMENT_TOPICS).filter("NOT is_deletion")
    latest_upserts_df = upserts_df.groupBy(*record_key).agg(
        *exprs("max(msg_time) AS announced_at")
    )
    joined_df = workspace.inputs.records().join(latest_upserts_df, record_key)
    return joined_df.filter("saved_at > announced_at").select(
        *record_key, "announced_at", "saved_at"
    )


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a lake loaded in monthly batches against the record stores, and classify each mismatched row."""
    workspace = Workspace(spark, data_dir)
    comparison_df = (
        records.parse_headers(
            workspace.inputs.records().filter(workspace.allowed.tenant_condition)
        )
        .join(
            _get_announced_types(workspace.accepted(*DOCUMENT_TOPICS)),
            ["topic", "tenant", "_id"],
            "left",
        )
        .selectExpr(
            "*",
            f"IF({records.IS_COMPLETE}, coalesce(surviving_as, array()), array()) AS in_lake",
            f"IF({workspace.allowed.condition} AND NOT is_flagged, array(record_type), array()) AS in_source",
        )
    )
    mismatch_expr = "explode(concat(array_except(in_lake, in_source), array_except(in_source, in_lake))) AS table_type"
    return comparison_df.selectExpr("*", mismatch_expr).selectExpr(
        "topic",
        "tenant",
        "table_type AS record_type",
        "_id",
        "IF(array_contains(in_lake, table_type), 'lake_only', 'source_only') AS side",
        f"""CASE WHEN array_contains(in_lake, table_type) THEN IF(is_flagged, 'flagged_deleted', 'wrong_table')
                 WHEN NOT {records.IS_COMPLETE} THEN 'incomplete'
                 WHEN array_contains(announced_as, table_type) THEN 'deleted_by_feed'
                 ELSE 'never_announced' END AS finding""",
    )


def _get_announced_types(accepted_df: DataFrame) -> DataFrame:
    """Return the allowed types each record was upserted under, and those not deleted in the same or a later batch."""
    batch_expr = month_label("msg_time")
    last_batch_exprs = exprs(
        f"max(IF(is_deletion, NULL, {batch_expr})) AS upserted",
        f"max(IF(is_deletion, {batch_expr}, '')) AS deleted",
    )
    type_exprs = exprs(
        "collect_list(IF(upserted IS NULL, NULL, record_type)) AS announced_as",
        "collect_list(IF(upserted > deleted, record_type, NULL)) AS surviving_as",
    )
    record_key = ("topic", "tenant", "_id")
    return (
        accepted_df.groupBy(*record_key, "record_type")
        .agg(*last_batch_exprs)
        .groupBy(*record_key)
        .agg(*type_exprs)
    )
