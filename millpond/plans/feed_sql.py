"""DuckDB SQL equivalents of the plans in :mod:`millpond.plans.feed`."""

from millpond.plans.shared_sql import FEED_ORDER_DESC, TABLE_NAME, SHARED_CTES, count_if

PARSED_NOTICES = f"""{SHARED_CTES}
    SELECT topic, msg_partition, msg_offset, msg_time, tenant, raw_type, _id AS document_id, is_deletion, published_at
    FROM notice"""

REJECTED_MESSAGES = f"""{SHARED_CTES}
    SELECT topic, msg_partition, msg_offset, msg_time,
           CASE WHEN coalesce(msg_value, '') = '' THEN 'no_payload' WHEN body IS NULL THEN 'not_object'
                WHEN tenant IS NULL THEN 'bad_domain' WHEN raw_type IS NULL THEN 'bad_type'
                WHEN _id IS NULL THEN 'bad_id' WHEN is_deletion IS NULL THEN 'bad_flag' END AS reason,
           msg_value
    FROM decoded WHERE reason IS NOT NULL"""

ACCEPTED_NOTICES = f"""{SHARED_CTES}
    SELECT topic, msg_partition, msg_offset, tenant, record_type, _id, if(is_deletion, 'delete', 'upsert') AS action
    FROM accepted"""

DROPPED_TYPES = f"""{SHARED_CTES},
    dropped AS (
        SELECT topic, tenant, raw_type, count(*) AS message_count, count(DISTINCT _id) AS record_count,
               min(msg_time) AS first_seen, max(msg_time) AS last_seen
        FROM notice WHERE NOT allowed GROUP BY ALL)
    SELECT topic, tenant, raw_type, if(tenant IN (SELECT tenant FROM allowed_tenants), 'type', 'tenant') AS reason,
           message_count, record_count, first_seen, last_seen,
           trim(lower(tenant), ' ') IN (SELECT trim(lower(tenant), ' ') FROM allowed_tenants)
               AND (topic = 'location' OR trim(lower(raw_type), ' ') IN (
                   SELECT trim(lower(t.raw_type), ' ') FROM allowed_types t WHERE t.topic = d.topic)) AS near_miss
    FROM dropped d"""

TABLE_ROUTES = f"""{SHARED_CTES}
    SELECT topic, tenant, raw_type, record_type, {TABLE_NAME} AS table_name,
           tenant || '/' || topic || '/' || record_type AS table_path, allowed,
           count(*) OVER (PARTITION BY {TABLE_NAME}) - 1 AS clash_count
    FROM (SELECT DISTINCT topic, tenant, raw_type, record_type, allowed FROM notice)
    WHERE topic IN ('case-sql', 'form-sql', 'location')"""

NET_ACTIONS = f"""{SHARED_CTES}
    SELECT topic, batch, tenant, record_type, _id,
           {count_if("NOT is_deletion")} AS upsert_count, {count_if("is_deletion")} AS delete_count,
           if(bool_or(is_deletion), 'delete', 'upsert') AS action, max(msg_time) AS last_time,
           bool_or(is_deletion) AND NOT first(is_deletion ORDER BY {FEED_ORDER_DESC}) AS order_conflict
    FROM accepted GROUP BY topic, batch, tenant, record_type, _id"""

RATE_LIMITED_BATCHES = f"""{SHARED_CTES}
    SELECT topic, batch_no, count(*) AS message_count, min(msg_time) AS first_time, max(msg_time) AS last_time,
           count(_id) AS accepted_count,
           count(DISTINCT [tenant, record_type]) FILTER (WHERE allowed) AS table_count,
           count(DISTINCT [tenant, record_type, _id]) FILTER (WHERE allowed) AS record_count
    FROM numbered LEFT JOIN accepted USING (topic, msg_partition, msg_offset, msg_time) GROUP BY ALL"""

OFFSET_AUDIT = f"""
    WITH gaps AS (
        SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS gap
        FROM change_feed)
    SELECT topic, msg_partition, count(DISTINCT msg_offset) AS message_count,
           count(*) - count(DISTINCT msg_offset) AS redelivered_rows,
           min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset, {count_if("gap > 0")} AS gap_count,
           sum(greatest(gap, 0))::BIGINT AS missing_offsets, max(greatest(gap, 0)) AS longest_gap
    FROM gaps GROUP BY topic, msg_partition"""

CURRENT_RECORDS = f"""{SHARED_CTES}
    SELECT DISTINCT topic, a.tenant, _id,
           CASE WHEN r.tenant = a.tenant THEN 'found' WHEN r.tenant <> a.tenant THEN 'other_tenant'
                ELSE 'missing' END AS status,
           if(status = 'found', r.saved_at, NULL) AS saved_at, if(status = 'found', r.doc, NULL) AS doc
    FROM accepted a LEFT JOIN record r USING (topic, _id)
    WHERE NOT is_deletion AND topic IN ('case-sql', 'form-sql')"""

MISROUTED_RECORDS = f"""{SHARED_CTES},
    announced AS (
        SELECT topic, tenant, record_type, _id, own_type, count(*) AS message_count
        FROM accepted JOIN record USING (topic, tenant, _id) WHERE NOT is_deletion GROUP BY ALL)
    SELECT *, bool_or(record_type IS NOT DISTINCT FROM own_type) OVER (PARTITION BY topic, tenant, _id)
                  AS also_in_own_table
    FROM announced QUALIFY record_type IS DISTINCT FROM own_type"""

UNANNOUNCED_CHANGES = f"""{SHARED_CTES}
    SELECT topic, tenant, _id, max(msg_time) AS announced_at, saved_at
    FROM accepted JOIN record USING (topic, tenant, _id) WHERE NOT is_deletion
    GROUP BY topic, tenant, _id, saved_at HAVING saved_at > announced_at"""

RECONCILIATION = f"""{SHARED_CTES},
    live AS (SELECT topic, tenant, own_type AS record_type, _id, complete FROM record WHERE listed AND NOT flagged),
    upserted AS (SELECT DISTINCT topic, tenant, record_type, _id, true AS announced FROM accepted WHERE NOT is_deletion)
    SELECT topic, tenant, record_type, _id, 'lake_only' AS side,
           if(flagged, 'flagged_deleted', 'wrong_table') AS finding
    FROM lake ANTI JOIN live USING (topic, tenant, record_type, _id)
    UNION ALL
    SELECT topic, tenant, record_type, _id, 'source_only',
           CASE WHEN NOT complete THEN 'incomplete' WHEN announced THEN 'deleted_by_feed' ELSE 'never_announced' END
    FROM (SELECT * FROM live ANTI JOIN lake USING (topic, tenant, record_type, _id))
    LEFT JOIN upserted USING (topic, tenant, record_type, _id)"""
