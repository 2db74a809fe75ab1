"""DuckDB SQL equivalents of the jobs in :mod:`millpond.plans.streams`."""

from millpond.plans.shared_sql import SHARED_CTES, json_boolean, count_if, json_string

INGEST_IN_FEED_ORDER = f"""{SHARED_CTES}
    SELECT topic, tenant, record_type, _id, msg_time, msg_partition, msg_offset, month, supervisor_id
    FROM last_notice JOIN placed USING (topic, tenant, _id) WHERE complete AND NOT is_deletion"""

INGEST_WITH_CHECKED_DELETES = f"""{SHARED_CTES}
    SELECT topic, tenant, record_type, _id, verdict, verdict = 'kept' AS in_table,
           {count_if("is_deletion AND verdict = 'kept'")} AS refused_deletes
    FROM (
        SELECT topic, tenant, record_type, _id, is_deletion,
               CASE WHEN doc IS NULL THEN 'gone' WHEN flagged THEN 'flagged' WHEN NOT complete THEN 'incomplete'
                    ELSE 'kept' END AS verdict
        FROM accepted LEFT JOIN record USING (topic, tenant, _id) WHERE topic IN ('case-sql', 'form-sql'))
    GROUP BY ALL"""

LATEST_REVISIONS = """
    SELECT case_id, revision_no, tenant, case_type, arrived_at, owner_id, is_closed, details.contact.phone AS phone
    FROM case_revisions QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY revision_no DESC) = 1"""

HOURLY_COUNTS = f"""{SHARED_CTES}
    SELECT topic, tenant, date_trunc('hour', coalesce(published_at, msg_time)) AS hour_start,
           {count_if("NOT is_deletion")} AS upsert_count, {count_if("is_deletion")} AS delete_count,
           {count_if("msg_time > published_at + INTERVAL 1 HOUR")} AS late_count
    FROM notice GROUP BY ALL"""

SUPERVISOR_TOTALS = f"""{SHARED_CTES}
    SELECT tenant, record_type, supervisor_id, count(*) AS case_count,
           count(*) - {count_if(json_boolean("doc", "closed"))} AS open_count
    FROM last_notice JOIN placed USING (topic, tenant, _id)
    WHERE topic = 'case-sql' AND complete AND NOT is_deletion GROUP BY ALL"""

FORM_CASE_MATCHES = f"""{SHARED_CTES},
    filed AS (
        SELECT msg_partition, msg_offset, msg_time, tenant, _id AS form_id,
               {json_string("doc", "form.case.case_id")} AS case_id
        FROM accepted JOIN record USING (topic, tenant, _id) WHERE topic = 'form-sql' AND NOT is_deletion)
    SELECT f.*, count(n.msg_time) > 0 AS matched, min(n.msg_time) AS first_match_time
    FROM filed f LEFT JOIN (SELECT * FROM notice WHERE topic = 'case-sql') n
      ON n.tenant = f.tenant AND n._id = f.case_id
     AND n.msg_time BETWEEN f.msg_time - INTERVAL 10 MINUTE AND f.msg_time + INTERVAL 10 MINUTE
    WHERE f.case_id IS NOT NULL GROUP BY ALL"""
