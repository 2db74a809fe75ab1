"""DuckDB SQL equivalents of the reports in :mod:`millpond.plans.reports`."""

from millpond.plans.shared_sql import SHARED_CTES, count_if, json_string

LOCATION_TOTALS = f"""{SHARED_CTES}
    SELECT ancestor_id AS location_id, month, level AS location_type, {count_if("topic = 'case-sql'")} AS case_count,
           {count_if("topic = 'form-sql'")} AS form_count, count(DISTINCT author_id) AS author_count
    FROM record LEFT JOIN chain USING (location_id) WHERE complete GROUP BY ancestor_id, month, level"""

PARTITION_PROFILE = f"""{SHARED_CTES}
    SELECT topic, tenant, own_type AS record_type, sum(n)::BIGINT AS row_count, count(*) AS partition_count,
           max(n) AS largest_rows, median(n) AS median_rows, {count_if("n = 1")} AS single_row_partitions,
           sum(if(supervisor_id IS NULL, n, 0))::BIGINT AS unplaced_rows
    FROM (SELECT topic, tenant, own_type, month, supervisor_id, count(*) AS n
          FROM placed WHERE listed AND complete GROUP BY ALL)
    GROUP BY ALL"""

SUPERVISOR_ACTIVITY = f"""{SHARED_CTES}
    SELECT tenant, supervisor_id, month, count(*) AS form_count, count(DISTINCT author_id) AS author_count,
           count(DISTINCT flwc_id) AS centre_count, {count_if("saved_at > record_time + INTERVAL 24 HOUR")} AS late_count,
           median(CASE WHEN json_type(doc, '$.form.visit.minutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN json_extract_string(doc, '$.form.visit.minutes')::DOUBLE END) AS median_minutes
    FROM placed WHERE topic = 'form-sql' AND listed AND complete AND NOT flagged GROUP BY ALL"""

SILENT_CENTRES = f"""{SHARED_CTES}
    SELECT l.location_id, l.tenant, w.supervisor_id, count(f._id) AS form_count, max(saved_at) AS last_received_at,
           (SELECT count(*) FROM field_users u WHERE u.location_id = l.location_id AND is_active) AS active_users
    FROM locations l JOIN wide w USING (location_id)
    LEFT JOIN (SELECT * FROM placed WHERE topic = 'form-sql') f ON f.flwc_id = l.location_id
    WHERE location_type = 'flwc' AND NOT is_archived
    GROUP BY l.location_id, l.tenant, w.supervisor_id
    HAVING coalesce(max(saved_at) + INTERVAL 720 HOUR <= (SELECT max(received_at) FROM form_docs), true)"""

CASE_FORM_SUMMARY = f"""{SHARED_CTES},
    filed AS (
        SELECT *, {json_string("doc", "form.case.case_id")} AS case_id, {json_string("doc", "form.visit.outcome")} AS outcome
        FROM record WHERE topic = 'form-sql' AND NOT flagged)
    SELECT case_id, tenant, count(_id) AS form_count, min(saved_at) AS first_received_at,
           max(saved_at) AS last_received_at, last(_id ORDER BY saved_at, _id) AS last_form_id,
           last(outcome ORDER BY saved_at, _id) AS last_outcome
    FROM case_docs LEFT JOIN filed USING (case_id, tenant) GROUP BY ALL"""

SUPPLY_ENTRIES = f"""{SHARED_CTES},
    supplied AS (
        SELECT *, CASE json_type(doc, '$.form.supplies') WHEN 'OBJECT' THEN [json_extract(doc, '$.form.supplies')]
                       WHEN 'ARRAY' THEN json_extract(doc, '$.form.supplies[*]') END AS entries
        FROM placed WHERE topic = 'form-sql')
    SELECT _id AS form_id, entry_no, tenant, supervisor_id, {json_string("entry", "item")} AS item,
           CASE WHEN json_type(entry, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(entry, '$.quantity') AS BIGINT) END AS quantity
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no FROM supplied)"""

CASE_ROOTS = f"""
    WITH RECURSIVE
    linked AS (
        SELECT case_id, tenant, {json_string("doc", "type")} AS case_type,
               [{json_string("entry", "referenced_id")} FOR entry IN json_extract(doc, '$.indices[*]')
                IF {json_string("entry", "identifier")} = 'parent'][1] AS parent_id
        FROM case_docs),
    walk AS (
        SELECT *, [case_id] AS ids, false AS looped FROM linked
        UNION ALL
        SELECT w.case_id, w.tenant, p.case_type, p.parent_id, list_append(ids, p.case_id), list_contains(ids, p.case_id)
        FROM walk w JOIN linked p ON p.tenant = w.tenant AND p.case_id = w.parent_id WHERE NOT looped)
    SELECT case_id, tenant,
           CASE WHEN looped THEN 'loop' WHEN parent_id IS NULL THEN 'root' ELSE 'unknown_parent' END AS ending,
           if(looped, NULL, ids[-1]) AS root_id, if(looped, NULL, case_type) AS root_type,
           if(looped, NULL, len(ids) - 1)::INT AS depth
    FROM walk QUALIFY len(ids) = max(len(ids)) OVER (PARTITION BY case_id)"""
