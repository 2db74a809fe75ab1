"""DuckDB SQL equivalents of the plans in :mod:`millpond.plans.operating`."""

from millpond.plans.ingestion_sql import CENTRE_EVENTS
from millpond.plans.shared_sql import TABLE_NAME, SHARED_CTES, count_if

RESUME_AFTER_CRASH = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, month, supervisor_id, last_batch FROM lake WHERE topic = 'form-sql'"""

REPLAY_AFTER_RESET = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, month, earlier.supervisor_id AS first_supervisor_id, lake.supervisor_id
    FROM lake LEFT JOIN wide_before earlier USING (location_id) WHERE topic = 'case-sql'"""

SPLIT_BY_TYPE = f"""{SHARED_CTES},
    dealt AS (
        SELECT topic, raw_type AS record_type, ((row_number() OVER (ORDER BY raw_type) - 1) % 2)::INT AS instance_no
        FROM (SELECT DISTINCT * FROM allowed_types WHERE topic = 'case-sql'))
    SELECT tenant, record_type, _id, month, supervisor_id, instance_no
    FROM lake JOIN dealt USING (topic, record_type)"""

CATCH_UP_NEW_TYPES = f"""{SHARED_CTES},
    new_route AS (
        SELECT DISTINCT topic, tenant, record_type, {TABLE_NAME} AS table_name FROM notice
        WHERE topic = 'case-sql' AND NOT allowed AND tenant IN (SELECT tenant FROM allowed_tenants)),
    listed_route AS (
        SELECT topic, raw_type AS record_type, unnest((SELECT list(tenant) FROM allowed_tenants)) AS tenant
        FROM allowed_types WHERE topic = 'case-sql'),
    loaded AS (
        SELECT topic, tenant, record_type, _id FROM notice JOIN record USING (topic, tenant, _id) WHERE complete
        GROUP BY ALL HAVING max(if(is_deletion, '', batch)) > max(if(is_deletion, batch, '')))
    SELECT tenant, record_type, table_name,
           CASE WHEN regexp_matches(table_name, '[^a-z0-9_]') THEN 'bad_name'
                WHEN count(*) OVER (PARTITION BY table_name) > 1 OR is_taken THEN 'name_clash'
                ELSE 'loaded' END AS status,
           if(status = 'loaded', found, NULL) AS row_count
    FROM (SELECT tenant, record_type, table_name, count(_id) AS found,
                 table_name IN (SELECT {TABLE_NAME} FROM listed_route) AS is_taken
          FROM new_route LEFT JOIN loaded USING (topic, tenant, record_type)
          GROUP BY tenant, record_type, table_name)"""

LIVE_SERVICE = f"""{SHARED_CTES}, {CENTRE_EVENTS},
    any_event AS (
        SELECT topic, msg_partition, msg_offset, tenant, record_type, _id, is_deletion, month, supervisor_id
        FROM accepted JOIN placed USING (topic, tenant, _id) WHERE complete
        UNION ALL
        SELECT topic, msg_partition, msg_offset, tenant, record_type, _id, is_deletion, NULL, supervisor_id
        FROM centre_event JOIN wide ON location_id = _id),
    pace AS (
        SELECT topic, max(batch_no) + 1 AS batch_count, least(count(*), 500) AS largest_batch
        FROM numbered GROUP BY topic)
    SELECT topic, tenant, record_type, _id, month, supervisor_id, batch_count, largest_batch
    FROM any_event JOIN numbered USING (topic, msg_partition, msg_offset) JOIN pace USING (topic)
    GROUP BY ALL HAVING max(if(is_deletion, -1, batch_no)) > max(if(is_deletion, batch_no, -1))"""

READ_BY_NAME_AFTER_EACH_BATCH = f"""{SHARED_CTES}, {CENTRE_EVENTS},
    any_event AS (
        SELECT topic, tenant, record_type, _id, batch AS since, is_deletion, [month, supervisor_id] AS folder
        FROM accepted JOIN placed USING (topic, tenant, _id) WHERE complete
        UNION ALL
        SELECT topic, tenant, record_type, _id, batch, is_deletion, [supervisor_id]
        FROM centre_event JOIN wide ON location_id = _id),
    written AS (
        SELECT topic, tenant, record_type, batch, {TABLE_NAME} AS table_name, _id, folder,
               max(if(is_deletion, '', since)) > max(if(is_deletion, since, '')) AS stays
        FROM any_event JOIN (SELECT DISTINCT topic, batch FROM accepted) USING (topic) WHERE since <= batch
        GROUP BY ALL HAVING NOT bool_and(is_deletion))
    SELECT topic, tenant, record_type, batch, table_name,
           if(table_name ~ '[a-z0-9_]+', {count_if("stays")}, NULL) AS row_count,
           if(table_name ~ '[a-z0-9_]+', count(DISTINCT folder) FILTER (WHERE stays), NULL) AS partition_count
    FROM written GROUP BY topic, tenant, record_type, batch, table_name"""

RETRY_QUARANTINED = f"""{SHARED_CTES},
    quarantined AS (
        SELECT topic, tenant, record_type, _id, max(batch) FILTER (WHERE NOT complete) AS failed_in,
               max(batch) FILTER (WHERE complete) AS merged_in
        FROM attempt GROUP BY ALL HAVING failed_in IS NOT NULL),
    retried AS (
        SELECT topic, tenant, record_type, _id, failed_in,
               CASE WHEN d.deleted_in >= failed_in OR merged_in > failed_in THEN 'superseded'
                    WHEN r.doc IS NULL THEN 'gone' WHEN r.complete THEN 'loaded' ELSE 'incomplete' END AS outcome,
               if(outcome = 'loaded', r.month, t.month) AS month,
               if(outcome = 'loaded', r.location_id, t.location_id) AS location_id
        FROM quarantined LEFT JOIN deletion d USING (topic, tenant, record_type, _id)
        LEFT JOIN lake_then t USING (topic, tenant, record_type, _id) LEFT JOIN record r USING (topic, tenant, _id))
    SELECT topic, tenant, record_type, _id, failed_in AS batch, outcome, month IS NOT NULL AS in_table, month,
           supervisor_id
    FROM retried LEFT JOIN wide USING (location_id)"""

MAINTAIN_WHILE_INGESTING = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, month, supervisor_id FROM lake WHERE topic = 'case-sql'"""
