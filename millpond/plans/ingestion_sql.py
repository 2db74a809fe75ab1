"""DuckDB SQL equivalents of the plans in :mod:`millpond.plans.ingestion`."""

from millpond.plans.shared_sql import (
    LEVEL_DETAILS,
    LEVEL_IDS,
    LEVEL_IDS_AND_NAMES,
    TABLE_NAME,
    SHARED_CTES,
    json_boolean,
    count_if,
    json_string,
)


def _json_string_columns(*paths: str) -> str:
    return ", ".join(
        f"{json_string('doc', path)} AS {path.replace('.', '__')}" for path in paths
    )


INGEST_CASES = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, {TABLE_NAME} AS table_name, month, {LEVEL_IDS},
           {_json_string_columns("name")}, {json_boolean("doc", "closed")} AS closed,
           {_json_string_columns("properties.village", "properties.phone", "properties.risk_level")},
           {_json_string_columns("properties.address.lane", "properties.notes")}
    FROM lake WHERE topic = 'case-sql'"""

INGEST_FORMS = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, {TABLE_NAME} AS table_name, own_type AS type, month, {LEVEL_IDS},
           {_json_string_columns("form.case.case_id", "form.visit.outcome", "form.meta.network", "form.paper_ref", "form.remarks")},
           {json_boolean("doc", "form.consent")} AS form__consent
    FROM lake WHERE topic = 'form-sql'"""

# Map location notices to centre-level events: upserts fan out to descendant centres, while deletes do not cascade.
CENTRE_EVENTS = """
    centre_event AS (
        SELECT a.* REPLACE (location_id AS _id) FROM accepted a JOIN centre_chain ON ancestor_id = _id
        WHERE topic = 'location' AND NOT is_deletion
        UNION ALL SELECT * FROM accepted WHERE topic = 'location' AND is_deletion)"""

_IS_LIVE = "max(if(is_deletion, '', batch)) > max(if(is_deletion, batch, ''))"

INGEST_LOCATIONS = f"""{SHARED_CTES}, {CENTRE_EVENTS}
    SELECT tenant, record_type, _id, {LEVEL_DETAILS}
    FROM (SELECT tenant, record_type, _id FROM centre_event GROUP BY ALL HAVING {_IS_LIVE})
    JOIN wide ON location_id = _id"""

INGEST_ALL_TOPICS = f"""{SHARED_CTES}, {CENTRE_EVENTS},
    any_event AS (
        SELECT tenant, topic, record_type, _id, batch, is_deletion, [month, supervisor_id] AS folder
        FROM accepted JOIN placed USING (topic, tenant, _id) WHERE complete
        UNION ALL
        SELECT tenant, topic, record_type, _id, batch, is_deletion, [supervisor_id]
        FROM centre_event JOIN wide ON location_id = _id),
    written AS (
        SELECT tenant, topic, record_type, _id, folder, {_IS_LIVE} AS stays FROM any_event
        GROUP BY ALL HAVING NOT bool_and(is_deletion))
    SELECT tenant, topic, record_type, {TABLE_NAME} AS table_name,
           tenant || '/' || topic || '/' || record_type AS table_path,
           if(topic = 'location', 'supervisor_id', 'month,supervisor_id') AS partition_columns,
           {count_if("stays")} AS row_count, count(DISTINCT folder) FILTER (WHERE stays) AS partition_count
    FROM written GROUP BY ALL"""

INGEST_BY_OWNER = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, nullif({json_string("doc", "owner_id")}, '') AS owner_id, {_json_string_columns("modified_on")},
           month, supervisor_id, coalesce({json_string("doc", "properties.phone")} <> '', false) AS has_phone,
           right({json_string("doc", "properties.phone")}, 4) AS properties__phone
    FROM lake_then LEFT JOIN wide USING (location_id) WHERE topic = 'case-sql'"""

_PRESERVED_FIELDS = ", ".join(
    f"any_value(content) FILTER (WHERE v.column_name = '{name}') AS {name}"
    for name in (
        "name",
        "properties__phone",
        "properties__ration_card",
        "properties__risk_level",
    )
)

# Treat the export as batch '0'. Each value comes from the row's latest write in a batch that included the column.
INGEST_INTO_EXISTING_TABLES = f"""{SHARED_CTES},
    any_write AS (
        SELECT topic, tenant, own_type AS record_type, _id, '0' AS batch, is_dumped, month, location_id
        FROM any_record WHERE is_dumped AND listed AND complete
        UNION
        SELECT topic, tenant, record_type, _id, batch, is_dumped, month, location_id
        FROM accepted JOIN record USING (topic, tenant, _id) WHERE topic = 'case-sql' AND NOT is_deletion AND complete),
    batch_column AS (
        SELECT DISTINCT w.tenant, w.record_type, batch, column_name
        FROM any_write w JOIN any_cell USING (is_dumped, topic, _id)),
    lasting_write AS (
        SELECT * FROM any_write LEFT JOIN deletion USING (topic, tenant, record_type, _id)
        WHERE batch > coalesce(deleted_in, '')),
    supplier_of AS (
        SELECT topic, tenant, record_type, _id, column_name, arg_max(is_dumped, batch) AS is_dumped
        FROM lasting_write JOIN batch_column USING (tenant, record_type, batch) GROUP BY ALL),
    kept_field AS (
        SELECT v.tenant, v.record_type, _id, {_PRESERVED_FIELDS}
        FROM supplier_of v JOIN any_cell USING (is_dumped, topic, _id, column_name) WHERE kind = 'string' GROUP BY ALL)
    SELECT tenant, record_type, _id, NOT is_dumped AS refreshed, month, supervisor_id,
           name, properties__phone, properties__ration_card, properties__risk_level
    FROM lasting_write LEFT JOIN wide USING (location_id) LEFT JOIN kept_field USING (tenant, record_type, _id)
    QUALIFY batch = max(batch) OVER (PARTITION BY tenant, record_type, _id)"""

INGEST_WITH_CUSTOM_STEPS = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, month, supervisor_id,
           nullif(trim(lower({json_string("doc", "form.visit.outcome")}), ' '), '') AS outcome,
           coalesce(outcome IN ('referred', 'absent'), false) AS needs_follow_up
    FROM lake WHERE topic = 'form-sql' AND {json_string("doc", "doc_type")} = 'FormRecord' AND supervisor_id IS NOT NULL"""

REFRESH_CENTRES = f"""{SHARED_CTES}, {CENTRE_EVENTS}
    SELECT _id, true AS refreshed, {LEVEL_IDS_AND_NAMES}
    FROM (SELECT _id FROM centre_event GROUP BY _id HAVING {_IS_LIVE}) JOIN wide ON location_id = _id
    UNION ALL
    SELECT location_id, false, {LEVEL_IDS_AND_NAMES} FROM locations_before JOIN wide_before USING (location_id)
    WHERE location_type = 'flwc' AND location_id NOT IN (SELECT _id FROM centre_event)"""

BACKFILL = f"""{SHARED_CTES}
    SELECT topic, _id, tenant, own_type AS record_type, {TABLE_NAME} AS table_name, month, {LEVEL_IDS}
    FROM placed WHERE listed AND complete AND NOT flagged"""

RESYNC_EXPORTED_CASES = f"""{SHARED_CTES}
    SELECT tenant, record_type, {count_if("was_stored")} AS rows_before, {count_if("NOT was_stored")} AS added,
           {count_if("NOT is_stored")} AS removed, {count_if("is_stored")} AS rows_after,
           {count_if("was_stored AND is_stored AND has_changed")} AS updated
    FROM (
        SELECT tenant, own_type AS record_type, bool_or(is_dumped AND complete) AS was_stored,
               bool_or(NOT is_dumped AND NOT flagged AND complete) AS is_stored, count(DISTINCT doc) > 1 AS has_changed
        FROM any_record WHERE topic = 'case-sql' AND listed GROUP BY tenant, own_type, _id)
    WHERE was_stored OR is_stored GROUP BY tenant, record_type"""

BATCH_METRICS = f"""{SHARED_CTES}
    SELECT *, (sum(if(rows_written > 0, upsert_ids, 0)) OVER (PARTITION BY topic, batch))::BIGINT AS batch_total
    FROM (
        SELECT topic, batch, tenant, record_type,
               {count_if("NOT is_deletion")} AS upsert_ids, {count_if("is_deletion")} AS delete_ids,
               count(DISTINCT _id) FILTER (WHERE complete AND NOT is_deletion) AS rows_written
        FROM accepted LEFT JOIN record USING (topic, tenant, _id)
        WHERE topic IN ('case-sql', 'form-sql') GROUP BY ALL)"""
