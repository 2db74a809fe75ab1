"""Shared DuckDB common table expressions (CTEs) that model the domain over the input tables.

The ``*_sql`` modules use them to express each job's result as a single query, with no streams, table writes or merges.
"""

from millpond.session import DEFAULT_CASE_DOC_TYPE, DEFAULT_NAMESPACE_PREFIX

_LEVELS = ("state", "district", "block", "supervisor", "flwc")
_DETAILS = {
    "id": "ancestor_id",
    "name": "location_name",
    "site_code": "site_code",
    "latitude": "latitude",
    "longitude": "longitude",
    "is_archived": "is_archived",
}

LEVEL_IDS = ", ".join(f"{level}_id" for level in _LEVELS)
LEVEL_IDS_AND_NAMES = ", ".join(f"{level}_id, {level}_name" for level in _LEVELS)
LEVEL_DETAILS = ", ".join(
    f"{level}_{detail}" for level in _LEVELS for detail in _DETAILS
)


def json_string(doc: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, or NULL for any other type."""
    return f"(CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END)"


def json_boolean(doc: str, path: str) -> str:
    """Return SQL that extracts the boolean at a JSON path, or NULL for any other type."""
    return f"(CASE WHEN json_type({doc}, '$.{path}') = 'BOOLEAN' THEN json_extract({doc}, '$.{path}')::BOOLEAN END)"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, yielding NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}Z"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST(rtrim({text}, 'Z') AS TIMESTAMP) END)"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def _json_object_or_null(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]') THEN {text} END)"


def _build_hierarchy_ctes(table: str, suffix: str) -> str:
    """Build the location hierarchy CTEs.

    ``chain`` lists each location's ancestors, ``closest`` keeps the nearest one per level, ``wide`` pivots the levels
    into columns, and ``placed`` joins the level IDs onto the records.
    """
    pivot_columns = ", ".join(
        f"any_value({source_column}) FILTER (WHERE level = '{level}') AS {level}_{detail}"
        for level in _LEVELS
        for detail, source_column in _DETAILS.items()
    )
    return f"""
    walk{suffix} AS (
        SELECT location_id, [location_id] AS ids, parent_id FROM {table}
        UNION ALL
        SELECT w.location_id, list_append(w.ids, p.location_id), p.parent_id
        FROM walk{suffix} w JOIN {table} p ON p.location_id = w.parent_id
        WHERE NOT list_contains(w.ids, p.location_id)),
    chain{suffix} AS (
        SELECT w.location_id, a.location_id AS ancestor_id, a.location_type AS level, (len(ids) - 1)::INT AS distance,
               a.* EXCLUDE (location_id, location_type)
        FROM walk{suffix} w JOIN {table} a ON a.location_id = ids[-1]),
    closest{suffix} AS (
        SELECT * FROM chain{suffix} QUALIFY distance = min(distance) OVER (PARTITION BY location_id, level)),
    wide{suffix} AS (SELECT location_id, {pivot_columns} FROM closest{suffix} GROUP BY location_id),
    placed{suffix} AS (SELECT r.*, {LEVEL_IDS} FROM record r LEFT JOIN wide{suffix} USING (location_id))"""


RECORD_TYPE = f"CASE WHEN topic = 'form-sql' THEN replace(raw_type, '{DEFAULT_NAMESPACE_PREFIX}', '') ELSE raw_type END"
TABLE_NAME = "lower(replace(tenant || '_' || topic || '_' || record_type, '-', '_'))"
FEED_ORDER_DESC = "msg_time DESC, msg_partition DESC, msg_offset DESC"

_IS_ALLOWED = """
    coalesce(x.tenant IN (SELECT tenant FROM allowed_tenants), false) AND (x.topic = 'location'
        OR EXISTS (SELECT 1 FROM allowed_types t WHERE t.topic = x.topic AND t.raw_type = x.raw_type))"""

_FEED_CTES = f"""
    message AS (SELECT DISTINCT *, {_json_object_or_null("msg_value")} AS body FROM change_feed),
    decoded AS (
        SELECT *, strftime(msg_time, '%Y-%m') AS batch, {json_string("body", "domain")} AS tenant,
               CASE WHEN topic = 'location' THEN {json_string("body", "document_type")}
                    ELSE {json_string("body", "document_subtype")} END AS raw_type,
               {json_string("body", "document_id")} AS _id, {json_boolean("body", "is_deletion")} AS is_deletion,
               {parse_timestamp(json_string("body", "published_at"))} AS published_at
        FROM message),
    notice AS (
        SELECT *, {RECORD_TYPE} AS record_type, {_IS_ALLOWED} AS allowed FROM decoded x
        WHERE tenant IS NOT NULL AND raw_type IS NOT NULL AND _id IS NOT NULL AND is_deletion IS NOT NULL),
    accepted AS (SELECT * FROM notice WHERE allowed),
    last_notice AS (
        SELECT * FROM accepted
        QUALIFY row_number() OVER (PARTITION BY topic, tenant, record_type, _id ORDER BY {FEED_ORDER_DESC}) = 1),
    survivor AS (
        SELECT topic, tenant, record_type, _id, max(batch) FILTER (WHERE NOT is_deletion) AS last_batch FROM accepted
        GROUP BY ALL HAVING last_batch > coalesce(max(batch) FILTER (WHERE is_deletion), '')),
    numbered AS (
        SELECT topic, msg_partition, msg_offset, msg_time,
               (row_number() OVER (PARTITION BY topic ORDER BY msg_time, msg_partition, msg_offset) - 1) // 500
                   AS batch_no
        FROM message)"""


def _build_header_ctes(source_table: str, cte_name: str) -> str:
    """Build the ``cte_name`` CTE, which adds each document's own type, author, record time, month and location."""
    return f"""
    {cte_name}_header AS (
        SELECT *,
               CASE WHEN topic = 'form-sql' THEN {json_string("doc", "xmlns")}
                    ELSE {json_string("doc", "type")} END AS raw_type,
               coalesce(nullif({json_string("doc", "user_id")}, ''), nullif({json_string("doc", "meta.userID")}, ''))
                   AS author_id,
               CASE WHEN {json_string("doc", "doc_type")} = '{DEFAULT_CASE_DOC_TYPE}' THEN {json_string("doc", "opened_on")}
                    ELSE {json_string("doc", "form.meta.timeEnd")} END AS time_text,
               coalesce({json_boolean("doc", "deleted")}, false) AS flagged
        FROM {source_table}),
    {cte_name} AS (
        SELECT x.*, {RECORD_TYPE} AS own_type, {_IS_ALLOWED} AS listed, {parse_timestamp("time_text")} AS record_time,
               CASE WHEN record_time IS NOT NULL THEN left(time_text, 7) || '-1' END AS month,
               record_time IS NOT NULL AND (topic = 'case-sql' OR raw_type IS NOT NULL) AS complete,
               u.user_id, nullif(u.location_id, '') AS location_id
        FROM {cte_name}_header x LEFT JOIN field_users u ON u.user_id = x.author_id)"""


_RECORD_CTES = f"""
    dump_line AS (
        SELECT line_no, doc, {json_string("doc", "_id")} AS _id, {json_string("doc", "domain")} AS tenant
        FROM (SELECT line_no, {_json_object_or_null("line_text")} AS doc FROM case_dump)),
    dumped AS (
        SELECT *, count(*) OVER (PARTITION BY _id) AS copies FROM dump_line
        WHERE _id IS NOT NULL AND tenant IS NOT NULL AND {json_string("doc", "type")} IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY _id)),
    any_doc AS (
        SELECT false AS is_dumped, 'case-sql' AS topic, tenant, case_id AS _id, modified_at AS saved_at, doc
        FROM case_docs
        UNION ALL SELECT false, 'form-sql', tenant, form_id, received_at, doc FROM form_docs
        UNION ALL SELECT true, 'case-sql', tenant, _id, NULL, doc FROM dumped),
    {_build_header_ctes("any_doc", "any_record")},
    record AS (SELECT * FROM any_record WHERE NOT is_dumped)"""

# Each month's upserts, joined to the record's state as of month end. ``doc`` is null if the record did not exist.
_ATTEMPT_CTES = f"""
    state AS (
        SELECT topic, tenant, record_id AS _id, valid_from, state_no, doc FROM record_states
        UNION ALL
        SELECT topic, tenant, _id, saved_at, 0, doc FROM any_doc d WHERE NOT is_dumped AND NOT EXISTS (
            SELECT 1 FROM record_states s WHERE (s.topic, s.tenant, s.record_id) = (d.topic, d.tenant, d._id))),
    state_then AS (
        SELECT u.*, doc
        FROM (SELECT DISTINCT topic, tenant, record_type, _id, batch FROM accepted
              WHERE NOT is_deletion AND topic IN ('case-sql', 'form-sql')) u
        LEFT JOIN state s ON s.topic = u.topic AND s.tenant = u.tenant AND s._id = u._id
                             AND strftime(valid_from, '%Y-%m') <= batch
        QUALIFY row_number() OVER (
            PARTITION BY u.topic, u.tenant, record_type, u._id, batch ORDER BY valid_from DESC, state_no DESC) = 1),
    {_build_header_ctes("state_then", "attempt")},
    deletion AS (
        SELECT topic, tenant, record_type, _id, max(batch) AS deleted_in FROM accepted WHERE is_deletion GROUP BY ALL),
    lake_then AS (
        SELECT * FROM attempt LEFT JOIN deletion USING (topic, tenant, record_type, _id)
        WHERE complete AND batch > coalesce(deleted_in, '')
        QUALIFY batch = max(batch) OVER (PARTITION BY topic, tenant, record_type, _id))"""

_LEAF_CTES = """
    node AS (
        SELECT is_dumped, topic, _id, []::VARCHAR[] AS keys, []::UBIGINT[] AS place, doc::JSON AS val, 'OBJECT' AS tag
        FROM any_doc
        UNION ALL
        SELECT is_dumped, topic, _id, list_append(keys, e.key), list_append(place, e.id), e.value, e.type
        FROM (SELECT * FROM node WHERE tag = 'OBJECT') n, LATERAL json_each(n.val) e),
    any_leaf AS (
        SELECT is_dumped, topic, tenant, own_type AS record_type, _id, saved_at, listed, keys, place, val,
               list_aggregate(keys, 'string_agg', '__') AS column_name,
               CASE tag WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
                        WHEN 'NULL' THEN 'null'
                        ELSE if(regexp_full_match(val::VARCHAR, '-?[0-9]+'), 'integer', 'fraction') END AS kind,
               json_extract_string(val, '$') AS content
        FROM node JOIN any_record USING (is_dumped, topic, _id) WHERE tag <> 'OBJECT'),
    any_cell AS (
        SELECT * FROM any_leaf
        QUALIFY row_number() OVER (PARTITION BY is_dumped, topic, _id, column_name ORDER BY place DESC) = 1),
    cell AS (SELECT * FROM any_cell WHERE NOT is_dumped)"""

SHARED_CTES = f"""
    WITH RECURSIVE {_FEED_CTES}, {_RECORD_CTES}, {_build_hierarchy_ctes("locations", "")}, {_build_hierarchy_ctes("locations_before", "_before")}, {_LEAF_CTES},
    {_ATTEMPT_CTES},
    lake AS (SELECT * FROM survivor JOIN placed USING (topic, tenant, _id) WHERE complete),
    centre_chain AS (SELECT c.* FROM chain c JOIN locations USING (location_id) WHERE location_type = 'flwc')"""
