"""DuckDB reference queries for the jobs in :mod:`millpond.plans.documents`."""

from millpond.plans.shared_sql import (
    SHARED_CTES,
    json_boolean,
    count_if,
    json_string,
    parse_timestamp,
)

RECORD_MONTHS = f"""{SHARED_CTES}
    SELECT topic, _id, time_text,
           CASE WHEN month IS NOT NULL THEN 'ok' WHEN time_text IS NULL THEN 'missing' ELSE 'invalid' END AS status,
           month
    FROM record"""

FORM_CELLS = f"""{SHARED_CTES}
    SELECT _id AS form_id, column_name, if(c.kind IN ('integer', 'fraction'), 'number', c.kind) AS kind,
           if(c.kind IN ('string', 'boolean'), content, NULL) AS text_value,
           if(c.kind IN ('integer', 'fraction'), content, NULL)::DOUBLE AS number_value,
           if(c.kind = 'list', json_array_length(val)::BIGINT, NULL) AS list_length
    FROM cell c WHERE topic = 'form-sql'"""

FLAT_REVISIONS = """
    SELECT case_id, revision_no, tenant, case_type, arrived_at, owner_id, is_closed,
           details.age AS details__age, details.weight_kg AS details__weight_kg,
           details.contact.phone AS details__contact__phone,
           details.contact.address.village AS details__contact__address__village,
           details.contact.address.ward AS details__contact__address__ward, tag_list, links
    FROM case_revisions"""

TABLE_SCHEMAS = f"""{SHARED_CTES},
    profile AS (
        SELECT topic, tenant, record_type, column_name,
               count(*) AS present_rows, {count_if("kind <> 'null'")} AS filled_rows,
               string_agg(DISTINCT nullif(kind, 'null'), ',' ORDER BY nullif(kind, 'null')) AS kinds,
               bool_or(kind = 'integer' AND TRY_CAST(content AS BIGINT) IS NULL) AS overflows
        FROM cell WHERE record_type IS NOT NULL GROUP BY ALL)
    SELECT topic, tenant, record_type, column_name,
           CASE WHEN kinds = 'boolean' THEN 'boolean' WHEN kinds = 'list' THEN 'array'
                WHEN kinds IN ('fraction', 'fraction,integer') THEN 'double'
                WHEN kinds = 'integer' THEN if(overflows, 'decimal', 'bigint') ELSE 'string' END AS data_type,
           present_rows, filled_rows
    FROM profile"""

LIST_COLUMNS = f"""{SHARED_CTES}
    SELECT topic, tenant, record_type, column_name, count(elements) AS list_rows, {count_if("elements = 0")} AS empty_rows,
           sum(elements)::BIGINT AS element_count, bool_or(kind <> 'null' AND elements IS DISTINCT FROM 0) AS kept
    FROM (SELECT *, if(kind = 'list', json_array_length(val), NULL) AS elements FROM cell)
    WHERE record_type IS NOT NULL GROUP BY ALL HAVING list_rows > 0"""

NAME_CLASHES = f"""{SHARED_CTES},
    folded AS (
        SELECT *, lower(column_name) AS folded_name,
               count(*) OVER (PARTITION BY topic, _id, lower(column_name)) AS in_record
        FROM any_leaf WHERE NOT is_dumped AND record_type IS NOT NULL)
    SELECT topic, tenant, record_type, folded_name, count(DISTINCT keys) AS path_count,
           count(DISTINCT column_name) AS spelling_count, count(DISTINCT _id) AS record_count,
           count(DISTINCT _id) FILTER (WHERE in_record > 1) AS colliding_records
    FROM folded GROUP BY ALL HAVING path_count > 1"""

SCHEMA_DRIFT = f"""{SHARED_CTES},
    periods AS (
        SELECT *, lag(period) OVER (PARTITION BY tenant, record_type ORDER BY period) AS earlier
        FROM (SELECT DISTINCT tenant, own_type AS record_type, strftime(saved_at, '%Y-%m') AS period
              FROM record WHERE topic = 'form-sql')
        QUALIFY earlier IS NOT NULL),
    seen AS (
        SELECT tenant, record_type, strftime(saved_at, '%Y-%m') AS period, column_name,
               string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
        FROM cell WHERE topic = 'form-sql' AND kind <> 'null' GROUP BY ALL),
    old_side AS (
        SELECT p.tenant, p.record_type, p.period, column_name, kinds AS old_kinds
        FROM periods p JOIN seen s ON s.tenant = p.tenant AND s.record_type = p.record_type AND s.period = p.earlier),
    new_side AS (
        SELECT tenant, record_type, period, column_name, kinds AS new_kinds
        FROM periods JOIN seen USING (tenant, record_type, period))
    SELECT tenant, record_type, period, column_name,
           CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
           old_kinds, new_kinds
    FROM old_side FULL JOIN new_side USING (tenant, record_type, period, column_name)
    WHERE old_kinds IS DISTINCT FROM new_kinds"""

LOAD_CASE_DUMP = f"""{SHARED_CTES}
    SELECT _id, line_no, copies, tenant, {json_string("doc", "type")} AS record_type, {json_string("doc", "name")} AS name,
           {json_string("doc", "owner_id")} AS owner_id, {json_boolean("doc", "closed")} AS closed,
           {parse_timestamp(json_string("doc", "opened_on"))} AS opened_at
    FROM dumped"""

EXACT_COLUMN_CARDINALITY = f"""{SHARED_CTES}
    SELECT record_type, column_name, count(*) AS value_count, max(length(content)) AS max_length,
           count(DISTINCT content) AS distinct_count
    FROM cell WHERE topic = 'form-sql' AND record_type IS NOT NULL AND kind = 'string' GROUP BY ALL"""
