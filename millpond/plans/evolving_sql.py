"""DuckDB reference queries for the jobs in :mod:`millpond.plans.evolving`."""

from millpond.plans.shared_sql import SHARED_CTES, count_if

# ``side_cell`` holds both base and update cells. ``is_replaced`` flags the cells of dump rows matched by an update.
_SIDES = f"""{SHARED_CTES},
    updated AS (
        SELECT tenant, own_type AS record_type, _id, true AS has_update
        FROM record WHERE topic = 'case-sql' AND listed),
    side_cell AS (
        SELECT *, is_dumped AND has_update IS NOT NULL AS is_replaced
        FROM any_cell LEFT JOIN updated USING (tenant, record_type, _id) WHERE topic = 'case-sql' AND listed)"""

MERGE_KEEPING_OLD_COLUMNS = f"""{_SIDES}
    SELECT tenant, record_type, _id, column_name, content AS text_value, if(is_dumped, 'base', 'update') AS origin
    FROM side_cell WHERE starts_with(column_name, 'properties__')
    WINDOW whole_column AS (PARTITION BY tenant, record_type, column_name)
    QUALIFY kind = 'string' AND bool_and(kind IN ('string', 'null')) OVER whole_column
        AND (NOT is_replaced OR bool_and(is_dumped) OVER whole_column)"""

MERGE_REPLACING_ROWS = f"""{_SIDES},
    per_row AS (
        SELECT tenant, record_type, column_name, _id, bool_or(kind = 'list') AS has_list,
               bool_or(kind <> 'null' AND is_dumped) AS was_filled,
               bool_or(kind <> 'null' AND NOT is_replaced) AS is_filled
        FROM side_cell WHERE starts_with(column_name, 'properties__') GROUP BY ALL)
    SELECT tenant, record_type, column_name, {count_if("was_filled")} AS filled_before,
           {count_if("is_filled")} AS filled_after, {count_if("was_filled AND NOT is_filled")} AS cleared
    FROM per_row GROUP BY ALL HAVING NOT bool_or(has_list)"""

MERGE_WIDENING_TYPES = f"""{_SIDES},
    per_side AS (
        SELECT tenant, record_type, column_name, is_dumped, {count_if("NOT is_replaced")} AS remaining,
               CASE WHEN bool_and(kind = 'boolean') THEN 'boolean'
                    WHEN bool_and(kind = 'integer' AND TRY_CAST(content AS BIGINT) IS NOT NULL) THEN 'bigint'
                    WHEN bool_and(kind IN ('integer', 'fraction')) THEN 'double' ELSE 'string' END AS side_type
        FROM side_cell WHERE kind <> 'null' GROUP BY ALL HAVING NOT bool_or(kind = 'list'))
    SELECT tenant, record_type, column_name, b.side_type AS base_type, u.side_type AS update_type,
           if(list_sort([b.side_type, u.side_type]) = ['bigint', 'double'], 'double', 'string') AS merged_type,
           b.remaining + u.remaining AS filled_rows
    FROM per_side b JOIN per_side u USING (tenant, record_type, column_name)
    WHERE b.is_dumped AND NOT u.is_dumped AND b.side_type <> u.side_type"""
