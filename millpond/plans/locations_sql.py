"""DuckDB SQL equivalents of the plans in :mod:`millpond.plans.locations`."""

from millpond.model import LEVELS
from millpond.plans.shared_sql import FEED_ORDER_DESC, LEVEL_DETAILS, SHARED_CTES

AUTHOR_LOCATIONS = f"""{SHARED_CTES}
    SELECT topic, _id, author_id, location_id,
           CASE WHEN author_id IS NULL THEN 'no_author' WHEN user_id IS NULL THEN 'unknown_user'
                WHEN location_id IS NULL THEN 'no_location'
                WHEN location_id IN (SELECT location_id FROM locations) THEN 'located'
                ELSE 'unknown_location' END AS status
    FROM record"""

CASE_ANCESTORS = f"""{SHARED_CTES}
    SELECT _id AS case_id, level || '_id' AS column_name, ancestor_id AS location_id, distance
    FROM record JOIN closest USING (location_id) WHERE topic = 'case-sql'
    UNION ALL
    SELECT _id, 'supervisor_id', NULL, NULL FROM placed WHERE topic = 'case-sql' AND supervisor_id IS NULL"""

CLOSURE = f"{SHARED_CTES} SELECT location_id, ancestor_id, level AS ancestor_type, distance FROM chain"

WIDE_HIERARCHY = f"""{SHARED_CTES}
    SELECT location_id AS _id, location_type, {LEVEL_DETAILS} FROM locations JOIN wide USING (location_id)"""

TREE_AUDIT = f"""{SHARED_CTES}
    SELECT location_id, count(*)::INT AS chain_length, last(ancestor_id ORDER BY distance) AS top_id,
           CASE WHEN last(parent_id ORDER BY distance) IS NULL THEN 'root'
                WHEN list_contains(list(ancestor_id), last(parent_id ORDER BY distance)) THEN 'loop'
                ELSE 'unknown_parent' END AS ending,
           count(DISTINCT level) < count(*) AS repeats_level, count(DISTINCT tenant) > 1 AS mixes_tenants,
           bool_or(level = 'supervisor') AS has_supervisor
    FROM chain GROUP BY location_id"""

TREE_CHANGES = f"""{SHARED_CTES}
    SELECT * FROM (
        SELECT location_id, coalesce(n.tenant, o.tenant) AS tenant,
               coalesce(n.location_type, o.location_type) AS location_type,
               CASE WHEN o.tenant IS NULL THEN 'added' WHEN n.tenant IS NULL THEN 'removed' ELSE concat_ws(',',
                   if(n.parent_id IS DISTINCT FROM o.parent_id OR n.tenant <> o.tenant, 'moved', NULL),
                   if(n.location_type <> o.location_type, 'retyped', NULL),
                   if(n.location_name IS DISTINCT FROM o.location_name OR n.site_code <> o.site_code, 'renamed', NULL),
                   if(n.latitude IS DISTINCT FROM o.latitude OR n.longitude IS DISTINCT FROM o.longitude,
                      'repositioned', NULL),
                   if(n.is_archived > o.is_archived, 'archived', NULL),
                   if(n.is_archived < o.is_archived, 'restored', NULL)) END AS changes,
               location_id IN (SELECT _id FROM accepted WHERE topic = 'location') AS announced
        FROM locations_before o FULL JOIN locations n USING (location_id))
    WHERE changes <> ''"""

CHANGED_CENTRES = f"""{SHARED_CTES}
    SELECT batch, a.tenant, location_id, count(DISTINCT _id) AS changed_count,
           arg_min(_id, distance) AS nearest_changed_id
    FROM accepted a JOIN centre_chain ON ancestor_id = _id WHERE topic = 'location' AND NOT is_deletion GROUP BY ALL"""

DELETE_LEFTOVERS = f"""{SHARED_CTES},
    removed AS (
        SELECT _id FROM accepted WHERE topic = 'location' GROUP BY _id HAVING first(is_deletion ORDER BY {FEED_ORDER_DESC}))
    SELECT b.location_id, b.ancestor_id AS deleted_ancestor_id, b.level AS deleted_level, b.distance,
           c.distance IS NOT NULL AS still_attached
    FROM chain_before b LEFT JOIN chain c USING (location_id, ancestor_id)
    WHERE b.location_id IN (SELECT location_id FROM locations_before WHERE location_type = 'flwc')
      AND b.location_id NOT IN (SELECT _id FROM removed) AND b.ancestor_id IN (SELECT _id FROM removed)
    QUALIFY b.distance = min(b.distance) OVER (PARTITION BY b.location_id)"""

_NEW_IDS = ", ".join(f"n.{level}_id" for level in LEVELS)
_CHANGED_LEVELS = ", ".join(
    f"if(n.{level}_id IS DISTINCT FROM o.{level}_id, '{level}', NULL)"
    for level in LEVELS
)

REENRICH_AFTER_MOVES = f"""{SHARED_CTES}
    SELECT _id, n.month, o.supervisor_id AS old_supervisor_id, {_NEW_IDS},
           concat_ws(',', {_CHANGED_LEVELS}) AS changed_levels
    FROM placed n JOIN placed_before o USING (topic, _id)
    WHERE topic = 'form-sql' AND n.complete AND changed_levels <> ''"""

FORMS_OF_FIRST_BLOCKS = f"""{SHARED_CTES}
    SELECT _id, tenant, saved_at AS received_at, month, block_id, supervisor_id, flwc_id FROM placed
    WHERE topic = 'form-sql' AND complete AND block_id IN (
        SELECT first(location_id ORDER BY site_code, location_id) FROM locations
        WHERE location_type = 'block' GROUP BY tenant)"""
