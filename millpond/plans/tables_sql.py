"""DuckDB SQL equivalents of the jobs in :mod:`millpond.plans.tables`."""

from millpond.plans.shared_sql import SHARED_CTES, count_if

_REVISION_CTES = """
    WITH revision AS (
        SELECT * REPLACE (nullif(owner_id, '') AS owner_id), case_id AS _id, strftime(arrived_at, '%Y-%m') AS batch
        FROM case_revisions),
    listed AS (
        SELECT * FROM revision
        WHERE tenant IN (SELECT tenant FROM allowed_tenants)
          AND case_type IN (SELECT raw_type FROM allowed_types WHERE topic = 'case-sql')),
    commits AS (
        SELECT (row_number() OVER (ORDER BY batch))::INT AS version, max(arrived_at) AS committed_at
        FROM revision GROUP BY batch),
    versioned AS (
        SELECT version, _id, revision_no, arrived_at, owner_id, is_closed
        FROM revision JOIN commits ON arrived_at <= committed_at
        QUALIFY row_number() OVER (PARTITION BY version, _id ORDER BY revision_no DESC) = 1)"""

CREATE_TABLE = f"""{_REVISION_CTES}
    SELECT _id, revision_no, tenant, case_type, arrived_at, owner_id, is_closed,
           details.contact.address.village AS village, tag_list
    FROM revision QUALIFY row_number() OVER (PARTITION BY _id ORDER BY revision_no DESC) = 1"""

UPSERT_LAST_MONTH = f"""{_REVISION_CTES},
    side AS (
        SELECT * FROM (SELECT *, batch = max(batch) OVER () AS is_update FROM revision)
        QUALIFY row_number() OVER (PARTITION BY is_update, _id ORDER BY revision_no DESC) = 1)
    SELECT _id, revision_no, arrived_at, owner_id, is_closed,
           CASE WHEN count(*) OVER sides = 2 THEN 'updated' WHEN is_update THEN 'inserted' ELSE 'kept' END AS outcome,
           count(*) OVER sides = 2 AND owner_id IS DISTINCT FROM lag(owner_id) OVER sides AS moved
    FROM side WINDOW sides AS (PARTITION BY _id ORDER BY is_update) QUALIFY lead(_id) OVER sides IS NULL"""

CREATE_OR_MERGE = f"""{_REVISION_CTES},
    written AS (
        SELECT DISTINCT tenant, case_type, batch, _id,
               batch = min(batch) OVER (PARTITION BY tenant, case_type, _id) AS is_new
        FROM listed)
    SELECT tenant, case_type, batch, if(row_number() OVER batches = 1, 'create', 'merge') AS action,
           {count_if("is_new")} AS inserted, {count_if("NOT is_new")} AS updated,
           (sum({count_if("is_new")}) OVER batches)::BIGINT AS rows_after
    FROM written GROUP BY tenant, case_type, batch WINDOW batches AS (PARTITION BY tenant, case_type ORDER BY batch)"""

DELETE_ANNOUNCED = f"""{SHARED_CTES}
    SELECT tenant, record_type, _id, saved_at AS modified_at
    FROM (SELECT *, own_type AS record_type FROM record WHERE topic = 'case-sql' AND listed)
    ANTI JOIN (SELECT * FROM notice WHERE is_deletion) USING (topic, tenant, record_type, _id)"""

# Files per partition: one per million rows, capped at three.
_FILE_COUNT_TEMPLATE = "least(ceil({rows} / 1e6), 3)::BIGINT"

COMPACT_FORMS = f"""{SHARED_CTES}
    SELECT _id, tenant, saved_at AS received_at, own_type AS type, month, supervisor_id,
           {_FILE_COUNT_TEMPLATE.format(rows="count(*) OVER (PARTITION BY own_type, supervisor_id)")} AS partition_files
    FROM placed WHERE topic = 'form-sql' AND listed AND complete"""

READ_VERSIONS = f"{_REVISION_CTES} SELECT * FROM versioned"

VERSION_CHANGES = f"""{_REVISION_CTES}
    SELECT n.version, n._id, if(o._id IS NULL, 'insert', 'update') AS change,
           o.revision_no AS old_revision_no, n.revision_no AS new_revision_no,
           o.owner_id AS old_owner_id, n.owner_id AS new_owner_id,
           o.is_closed AS old_is_closed, n.is_closed AS new_is_closed
    FROM versioned n LEFT JOIN versioned o ON o._id = n._id AND o.version = n.version - 1
    WHERE n.version > 1 AND n.revision_no IS DISTINCT FROM o.revision_no"""

VERSION_RETENTION = f"""{_REVISION_CTES},
    history AS (
        SELECT *, lead(committed_at) OVER (ORDER BY version) AS replaced_at, max(committed_at) OVER () AS present
        FROM commits),
    sizes AS (SELECT version, count(*) AS total, {count_if("is_closed")} AS closed FROM versioned GROUP BY version)
    SELECT version, committed_at, replaced_at, coalesce(replaced_at + INTERVAL 168 HOUR > present, true) AS retained,
           if(retained, total, NULL) AS row_count, if(retained, closed, NULL) AS closed_count
    FROM history JOIN sizes USING (version)"""

MAINTAIN_LAKE = f"""{_REVISION_CTES}
    SELECT tenant, case_type, owner_id, count(*) AS row_count, {count_if("is_closed")} AS closed_count,
           max(arrived_at) AS newest_arrival, {_FILE_COUNT_TEMPLATE.format(rows="count(*)")} AS data_files, 1::BIGINT AS versions_kept
    FROM (SELECT * FROM listed
          QUALIFY row_number() OVER (PARTITION BY tenant, case_type, _id ORDER BY revision_no DESC) = 1)
    GROUP BY tenant, case_type, owner_id"""
