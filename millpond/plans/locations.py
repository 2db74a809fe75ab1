"""Jobs that process the location hierarchy and enrich records with their locations."""

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.sql import exprs, aliased_exprs
from millpond.functions.times import month_label
from millpond.lake import relocation
from millpond.lake.diff import diff
from millpond.lake.table import Table
from millpond.model import (
    CASE_TOPIC,
    DOCUMENT_PARTITIONS,
    FORM_TOPIC,
    LEVEL_IDS,
    LEVELS,
    LOCATION_TOPIC,
)
from millpond.operators import enrichment, hierarchy, notices, records
from millpond.plans.workspace import Workspace


def author_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's author and author location, with a status explaining any failed lookup."""
    inputs = Workspace(spark, data_dir).inputs
    users = enrichment.get_user_locations(inputs.table("field_users")).selectExpr(
        "*", "true AS is_user"
    )
    locations = inputs.table("locations").selectExpr(
        "location_id", "true AS is_location"
    )
    status_expr = """
        CASE WHEN author_id IS NULL THEN 'no_author'
             WHEN is_user IS NULL THEN 'unknown_user'
             WHEN location_id IS NULL THEN 'no_location'
             WHEN is_location IS NULL THEN 'unknown_location'
             ELSE 'located' END"""
    enriched = records.parse_headers(inputs.records()).join(
        users.join(locations, "location_id", "left"), "author_id", "left"
    )
    return enriched.selectExpr(
        "topic", "_id", "author_id", "location_id", f"{status_expr} AS status"
    )


def case_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case and level of its author's ancestor chain. Always emit a supervisor row, even if null."""
    workspace = Workspace(spark, data_dir)
    cases = records.parse_headers(workspace.inputs.records(CASE_TOPIC)).join(
        workspace.authors(), "author_id", "left"
    )
    level_expr = "explode(array_union(coalesce(map_keys(levels), array()), array('supervisor'))) AS level"
    return cases.selectExpr("_id", "levels", level_expr).selectExpr(
        "_id AS case_id",
        "concat(level, '_id') AS column_name",
        "levels[level].id AS location_id",
        "int(levels[level].distance) AS distance",
    )


def closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a closure table for ancestor and descendant lookups. Each location counts as its own ancestor."""
    workspace = Workspace(spark, data_dir)
    locations = workspace.inputs.table("locations")
    ancestor_types = locations.selectExpr(
        "location_id AS ancestor_id", "location_type AS ancestor_type"
    )
    pairs = hierarchy.build_closure(
        hierarchy.build_ancestor_chains(locations, workspace.scratch)
    )
    return pairs.join(ancestor_types, "ancestor_id").select(
        "location_id", "ancestor_id", "ancestor_type", "distance"
    )


def wide_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy to one row per location, with the attributes of each standard level at or above it."""
    workspace = Workspace(spark, data_dir)
    levels = hierarchy.get_nearest_levels(
        workspace.inputs.table("locations"), workspace.scratch, hierarchy.LEVEL_DETAILS
    )
    detail_exprs = aliased_exprs(
        hierarchy.level_column_exprs(LEVELS, hierarchy.LEVEL_DETAILS)
    )
    return levels.selectExpr("location_id AS _id", "location_type", *detail_exprs)


def tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ancestor chain for unknown parents, cycles, repeated levels, mixed tenants and a missing supervisor."""
    workspace = Workspace(spark, data_dir)
    return hierarchy.audit_hierarchy(
        workspace.inputs.table("locations"), workspace.scratch
    )


def tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the location snapshots and flag changes that have a feed notice. Changes without one leave the lake stale."""
    workspace = Workspace(spark, data_dir)
    changes = hierarchy.diff_locations(
        workspace.inputs.table("locations_before"), workspace.inputs.table("locations")
    )
    feed_ids = (
        workspace.accepted(LOCATION_TOPIC)
        .selectExpr("_id AS location_id", "true AS announced")
        .distinct()
    )
    return changes.join(feed_ids, "location_id", "left").selectExpr(
        "location_id",
        "tenant",
        "location_type",
        "array_join(changes, ',') AS changes",
        "announced IS TRUE AS announced",
    )


def changed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field centres invalidated by each monthly batch of location upserts."""
    workspace = Workspace(spark, data_dir)
    upserts = workspace.accepted(LOCATION_TOPIC).filter("NOT is_deletion")
    changed_ids = upserts.selectExpr(
        f"{month_label('msg_time')} AS batch", "tenant", "_id AS ancestor_id"
    ).distinct()
    return (
        changed_ids.join(
            hierarchy.build_centre_closure(
                workspace.inputs.table("locations"), workspace.scratch
            ),
            "ancestor_id",
        )
        .groupBy("batch", "tenant", "location_id")
        .agg(
            *exprs(
                "count(*) AS changed_count",
                "min_by(ancestor_id, distance) AS nearest_changed_id",
            )
        )
    )


def delete_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centres that still reference a deleted ancestor because deletes do not cascade."""
    workspace = Workspace(spark, data_dir)
    old_locations = workspace.inputs.table("locations_before")
    new_locations = workspace.inputs.table("locations")
    latest_notices = notices.get_latest_notices(
        workspace.accepted(LOCATION_TOPIC), ["_id"]
    )
    deleted = old_locations.join(
        latest_notices.filter("is_deletion").selectExpr("_id AS location_id"),
        "location_id",
    )
    nearest_deleted = (
        hierarchy.build_centre_closure(old_locations, workspace.scratch)
        .join(
            deleted.selectExpr("location_id AS ancestor_id", "location_type"),
            "ancestor_id",
        )
        .groupBy("location_id")
        .agg(*exprs("min(struct(distance, ancestor_id, location_type)) AS nearest"))
        .filter("nearest.distance > 0")
    )
    return nearest_deleted.join(
        hierarchy.build_ancestor_chains(new_locations, workspace.scratch),
        "location_id",
        "left",
    ).selectExpr(
        "location_id",
        "nearest.ancestor_id AS deleted_ancestor_id",
        "nearest.location_type AS deleted_level",
        "nearest.distance",
        "array_contains(chain, nearest.ancestor_id) IS TRUE AS still_attached",
    )


def reenrich_after_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forms using the previous hierarchy, re-enrich them with the current one, and return the changed rows."""
    workspace = Workspace(spark, data_dir)
    table = _write_forms_table(workspace, "locations_before")
    version = relocation.reenrich(table, workspace.authors("locations"))
    changed_levels_sql = ", ".join(
        f"IF(old.{level}_id <=> new.{level}_id, NULL, '{level}')" for level in LEVELS
    )
    return diff(
        table, version.number - 1, version.number, ["month", *LEVEL_IDS]
    ).selectExpr(
        "_id",
        "new.month",
        "old.supervisor_id AS old_supervisor_id",
        *(f"new.{column}" for column in LEVEL_IDS),
        f"concat_ws(',', {changed_levels_sql}) AS changed_levels",
    )


def forms_of_first_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forms table, reopen it by path, and return the forms under each tenant's first block by site code."""
    workspace = Workspace(spark, data_dir)
    path = _write_forms_table(workspace, "locations").path
    blocks = workspace.inputs.table("locations").filter("location_type = 'block'")
    first_blocks = blocks.groupBy("tenant").agg(
        *exprs("min(struct(site_code, location_id)).location_id AS location_id")
    )
    forms = relocation.read_under(Table(spark, path), "block", first_blocks)
    return forms.select(
        "_id", "tenant", "received_at", "month", "block_id", "supervisor_id", "flwc_id"
    )


def _write_forms_table(workspace: Workspace, locations_table: str) -> Table:
    """Write all complete forms to a new table, enriched with the hierarchy in ``locations_table``."""
    complete_forms = records.parse_headers(workspace.inputs.records(FORM_TOPIC)).filter(
        records.IS_COMPLETE
    )
    forms = enrichment.with_levels(
        complete_forms, workspace.authors(locations_table)
    ).selectExpr(
        "_id",
        "tenant",
        "saved_at AS received_at",
        "author_id AS user_id",
        "month",
        *LEVEL_IDS,
        "doc",
    )
    table = workspace.new_table()
    table.create(forms, DOCUMENT_PARTITIONS)
    return table
