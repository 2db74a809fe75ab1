"""Operators for the location hierarchy.

A location's ancestor chain is itself, its parent and so on. It ends before a null, unknown or already visited parent.
If a level occurs more than once in a chain, the nearest location is used for that level.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from millpond.functions.sql import literal
from millpond.model import CENTRE_LEVEL
from millpond.operators.links import traverse_links
from millpond.scratch import Scratch

# Per-level attributes of a denormalized row: maps each output column suffix to its source location column.
LEVEL_DETAILS = {
    "id": "location_id",
    "name": "location_name",
    "site_code": "site_code",
    "latitude": "latitude",
    "longitude": "longitude",
    "is_archived": "is_archived",
}
_ID_ONLY = {"id": "location_id"}

# Maps each change type to the condition that is true when that change did not occur.
_UNCHANGED_CONDITIONS = {
    "moved": "old.parent_id <=> new.parent_id AND old.tenant = new.tenant",
    "retyped": "old.location_type = new.location_type",
    "renamed": "old.location_name <=> new.location_name AND old.site_code = new.site_code",
    "repositioned": "old.latitude <=> new.latitude AND old.longitude <=> new.longitude",
    "archived": "old.is_archived OR NOT new.is_archived",
    "restored": "new.is_archived OR NOT old.is_archived",
}

IS_CENTRE = f"location_type = '{CENTRE_LEVEL}'"


def build_ancestor_chains(locations: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``location_id`` with its ``location_type`` and its ancestor ``chain`` as an array of ids."""
    traversed = _traverse_ancestors(
        locations, "array(location_id)", "array_union(trail, next_trail)", scratch
    )
    return traversed.withColumnRenamed("trail", "chain")


def build_closure(location_chains: DataFrame) -> DataFrame:
    """Build the closure table: one row per ``location_id`` and ``ancestor_id`` in its chain, with their ``distance``."""
    return location_chains.selectExpr(
        "location_id", "posexplode(chain) AS (distance, ancestor_id)"
    )


def build_centre_closure(locations: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the closure table for field centres only. Join on ``ancestor_id`` to find the centres under a location."""
    return build_closure(build_ancestor_chains(locations, scratch).filter(IS_CENTRE))


def get_nearest_levels(
    locations: DataFrame, scratch: Scratch, details: Mapping[str, str] = _ID_ONLY
) -> DataFrame:
    """Return each ``location_id`` with its ``location_type`` and ``levels``.

    ``levels`` maps each level in the chain to the ``distance`` and details of its nearest location, so rows stay
    small regardless of tree depth.
    """
    detail_fields = ", ".join(
        f"{column} AS {suffix}" for suffix, column in details.items()
    )
    initial_expr = f"map(location_type, struct(0L AS distance, {detail_fields}))"
    new_levels = (
        "map_filter(next_trail, (level, found) -> NOT map_contains_key(trail, level))"
    )
    shifted_entry = f"struct(found.distance + steps AS distance, {', '.join(f'found.{suffix}' for suffix in details)})"
    extend_expr = f"map_concat(trail, transform_values({new_levels}, (level, found) -> {shifted_entry}))"
    return _traverse_ancestors(
        locations, initial_expr, extend_expr, scratch
    ).withColumnRenamed("trail", "levels")


def level_column_exprs(
    levels: Iterable[str], suffixes: Iterable[str] = ("id",)
) -> dict[str, str]:
    """Map column names such as ``block_id`` to the SQL expressions that extract them from ``levels``."""
    return {
        f"{level}_{suffix}": f"levels[{literal(level)}].{suffix}"
        for level in levels
        for suffix in suffixes
    }


def diff_locations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the locations that differ between two snapshots, with an array of change types in ``changes``.

    ``tenant`` and ``location_type`` come from the later snapshot, unless the location was removed.
    """
    change_exprs = (
        f"IF({condition}, NULL, '{name}')"
        for name, condition in _UNCHANGED_CONDITIONS.items()
    )
    changes_array = f"""
        CASE WHEN old IS NULL THEN array('added') WHEN new IS NULL THEN array('removed')
             ELSE array_compact(array({", ".join(change_exprs)})) END"""
    return (
        before.selectExpr("location_id", "struct(*) AS old")
        .join(
            after.selectExpr("location_id", "struct(*) AS new"), "location_id", "full"
        )
        .selectExpr(
            "location_id",
            "coalesce(new.tenant, old.tenant) AS tenant",
            "coalesce(new.location_type, old.location_type) AS location_type",
            f"{changes_array} AS changes",
        )
        .filter("size(changes) > 0")
    )


def audit_hierarchy(locations: DataFrame, scratch: Scratch) -> DataFrame:
    """Report the length, termination reason and anomalies of each location's ancestor chain."""
    initial_expr = """
        struct(array(location_id) AS ids, array(location_type) AS levels, array(tenant) AS tenants,
               IF(parent_id IS NULL, 'root', 'unknown_parent') AS ending)"""
    union_exprs = (
        f"array_union(trail.{name}, next_trail.{name}) AS {name}"
        for name in ("ids", "levels", "tenants")
    )
    extend_expr = f"struct({', '.join(union_exprs)}, next_trail.ending)"
    nodes = locations.selectExpr(
        "location_id AS node", "parent_id AS link", f"{initial_expr} AS trail"
    )
    return traverse_links(nodes, extend_expr, "size(trail.ids)", scratch).selectExpr(
        "node AS location_id",
        "size(trail.ids) AS chain_length",
        "element_at(trail.ids, -1) AS top_id",
        "IF(link IS NULL, trail.ending, 'loop') AS ending",
        "size(trail.levels) < size(trail.ids) AS repeats_level",
        "size(trail.tenants) > 1 AS mixes_tenants",
        "array_contains(trail.levels, 'supervisor') AS has_supervisor",
    )


def _traverse_ancestors(
    locations: DataFrame, initial_expr: str, extend_expr: str, scratch: Scratch
) -> DataFrame:
    nodes = locations.selectExpr(
        "location_id AS node",
        "parent_id AS link",
        f"{initial_expr} AS trail",
        "location_type",
    )
    traversed = traverse_links(nodes, extend_expr, "size(trail)", scratch)
    return traversed.selectExpr("node AS location_id", "location_type", "trail")
