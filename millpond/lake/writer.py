"""Write a batch of upserts and deletes to all its target tables.

Shared work runs once per batch: the batch is computed, matched against the stored keys, shuffled by table and
partition, and staged in one folder per table. Only the final write runs per table, because each has its own schema.
These writes run in parallel, and each commits one version.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from hashlib import md5

from pyspark.sql import DataFrame

from millpond.concurrency import run_in_parallel
from millpond.functions.sql import exprs
from millpond.lake.catalog import Lake
from millpond.lake.history import Version
from millpond.lake.lookup import EFFECT_COUNTS, EFFECTS, MatchCounts, with_effects
from millpond.lake.table import Table
from millpond.model import RECORD_KEY, ROUTE_KEY, Route
from millpond.operators import evolution, flatten, merge, narrowing
from millpond.operators.compaction import rebalance_for_write
from millpond.operators.evolution import DIGEST
from millpond.operators.flatten import DocumentShape
from millpond.operators.frames import coalesce_if_small
from millpond.scratch import Scratch

type Step = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)

# A staged row's action is 'upsert', 'delete', 'rejected' or 'overruled' (an upsert superseded by a delete).
# Overruled rows are not written, but still create their table and columns.
_IS_CHANGE = "_action IN ('upsert', 'delete')"
_IS_RECORD = "_action IN ('upsert', 'overruled')"
_STAGING_COLUMNS = ("_table", "_action", "_rejected", *ROUTE_KEY)
_LABEL = f"md5(concat_ws(',', {', '.join(f'hex({column})' for column in ROUTE_KEY)}))"


@dataclass(frozen=True)
class BatchScope:
    """Precomputed batch metadata: the ``routes`` it may affect, and ``narrow``, which prefilters a table to its ids.

    ``size`` is the number of records the batch references, if known.
    """

    routes: Collection[Route]
    narrow: Step = narrowing.no_op_filter
    size: int | None = None


@dataclass(frozen=True)
class TableWrite:
    """The result of a batch for one table. ``version`` is None if there were only deletes for a nonexistent table."""

    route: Route
    upserts: int
    deletes: int
    version: Version | None
    shape: DocumentShape | None = None

    @property
    def updated(self) -> int:
        """The number of upserts that changed a stored row."""
        return self.version.notes.get("updated", 0) if self.version else 0

    @property
    def matched(self) -> int:
        """The number of upserts that matched a stored row."""
        return (
            self.updated + self.version.notes.get("unchanged", 0) if self.version else 0
        )


@dataclass(frozen=True, order=True)
class _Target:
    """Row counts for one target table in a staged batch."""

    route: Route
    upserts: int
    deletes: int
    rejected: int
    effects: dict[str, int] = field(compare=False)


def write_batch(
    lake: Lake,
    upserts: DataFrame,
    deletes: DataFrame | None = None,
    *,
    scope: BatchScope | None = None,
    partition_by: Sequence[str] = (),
    documents: Sequence[str] = (),
    steps: Sequence[Step] = (),
    replace_rows: bool = False,
    newer_by: str | None = None,
) -> list[TableWrite]:
    """Apply the upserts and then the deletes, creating each table on its first upsert.

    Both inputs have at most one row per ``tenant``, ``topic``, ``record_type`` and ``_id``. If the upserts have a
    ``defect`` column, rows where it is not null are quarantined with their ``doc``. The JSON columns listed in
    ``documents`` are flattened using a shape inferred per table. ``steps`` are then applied to each table's rows.
    Without a ``scope``, the keys of all tables are read. See :meth:`Table.merge` for ``replace_rows`` and ``newer_by``.
    """
    scope = scope or BatchScope(lake.tables())
    # Steps may modify or drop rows, so each table must run its own key lookup after them.
    tables = (
        {}
        if steps
        else {_route_label(route): lake.table(route) for route in scope.routes}
    )
    existing_tables = {
        label: (table.folders, table.version())
        for label, table in tables.items()
        if table.exists()
    }
    rows = with_effects(
        _label_changes(_prepare_upserts(upserts), deletes),
        existing_tables,
        newer_by,
        scope.narrow,
        scope.size,
    )
    # Flattening increases document size, so defer it until after the shuffle for the key join.
    rows = flatten.with_flattened_docs(rows, documents) if documents else rows
    partition_columns = [
        "_table",
        *(column for column in partition_by if column in rows.columns),
    ]
    is_rebalanced = not steps and len(partition_columns) > len(partition_by)

    with Scratch(lake.spark) as scratch:
        staged, metrics = scratch.save_measured(
            rebalance_for_write(rows, partition_columns),
            ["count(*) AS rows"],
            ["_table"],
        )
        n_rows = metrics["rows"]

        def infer_shapes() -> dict[str, DocumentShape]:
            return (
                flatten.infer_shapes(staged.filter(_IS_RECORD), "_table", n_rows)
                if documents
                else {}
            )

        def write_table(target: _Target) -> TableWrite:
            table = lake.table(target.route)
            label = _route_label(target.route)
            if not target.upserts and not table.exists():
                _log.warning(
                    "ignored %d deletes for the unknown table %r",
                    target.deletes,
                    target.route.table_path,
                )
                return TableWrite(target.route, 0, target.deletes, None)
            shape = shapes.get(label)
            if (
                shape is not None
                and len(shape.kinds) > flatten.MAX_COLUMNS
                and table.exists()
            ):
                records_df = staged.filter(f"_table = '{label}' AND {_IS_RECORD}")
                shape = flatten.infer_shapes(
                    records_df, "_table", n_rows, table.version().schema.names
                )[label]
            changes_df = _build_changes(staged, target, table, shape, steps)
            options = (
                {"replace_rows": replace_rows, "newer_by": newer_by}
                if target.upserts
                else {}
            )
            if is_rebalanced:
                options["matches"] = MatchCounts(
                    existing_tables[label][1].number if label in existing_tables else 0,
                    target.effects,
                )
            version = table.merge(changes_df, partition_by, **options)
            return TableWrite(
                target.route, target.upserts, target.deletes, version, shape
            )

        def quarantine_rejected() -> None:
            if any(target.rejected for target in targets):
                rejected_df = staged.filter("_action = 'rejected'").select(
                    *RECORD_KEY, "_rejected.*"
                )
                lake.rejected_records.add(rejected_df, n_rows)

        targets, shapes = run_in_parallel(
            lake.spark,
            [
                partial(_collect_targets, coalesce_if_small(staged, n_rows)),
                infer_shapes,
            ],
        )
        # Validate catalog names before merging, so that a name collision leaves every table unchanged.
        lake.claim(target.route for target in targets if target.upserts)
        write_tasks = (
            partial(write_table, target)
            for target in targets
            if target.upserts or target.deletes
        )
        _, *results = run_in_parallel(lake.spark, [quarantine_rejected, *write_tasks])
        return results


def delete_batch(lake: Lake, deletes: DataFrame) -> list[TableWrite]:
    """Delete records from their tables. Deletes for a nonexistent table are reported without creating it."""
    keys_df = deletes.select(*RECORD_KEY).distinct()
    return write_batch(lake, keys_df.limit(0), keys_df)


def run_steps(rows: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the transformation steps to the rows in order."""
    return reduce(DataFrame.transform, steps, rows)


def _route_label(route: Route) -> str:
    """Compute :data:`_LABEL` for a route: a hash that is safe as a folder name whatever the route contains."""
    return md5(
        ",".join(part.encode().hex().upper() for part in route.parts).encode()
    ).hexdigest()


def _prepare_upserts(upserts: DataFrame) -> DataFrame:
    rows = merge.with_digest(upserts)
    if "defect" in rows.columns:
        action_expr = "IF(defect IS NULL, 'upsert', 'rejected') AS _action"
        rejected_expr = (
            "IF(defect IS NULL, NULL, struct(defect AS reason, doc)) AS _rejected"
        )
        return rows.selectExpr("* EXCEPT (defect)", action_expr, rejected_expr)
    return rows.selectExpr("*", "'upsert' AS _action")


def _label_changes(rows: DataFrame, deletes: DataFrame | None) -> DataFrame:
    label_exprs = "_action = 'delete' AS _delete", f"{_LABEL} AS _table"
    if deletes is None:
        return rows.selectExpr("*", *label_exprs)
    changes_df = rows.unionByName(
        deletes.selectExpr(*RECORD_KEY, "'delete' AS _action"), allowMissingColumns=True
    )
    # These two columns are also the join key for the stored-key lookup, so the window and join share one shuffle.
    is_deleted = "_id IS NOT NULL AND any(_delete) OVER (PARTITION BY _id, _table)"
    action_expr = (
        f"IF(_action = 'upsert' AND {is_deleted}, 'overruled', _action) AS _action"
    )
    return changes_df.selectExpr("*", *label_exprs).selectExpr(
        "* EXCEPT (_action)", action_expr
    )


def _collect_targets(staged: DataFrame) -> list[_Target]:
    action_counts = (
        f"count_if({_IS_RECORD})",
        "count_if(_action = 'delete')",
        "count_if(_action = 'rejected')",
    )
    actions_df = staged.selectExpr(
        *ROUTE_KEY, "_action", f"IF({_IS_CHANGE}, _effect, NULL) AS _effect"
    )
    table_counts = (
        actions_df.groupBy(*ROUTE_KEY)
        .agg(*exprs(*action_counts, *EFFECT_COUNTS))
        .collect()
    )
    return sorted(
        _Target(Route(*row[:3]), *row[3:6], dict(zip(EFFECTS, row[6:])))
        for row in table_counts
    )


def _build_changes(
    staged: DataFrame,
    target: _Target,
    table: Table,
    shape: DocumentShape | None,
    steps: Sequence[Step],
) -> DataFrame:
    rows = staged.filter(f"_table = '{_route_label(target.route)}' AND {_IS_CHANGE}")
    if not target.upserts:
        return rows.select("_id", "_delete", "_effect")
    rows = rows.drop(*_STAGING_COLUMNS)
    existing_columns = table.version().schema.names if table.exists() else ()
    rows = (
        evolution.resolve_case_collisions(rows, existing_columns)
        if shape is None
        else flatten.expand_to_columns(rows, shape, existing_columns)
    )
    if not steps:
        return rows
    upserts = run_steps(
        rows.filter("NOT _delete").drop("_delete", "_effect", DIGEST), steps
    )
    deletes = rows.filter("_delete").select("_id", "_delete")
    return upserts.selectExpr("*", "false AS _delete").unionByName(
        deletes, allowMissingColumns=True
    )
