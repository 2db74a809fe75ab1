"""Traverse parent links to any depth in graphs that may contain cycles and dangling references."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from millpond.scratch import Scratch

_HOPS_PER_PASS = 4


def traverse_links(
    nodes: DataFrame, extend_expr: str, progress_expr: str, scratch: Scratch
) -> DataFrame:
    """Accumulate a ``trail`` for every node by following its links.

    ``nodes`` has a unique ``node``, a nullable ``link`` to the next node, and an initial ``trail``. The result has the
    same columns, with ``link`` null where the traversal reached an end, plus ``steps``, the number of nodes visited.

    ``extend_expr`` is SQL that extends a ``trail`` of ``steps`` nodes with ``next_trail``. ``progress_expr`` is SQL
    over ``trail`` and ``link`` that stops changing once a trail is complete, which ensures termination on cycles.

    Most nodes of a tree are leaves, so only internal nodes are traversed, and a final join extends every trail with
    their results. A parent with many children skews that left join, which adaptive query execution handles by splitting.
    """
    initial = nodes.selectExpr("*", "1L AS steps")
    parents = initial.join(
        nodes.selectExpr("link AS node").distinct(), "node", "left_semi"
    )
    state = _run_pointer_jumping(
        scratch.save(parents.select("node", "link", "trail", "steps")),
        extend_expr,
        progress_expr,
        scratch,
    )
    return _advance_one_hop(
        initial, _as_targets(state), extend_expr, progress_expr
    ).select(*initial.columns)


def _run_pointer_jumping(
    state: DataFrame, extend_expr: str, progress_expr: str, scratch: Scratch
) -> DataFrame:
    """Iterate until convergence. Each hop reuses the next node's trail from earlier passes, giving O(log depth) passes."""
    while True:
        targets = _as_targets(state)
        active_nodes = state.filter("link IS NOT NULL")
        for _ in range(_HOPS_PER_PASS):
            active_nodes = _advance_one_hop(
                active_nodes, targets, extend_expr, progress_expr
            )
        last_hop_metrics = Observation()
        state = scratch.save(
            active_nodes.selectExpr(
                *state.columns,
                f"NOT (({progress_expr}) <=> progress_before) AS advanced",
            )
            .union(state.filter("link IS NULL").selectExpr("*", "false AS advanced"))
            .observe(last_hop_metrics, expr("count_if(advanced) AS advanced"))
            .drop("advanced")
        )
        if not last_hop_metrics.get.get("advanced"):
            return state


def _as_targets(state: DataFrame) -> DataFrame:
    return state.toDF("next_node", "next_link", "next_trail", "next_steps")


def _advance_one_hop(
    nodes: DataFrame, targets: DataFrame, extend_expr: str, progress_expr: str
) -> DataFrame:
    # Finished nodes join on their own id and ignore the match. A null join key would send them all to one task.
    joined = nodes.join(targets, expr("coalesce(link, node) = next_node"), "left")
    has_next = "link IS NOT NULL AND next_node IS NOT NULL"
    return joined.selectExpr(
        *(
            column
            for column in nodes.columns
            if column not in ("link", "trail", "steps", "progress_before")
        ),
        f"IF({has_next}, next_link, NULL) AS link",
        f"IF({has_next}, {extend_expr}, trail) AS trail",
        f"IF({has_next}, steps + next_steps, steps) AS steps",
        f"{progress_expr} AS progress_before",
    )
