"""SQL predicates on ``tenant``, ``topic`` and ``raw_type`` that select the tenants and types to ingest.

Short lists are inlined so that they can be pushed down to the scan. Long lists are semi-joined through subqueries.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from millpond.functions import naming
from millpond.functions.sql import literal, is_in
from millpond.model import LOCATION_TOPIC, ROUTE_KEY
from millpond.operators.frames import create_global_view
from millpond.scratch import Scratch

MAX_WRITTEN_ENTRIES = 1_000


@dataclass(frozen=True)
class ConditionFilter:
    """Filters notices by a SQL ``condition`` on ``tenant``, ``topic``, ``raw_type`` and ``record_type``."""

    condition: str

    @classmethod
    def routes(cls, routes: DataFrame) -> Self:
        """Build a filter that matches exactly the routes in a materialised DataFrame."""
        route_expr = f"array({', '.join(ROUTE_KEY)})"
        return cls(
            _in_subquery(
                route_expr, f"SELECT {route_expr} FROM {create_global_view(routes)}"
            )
        )


class AllowList:
    """Allows the listed raw types of each topic, and all locations, for the listed tenants. Matching is exact.

    ``tenants`` has a ``tenant`` column and ``types`` has ``topic`` and ``raw_type``. Both may be any size and contain
    duplicates.
    """

    def __init__(self, tenants: DataFrame, types: DataFrame):
        combined = tenants.selectExpr(
            "string(NULL) AS topic", "tenant AS exact", "tenant AS stored"
        ).union(
            types.filter("topic IS NOT NULL").selectExpr(
                "topic", "raw_type", naming.record_type(types.sparkSession)
            )
        )
        entries = combined.filter("exact IS NOT NULL")
        self._entries = entries.selectExpr(
            "*",
            "trim(lower(exact)) AS loose",
            f"{naming.normalise_name('stored')} AS named",
        )
        self._first_entries = self._entries.coalesce(1).take(MAX_WRITTEN_ENTRIES + 1)
        use_view = len(self._first_entries) > MAX_WRITTEN_ENTRIES
        self._view = (
            create_global_view(
                Scratch(types.sparkSession).save(self._entries.distinct())
            )
            if use_view
            else None
        )

    @property
    def tenant_condition(self) -> str:
        """The tenant predicate, which can be evaluated without parsing a document."""
        return self._has_tenant("tenant", "exact")

    @property
    def condition(self) -> str:
        return self._admits("tenant", "raw_type", "exact")

    @property
    def lenient_condition(self) -> str:
        """Like ``condition``, but ignores case and surrounding spaces. Used to detect misspelt names."""
        return self._admits("trim(lower(tenant))", "trim(lower(raw_type))", "loose")

    @property
    def route_condition(self) -> str:
        """A predicate on ``tenant``, ``topic`` and ``record_type`` matching tables that can receive allowed notices."""
        return self._admits("tenant", "record_type", "stored")

    def name_condition(self, tenant: str, record_type: str) -> str:
        """Return a predicate that matches table name components to an allowed tenant and type for the ``topic``."""
        return self._admits(tenant, record_type, "named")

    def record_types(self, topic: str) -> list[str]:
        """Return the sorted, distinct record types of a topic."""
        types = (
            self._entries.filter(f"topic = {literal(topic)}")
            .select("stored")
            .distinct()
        )
        return sorted(name for (name,) in types.collect())

    def _admits(self, tenant: str, type_expr: str, match_column: str) -> str:
        if self._view:
            clauses = [
                _in_subquery(
                    f"(topic, {type_expr})",
                    f"SELECT topic, {match_column} FROM {self._view}",
                )
            ]
        else:
            by_topic: dict[str, list[str]] = {}
            for entry in (
                entry for entry in self._first_entries if entry.topic is not None
            ):
                by_topic.setdefault(entry.topic, []).append(entry[match_column])
            clauses = [
                f"topic = {literal(topic)} AND {is_in(type_expr, names)}"
                for topic, names in by_topic.items()
            ]
        type_condition = " OR ".join([f"topic = '{LOCATION_TOPIC}'", *clauses])
        return f"({self._has_tenant(tenant, match_column)} AND ({type_condition}))"

    def _has_tenant(self, tenant: str, match_column: str) -> str:
        if self._view:
            return _in_subquery(
                tenant, f"SELECT {match_column} FROM {self._view} WHERE topic IS NULL"
            )
        return is_in(
            tenant,
            (
                entry[match_column]
                for entry in self._first_entries
                if entry.topic is None
            ),
        )


def _in_subquery(expr: str, query: str) -> str:
    # A plain IN returns null for a null value, and Spark can only negate that with a nested loop join.
    return f"coalesce({expr} IN ({query}), false)"
