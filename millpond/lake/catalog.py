"""Catalog of a lake's tables, addressed by route or by name."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from millpond.concurrency import run_in_parallel
from millpond.files import Files
from millpond.functions.sql import literal, quote_identifier
from millpond.lake.journal import Journal
from millpond.lake.publishing import (
    CatalogName,
    Database,
    TableNameClash,
    is_valid_catalog_name,
)
from millpond.lake.table import CleanupResult, Table
from millpond.model import ROUTE_KEY, Route
from millpond.operators.evolution import field_value_sql
from millpond.operators.frames import union_or_empty

_EMPTY_NAME = "%"

_REJECTED_MESSAGE = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp_ntz",
    "reason": "string",
    "msg_value": "string",
}
_REJECTED_RECORD = dict.fromkeys(
    ("topic", "tenant", "record_type", "_id", "reason", "doc"), "string"
)
_REJECTED_LINE = {"line_no": "bigint", "reason": "string", "line_text": "string"}


class Lake:
    """A data lake with one table per route under ``<base>/<tenant>/<topic>/<record type>``, plus quarantine tables.

    If ``database`` is set, each table is registered there by name, and routes with conflicting names are rejected.
    Tables are read by path if there is no database or their name is not a valid metastore identifier.
    """

    def __init__(
        self, spark: SparkSession, base: str, database: str | None = "default"
    ):
        self.spark = spark
        self.base = base.rstrip("/")
        self.rejected_messages = Journal(
            spark, f"{self.base}/_quarantine/messages", _REJECTED_MESSAGE
        )
        self.rejected_records = Journal(
            spark, f"{self.base}/_quarantine/records", _REJECTED_RECORD
        )
        self.rejected_lines = Journal(
            spark, f"{self.base}/_quarantine/lines", _REJECTED_LINE
        )
        self._database = Database(spark, database) if database else None
        self._files = Files(spark, self.base)
        self._tables: dict[Route, Table] = {}

    def table(self, route: Route) -> Table:
        """Return the table for a route. The table may not exist yet."""
        if route not in self._tables:
            path = "/".join([self.base, *map(_escape_folder_name, route.parts)])
            can_register = self._database is not None and is_valid_catalog_name(
                route.table_name
            )
            name = (
                CatalogName(self._database, route.table_name) if can_register else None
            )
            self._tables.setdefault(route, Table(self.spark, path, name))
        return self._tables[route]

    def claim(self, routes: Iterable[Route]) -> None:
        """Raise :class:`TableNameClash` if any route's table name conflicts with another table's."""
        if self._database is None or not (
            new_routes := [route for route in routes if not self.table(route).exists()]
        ):
            return
        routes_by_name = {route.table_name: route for route in self.tables()}
        for route in new_routes:
            if (owner := routes_by_name.setdefault(route.table_name, route)) != route:
                raise TableNameClash(
                    f"{route} and {owner} would both be named {route.table_name}"
                )
            if (table := self.table(route)).name is not None:
                table.name.claim(table.path)

    def tables(self, topic: str | None = None) -> dict[Route, Table]:
        """Return all existing tables, optionally filtered by topic."""
        folders: list[tuple[str, ...]] = [()]
        for _ in ROUTE_KEY:
            folders = [
                (*parts, name)
                for parts in folders
                for name in self._files.names("/".join([self.base, *parts]))
            ]
        routes = sorted(Route(*map(_unescape_folder_name, names)) for names in folders)
        candidates = {
            route: self.table(route) for route in routes if topic in (None, route.topic)
        }
        return {route: table for route, table in candidates.items() if table.exists()}

    def read_fields(
        self, fields: Mapping[str, str], topic: str | None = None
    ) -> DataFrame:
        """Read ``fields`` (name to SQL type) from all tables, with null where a row has no matching value."""

        def select_fields(route: Route, table: Table) -> DataFrame:
            df = table.read()
            field_exprs = (
                f"{field_value_sql(name, sql_type, df.schema)} AS {quote_identifier(name)}"
                for name, sql_type in fields.items()
            )
            return df.selectExpr(
                f"{literal(route.table_name)} AS table_name", "_id", *field_exprs
            )

        return self.read_each(
            select_fields, {"table_name": "string", "_id": "string", **fields}, topic
        )

    def read_keys(self, topic: str | None = None) -> DataFrame:
        """Read the route and ``_id`` of every row in all tables, optionally filtered by topic."""
        return self.read_each(
            lambda _, table: table.read_ids(), {"_id": "string"}, topic
        )

    def read_each(
        self,
        query: Callable[[Route, Table], DataFrame],
        columns: Mapping[str, str],
        topic: str | None = None,
    ) -> DataFrame:
        """Run ``query`` on each table and union the results: route columns, then ``columns`` (name to SQL type)."""

        def query_table(route: Route, table: Table) -> DataFrame:
            route_exprs = (
                f"{literal(text)} AS {column}"
                for column, text in zip(ROUTE_KEY, route.parts)
            )
            return query(route, table).selectExpr(
                *route_exprs, *map(quote_identifier, columns)
            )

        results = run_in_parallel(
            self.spark,
            (partial(query_table, *entry) for entry in self.tables(topic).items()),
        )
        return union_or_empty(
            self.spark, results, {**dict.fromkeys(ROUTE_KEY, "string"), **columns}
        )

    def maintain(
        self,
        max_files: int | None = None,
        retention_hours: float = 0,
        route_filter: Callable[[Route], bool] | None = None,
    ) -> dict[Route, CleanupResult]:
        """Compact each table and expire its old versions, optionally only for routes matching ``route_filter``."""

        def maintain_table(table: Table) -> CleanupResult:
            table.compact(max_files)
            return table.drop_old_versions(retention_hours)

        tables = {
            route: table
            for route, table in self.tables().items()
            if route_filter is None or route_filter(route)
        }
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark,
                    (partial(maintain_table, table) for table in tables.values()),
                ),
            )
        )


def _escape_folder_name(text: str) -> str:
    """Percent-encode characters that could allow path traversal, hide the folder or be invalid on a file system."""
    name = quote(text, safe="")
    return (
        f"%{ord(name[0]):02X}{name[1:]}"
        if name.startswith((".", "_"))
        else name or _EMPTY_NAME
    )


def _unescape_folder_name(name: str) -> str:
    return "" if name == _EMPTY_NAME else unquote(name)
