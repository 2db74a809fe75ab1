"""Schema evolution jobs: merge current cases into tables built from an older dump with different fields and types."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.sql import exprs, literal, is_in, quote_identifier
from millpond.lake.table import Table
from millpond.lake.writer import TableWrite, write_batch
from millpond.model import CASE_TOPIC, RECORD_KEY, ROUTE_KEY, Route
from millpond.operators import flatten, records
from millpond.operators.evolution import ALL_FIELDS, find_column_for_field
from millpond.plans.workspace import Workspace, string_columns
from millpond.sources.dump import parse_dump_records

_TABLE = ("tenant", "record_type")
_LISTS = {"list", "empty_list"}
_IS_PROPERTY = "startswith(column_name, 'properties__')"
_HAS_NO_LIST = f"NOT exists(kinds, kind -> {is_in('kind', _LISTS)})"


@dataclass(frozen=True)
class _MergeResult:
    """A table's base and update writes, and the ``docs`` from both. A write is None if that side had no records."""

    table: Table
    base: TableWrite | None
    update: TableWrite | None
    docs: DataFrame

    @property
    def has_surplus(self) -> bool:
        """Whether the table has overflow fields, which exceed its column limit."""
        return ALL_FIELDS in self.table.version().schema.names

    def kinds(self, prefix: str = "") -> dict[str, set[str]]:
        """Return the value kinds seen in either write for each non-overflow field that starts with ``prefix``."""
        kinds_per_write = [
            write.shape.kinds for write in (self.base, self.update) if write is not None
        ]
        names = sorted(
            {
                name
                for field_kinds in kinds_per_write
                for name in field_kinds
                if name.startswith(prefix)
            }
        )
        if self.has_surplus:
            schema = self.table.version().schema
            names = [
                name
                for name in names
                if find_column_for_field(name, schema) is not None
            ]
        return {
            name: {
                kind
                for field_kinds in kinds_per_write
                for kind in field_kinds.get(name, ())
            }
            for name in names
        }

    def surplus_kinds(self) -> DataFrame:
        """Return the ``base_kinds``, ``update_kinds`` and combined ``kinds`` of each overflow field."""
        agg_exprs = exprs(
            "collect_set(kind) AS kinds",
            "collect_set(IF(_updated, NULL, kind)) AS base_kinds",
            "collect_set(IF(_updated, kind, NULL)) AS update_kinds",
        )
        return (
            self.surplus_cells(self.docs, "doc").groupBy("column_name").agg(*agg_exprs)
        )

    def surplus_cells(self, rows: DataFrame, doc: str = ALL_FIELDS) -> DataFrame:
        """Extract the cells of overflow fields from ``rows``."""
        return flatten.surplus_cells(
            rows, self.table.version().schema.names, "_id", "_updated", doc=doc
        )


def merge_keeping_old_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, preserving the values of columns missing from the updates. Return each string property and its origin."""

    def get_string_cells(result: _MergeResult) -> DataFrame:
        df = result.table.read()
        string_fields = [
            name
            for name, kinds in result.kinds("properties__").items()
            if kinds <= {"string", "null"}
        ]
        cells_df = _unpivot(
            df,
            {name: _column_or_null_sql(df, name) for name in string_fields},
            "text_value",
            "string",
            "_updated",
        )
        is_supplied = is_in(
            "column_name", result.update.shape.kinds if result.update else ()
        )
        cells_df = cells_df.selectExpr("*", f"{is_supplied} AS is_supplied")
        if result.has_surplus:
            fields_df = result.surplus_kinds().filter(
                "forall(kinds, kind -> kind IN ('string', 'null'))"
            )
            overflow_df = (
                result.surplus_cells(df)
                .filter(_IS_PROPERTY)
                .join(fields_df, "column_name")
            )
            overflow_df = overflow_df.selectExpr(
                "*", "text AS text_value", "size(update_kinds) > 0 AS is_supplied"
            )
            cells_df = cells_df.union(overflow_df.select(*cells_df.columns))
        return cells_df.selectExpr(
            "*", "IF(_updated AND is_supplied, 'update', 'base') AS origin"
        )

    columns = string_columns("_id", "column_name", "text_value", "origin")
    return _merge_and_read(
        Workspace(spark, data_dir), get_string_cells, columns
    ).filter("text_value IS NOT NULL")


def merge_replacing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge whole rows, clearing fields removed upstream. Return non-null and cleared counts per property column."""

    def get_non_null_flags(result: _MergeResult) -> DataFrame:
        names = [
            name
            for name, kinds in result.kinds("properties__").items()
            if not kinds & _LISTS
        ]
        after_df = result.table.read()
        before_df = (
            result.table.read(result.base.version.number)
            if result.base
            else after_df.limit(0)
        )
        joined_df = _filled(after_df, names, "new").join(
            _filled(before_df, names, "old"), "_id", "left"
        )
        flags = {
            name: f"struct(old[{index}] IS TRUE, new[{index}])"
            for index, name in enumerate(names)
        }
        cells_df = _unpivot(
            joined_df, flags, "cell", "struct<was_filled boolean, is_filled boolean>"
        )
        if result.has_surplus:
            join_keys = ["_id", "column_name"]
            fields_df = result.surplus_kinds().filter(
                f"{_IS_PROPERTY} AND {_HAS_NO_LIST}"
            )
            old_df = result.surplus_cells(before_df).selectExpr(
                *join_keys, "kind != 'null' AS old"
            )
            new_df = result.surplus_cells(after_df).selectExpr(
                *join_keys, "kind != 'null' AS new"
            )
            overflow_df = old_df.join(new_df, join_keys, "full").join(
                fields_df, "column_name", "left_semi"
            )
            cell_expr = (
                "struct(old IS TRUE AS was_filled, new IS TRUE AS is_filled) AS cell"
            )
            cells_df = cells_df.unionByName(
                overflow_df.selectExpr(*join_keys, cell_expr)
            )
        return cells_df.selectExpr("*", "cell.*")

    columns = {"column_name": "string", "was_filled": "boolean", "is_filled": "boolean"}
    agg_exprs = exprs(
        "count_if(was_filled) AS filled_before",
        "count_if(is_filled) AS filled_after",
        "count_if(was_filled AND NOT is_filled) AS cleared",
    )
    cells_df = _merge_and_read(
        Workspace(spark, data_dir), get_non_null_flags, columns, replace_rows=True
    )
    return cells_df.groupBy(*_TABLE, "column_name").agg(*agg_exprs)


def merge_widening_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with type widening. Return the type changes recorded for each table, with post-merge non-null counts."""

    def get_widened_cells(result: _MergeResult) -> DataFrame:
        df = result.table.read()
        type_changes = result.table.version().notes.get("type_changes", {})
        cell_exprs = {}
        for name, kinds in result.kinds().items():
            # Integers wider than 64 bits are stored exactly, but reported as double like any other non-bigint number.
            recorded_types = type_changes.get(
                find_column_for_field(name, df.schema), ()
            )
            types = [
                sql_type.replace("decimal(38,0)", "double")
                for sql_type in recorded_types
            ]
            if types and types[0] != types[1] and not kinds & _LISTS:
                cell_exprs[name] = (
                    f"struct({', '.join(map(literal, types))}, {_column_or_null_sql(df, name)} IS NOT NULL)"
                )
        cell_type = "struct<base_type string, update_type string, merged_type string, is_filled boolean>"
        widened_df = _unpivot(df, cell_exprs, "cell", cell_type).selectExpr(
            "column_name", "cell.*"
        )
        return (
            widened_df.unionByName(_get_widened_overflow_cells(result, df))
            if result.has_surplus
            else widened_df
        )

    change_cols = string_columns(
        "column_name", "base_type", "update_type", "merged_type"
    )
    cells_df = _merge_and_read(
        Workspace(spark, data_dir),
        get_widened_cells,
        {**change_cols, "is_filled": "boolean"},
    )
    return cells_df.groupBy(*_TABLE, *change_cols).agg(
        *exprs("count_if(is_filled) AS filled_rows")
    )


def _get_widened_overflow_cells(result: _MergeResult, rows: DataFrame) -> DataFrame:
    """Return the cells of overflow fields whose base and update types differ."""
    kind_cols = {
        "base_type": "base_kinds",
        "update_type": "update_kinds",
        "merged_type": "kinds",
    }
    type_exprs = (
        f"replace({flatten.type_name_sql(kind_cols[name])}, 'decimal(38,0)', 'double') AS {name}"
        for name in kind_cols
    )
    fields_df = (
        result.surplus_kinds()
        .filter(_HAS_NO_LIST)
        .selectExpr("column_name", *type_exprs)
    )
    cells_df = result.surplus_cells(rows).selectExpr(
        "column_name", "kind != 'null' AS is_filled"
    )
    return cells_df.join(fields_df.filter("base_type != update_type"), "column_name")


def _merge_and_read(
    workspace: Workspace,
    query: Callable[[_MergeResult], DataFrame],
    columns: Mapping[str, str],
    **merge_options,
) -> DataFrame:
    """Load the dump, upsert the current cases, and union the results of running ``query`` on each table."""

    def prepare_cases(df: DataFrame, is_update: bool) -> DataFrame:
        cases_df = records.with_record_type(df).filter(workspace.allowed.condition)
        return cases_df.selectExpr(*RECORD_KEY, "doc", f"{is_update} AS _updated")

    def write_cases(rows: DataFrame) -> dict[Route, TableWrite]:
        return {
            write.route: write
            for write in write_batch(
                workspace.lake, rows, documents=["doc"], **merge_options
            )
        }

    def query_table(route: Route, table: Table) -> DataFrame:
        route_filter = " AND ".join(
            f"{column} = {literal(value)}"
            for column, value in zip(ROUTE_KEY, route.parts)
        )
        return query(
            _MergeResult(
                table,
                base_writes.get(route),
                update_writes.get(route),
                base_df.union(updates_df).filter(route_filter),
            )
        )

    base_df = prepare_cases(
        parse_dump_records(workspace.inputs.table("case_dump")), is_update=False
    )
    updates_df = prepare_cases(workspace.inputs.records(CASE_TOPIC), is_update=True)
    base_writes = write_cases(base_df)
    update_writes = write_cases(updates_df)
    return workspace.lake.read_each(query_table, columns).drop("topic")


def _column_or_null_sql(rows: DataFrame, field: str) -> str:
    column = find_column_for_field(field, rows.schema)
    return "NULL" if column is None else quote_identifier(column)


def _filled(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
    flags = ", ".join(
        f"{_column_or_null_sql(rows, field)} IS NOT NULL" for field in fields
    )
    return rows.selectExpr("_id", f"array({flags}) AS {name}")


def _unpivot(
    rows: DataFrame,
    value_exprs: Mapping[str, str],
    name: str,
    sql_type: str,
    *keep_cols: str,
) -> DataFrame:
    """Unpivot to one row per ``_id`` and ``column_name``. Unlike ``DataFrame.unpivot``, allows zero value columns."""
    entries = ", ".join(
        f"{literal(field)}, {value_expr}" for field, value_expr in value_exprs.items()
    )
    map_expr = f"CAST(map({entries}) AS map<string, {sql_type}>)"
    return rows.selectExpr(
        "_id", *keep_cols, f"explode({map_expr}) AS (column_name, {name})"
    )
