"""Jobs that assign month partitions to stored documents, flatten them and infer their schemas."""

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.json_fields import Field
from millpond.functions.sql import exprs, literal, quote_identifier
from millpond.functions.times import month_label, try_parse_timestamp
from millpond.lake.table import Table
from millpond.lake.writer import write_batch
from millpond.model import FORM_TOPIC, RECORD_KEY, Route
from millpond.operators import flatten, profiling, records
from millpond.operators.evolution import ALL_FIELDS
from millpond.plans.workspace import Workspace, string_columns
from millpond.sources import dump

_TABLE_KEY = ("topic", "tenant", "record_type")

_DUMP_FIELDS = {
    "name": Field("name"),
    "owner_id": Field("owner_id"),
    "closed": Field("closed", "boolean"),
    "opened_on": Field("opened_on"),
}


def record_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month partition of each case and form, or the reason it has none."""
    status_expr = "CASE WHEN time_text IS NULL THEN 'missing' WHEN month IS NULL THEN 'invalid' ELSE 'ok' END AS status"
    parsed_df = records.parse_headers(Workspace(spark, data_dir).inputs.records())
    return parsed_df.selectExpr("topic", "_id", "time_text", status_expr, "month")


def form_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each form into one row per leaf field, regardless of its schema."""
    return flatten.cells(
        Workspace(spark, data_dir).inputs.records(FORM_TOPIC), "_id"
    ).selectExpr(
        "_id AS form_id",
        "column_name",
        "IF(kind IN ('integer', 'fraction'), 'number', kind) AS kind",
        "IF(kind IN ('string', 'boolean'), text, NULL) AS text_value",
        "IF(kind IN ('integer', 'fraction'), double(text), NULL) AS number_value",
        "list_length",
    )


def wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide table per tenant and record type, and return each column's type and non-null count.

    Overflow fields, which exceed a table's column limit, are reported as if they were columns.
    """
    workspace = Workspace(spark, data_dir)
    write_batch(
        workspace.lake,
        _read_typed_records(workspace).select(*RECORD_KEY, "doc"),
        documents=["doc"],
    )

    def profile_columns(_: Route, table: Table) -> DataFrame:
        df = table.read()
        names = ", ".join(literal(column.name) for column in df.schema)
        types = ", ".join(
            literal(column.dataType.simpleString()) for column in df.schema
        )
        non_null_flags = ", ".join(
            f"bigint({quote_identifier(column.name)} IS NOT NULL)"
            for column in df.schema
        )
        cells_expr = (
            f"arrays_zip(array({names}), array({types}), array({non_null_flags}))"
        )
        profile_df = df.selectExpr(
            f"inline({cells_expr}) AS (column_name, data_type, n_filled)",
            "1L AS n_rows",
        )
        return (
            profile_df.unionByName(_profile_overflow_fields(df))
            if ALL_FIELDS in df.columns
            else profile_df
        )

    columns = {
        **string_columns("column_name", "data_type"),
        "n_rows": "bigint",
        "n_filled": "bigint",
    }
    return (
        workspace.lake.read_each(profile_columns, columns)
        .groupBy(*_TABLE_KEY, "column_name", "data_type")
        .agg(*exprs("sum(n_rows) AS row_count", "sum(n_filled) AS filled_rows"))
    )


def flat_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case revisions with nested structs flattened into top-level columns."""
    return flatten.flatten_structs(
        Workspace(spark, data_dir).inputs.table("case_revisions")
    )


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the documents of each tenant and record type."""
    return profiling.infer_column_types(
        _read_typed_records(Workspace(spark, data_dir)), _TABLE_KEY
    )


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which list fields become columns. Always-empty lists do not, to avoid locking in a wrong element type."""
    return profiling.profile_list_columns(
        _read_typed_records(Workspace(spark, data_dir)), _TABLE_KEY
    )


def name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct fields whose flattened column names collide, ignoring case."""
    return profiling.find_name_collisions(
        _read_typed_records(Workspace(spark, data_dir)), _TABLE_KEY
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect form fields that are added, are dropped or change type from one arrival month to the next."""
    workspace = Workspace(spark, data_dir)
    forms_df = _read_typed_records(workspace, FORM_TOPIC).selectExpr(
        "*", f"{month_label('saved_at')} AS period"
    )
    return profiling.detect_schema_drift(
        forms_df, ("tenant", "record_type"), workspace.scratch
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column per form type, to help choose partition and filter columns."""
    return profiling.profile_string_cardinality(
        _read_typed_records(Workspace(spark, data_dir), FORM_TOPIC), ["record_type"]
    )


def load_case_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the case dump into a typed table, keeping each case's last occurrence and quarantining malformed lines."""
    workspace = Workspace(spark, data_dir)
    parsed_df = dump.parse_lines(workspace.inputs.table("case_dump"), _DUMP_FIELDS)
    lines_df = workspace.scratch.save(
        parsed_df.withColumn("line_text", *exprs("IF(reason IS NULL, NULL, line_text)"))
    )
    workspace.lake.rejected_lines.add(lines_df.filter("reason IS NOT NULL"))
    cases_df = dump.deduplicate_lines(
        lines_df, "line_no", "tenant", "record_type", *_DUMP_FIELDS
    ).selectExpr(
        "_id",
        "line_no",
        "copies",
        "tenant",
        "record_type",
        "name",
        "owner_id",
        "closed",
        f"{try_parse_timestamp('opened_on')} AS opened_at",
    )
    table = workspace.new_table()
    table.create(cases_df)
    return table.read()


def _profile_overflow_fields(df: DataFrame) -> DataFrame:
    """Return the type and non-null count of each overflow field, excluding lists that are always empty."""
    agg_exprs = exprs(
        "collect_set(kind) AS kinds", "count_if(kind != 'null') AS n_filled"
    )
    fields_df = (
        flatten.surplus_cells(df, df.columns).groupBy("column_name").agg(*agg_exprs)
    )
    return (
        fields_df.filter("array_remove(kinds, 'null') != array('empty_list')")
        .selectExpr(
            "column_name",
            f"coalesce({flatten.type_name_sql('kinds')}, 'string') AS data_type",
            "n_filled",
        )
        .withColumn("n_rows", *exprs(f"{df.count()}L"))
    )


def _read_typed_records(workspace: Workspace, *topics: str) -> DataFrame:
    """Read the stored records that declare a type."""
    return records.with_record_type(workspace.inputs.records(*topics)).filter(
        "raw_type IS NOT NULL"
    )
