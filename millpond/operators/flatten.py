"""Flatten nested records into one column per leaf field. Arrays are treated as leaves and keep their nested structure."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, inline_outer, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millpond.functions.leaves import (
    SEPARATOR,
    flatten_documents,
    leaf_cells,
    leaf_entries,
)
from millpond.functions.sql import exprs, literal, quote_identifier
from millpond.operators import evolution
from millpond.operators.evolution import ALL_FIELDS, ORIGINAL_KINDS, WIDE_INTEGER
from millpond.operators.frames import coalesce_if_small

# Documents with dynamic keys have an unbounded number of fields. Fields beyond this column limit are stored as JSON.
MAX_COLUMNS = 4_096

_TYPE_OF_KIND = {
    "null": NullType(),
    "boolean": BooleanType(),
    "integer": LongType(),
    "decimal": WIDE_INTEGER,
    "fraction": DoubleType(),
    "string": StringType(),
    "list": ArrayType(NullType()),
    "empty_list": ArrayType(NullType()),
}


@dataclass
class DocumentShape:
    """Inferred schema of a group of documents: the value kinds seen in each field and the types of its array fields.

    With more than :data:`MAX_COLUMNS` fields, only the ``MAX_COLUMNS + 1`` most frequent ones and those that already
    have a column are included. Use :func:`surplus_cells` to list the fields without a column.
    """

    kinds: dict[str, set[str]] = field(default_factory=dict)
    list_types: dict[str, DataType] = field(default_factory=dict)

    def type_of(self, name: str) -> DataType:
        """Return the narrowest column type that fits all of the field's values."""
        types = (_TYPE_OF_KIND[kind] for kind in self.kinds[name])
        return reduce(
            evolution.widen_type, types, self.list_types.get(name, NullType())
        )

    def is_always_empty(self, name: str) -> bool:
        """Return whether the field's only non-null value is an empty array."""
        return self.kinds[name] - {"null"} == {"empty_list"}

    def is_mixed_text(self, name: str) -> bool:
        """Return whether the field has non-string values that are widened to string."""
        return self.type_of(name) == StringType() and not self.kinds[name] <= {
            "string",
            "null",
        }


def flatten_structs(rows: DataFrame) -> DataFrame:
    """Flatten each struct column into one column per leaf field, for records with a declared schema."""
    paths = list(_iter_leaf_paths(rows.schema))
    leaves = rows.selectExpr(*(".".join(map(quote_identifier, path)) for path in paths))
    return leaves.toDF(*(SEPARATOR.join(path) for path in paths))


def cells(records: DataFrame, *keep_cols: str, outer: bool = False) -> DataFrame:
    """Explode each ``doc`` into one row per leaf, with ``keep_cols`` followed by the :func:`leaf_cells` columns.

    With ``outer``, a document without leaves produces one row with null leaf columns.
    """
    return records.select(
        *keep_cols, (inline_outer if outer else inline)(leaf_cells("doc"))
    )


def surplus_cells(
    rows: DataFrame, columns: Collection[str], *keep_cols: str, doc: str = ALL_FIELDS
) -> DataFrame:
    """Return one row per ``doc`` leaf that is not in ``columns``, with ``keep_cols`` followed by the leaf's entry.

    See :func:`leaf_entries`. Rows without a ``doc`` produce no output.
    """
    if doc not in rows.columns:
        rows = rows.limit(0).withColumn(doc, lit(""))
    return rows.select(*keep_cols, inline(leaf_entries(doc))).filter(
        f"NOT {evolution.has_column_sql('column_name', columns)}"
    )


def type_name_sql(kinds: str) -> str:
    """Build SQL for the common type name of an array of kinds, or null if all are null. Lists map to ``array<variant>``."""
    kinds_by_type = {
        "boolean": "'boolean'",
        "bigint": "'integer'",
        WIDE_INTEGER.simpleString(): "'integer', 'decimal'",
        "double": "'integer', 'decimal', 'fraction'",
        "array<variant>": "'list', 'empty_list'",
    }
    cases = (
        f"WHEN forall({kinds}, kind -> kind IN ('null', {allowed})) THEN '{name}'"
        for name, allowed in kinds_by_type.items()
    )
    return f"CASE WHEN forall({kinds}, kind -> kind = 'null') THEN NULL {' '.join(cases)} ELSE 'string' END"


def with_flattened_docs(records: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """Replace the JSON columns ``doc_cols`` with ``_flat``, a schema-independent representation of their leaves."""
    return records.withColumn("_flat", flatten_documents(*doc_cols)).drop(*doc_cols)


def infer_shapes(
    flat_df: DataFrame, group_col: str, count: int, table_columns: Collection[str] = ()
) -> dict[str, DocumentShape]:
    """Infer the shape of each group of flattened documents without sampling. ``count`` is an upper bound on the row count.

    Fields in ``table_columns`` are included regardless of their frequency.
    """
    flat_df = coalesce_if_small(flat_df, count)
    # Most documents of a type have the same fields, so grouping first leaves few rows to parse and explode.
    kinds = (
        flat_df.groupBy(group_col, "_flat.kinds")
        .count()
        .selectExpr(
            group_col,
            "count",
            "explode(from_json(kinds, 'map<string, string>')) AS (name, kind)",
        )
    )
    lists = flat_df.selectExpr(
        group_col,
        "explode(from_json(_flat.lists, 'map<string, variant>')) AS (name, list)",
    )
    agg_exprs = exprs(
        "collect_set(kind) AS kinds",
        "schema_of_variant_agg(list) AS list_type",
        "sum(count) AS count",
    )
    fields = coalesce_if_small(
        kinds.unionByName(lists, allowMissingColumns=True), count
    ).groupBy(group_col, "name")
    rank_expr = f"row_number() OVER (PARTITION BY {group_col} ORDER BY count DESC, name) AS rank"
    ranked = fields.agg(*agg_exprs).selectExpr(
        group_col, "name", "kinds", "list_type", rank_expr
    )
    shapes: dict[str, DocumentShape] = defaultdict(DocumentShape)
    field_filter = f"rank <= {MAX_COLUMNS + 1} OR {evolution.has_column_sql('name', table_columns)}"
    for key, name, field_kinds, list_type, _ in ranked.filter(field_filter).collect():
        shapes[key].kinds[name] = set(field_kinds)
        if "list" in field_kinds:
            shapes[key].list_types[name] = _parse_list_type(list_type)
    return shapes


def expand_to_columns(
    flat_df: DataFrame, shape: DocumentShape, table_columns: Collection[str] = ()
) -> DataFrame:
    """Expand ``_flat`` into one typed column per field, using names compatible with ``table_columns``.

    Other input columns take precedence over fields of the same name. An always-empty array has no inferable element
    type, so it is skipped unless the table already has its column. If the column limit is exceeded, the most frequent
    fields get columns and every row also stores all of its fields in :data:`ALL_FIELDS`. No columns are added after
    that, because they would be missing the values of earlier rows.
    """
    base_cols, table_columns = [
        column for column in flat_df.columns if column != "_flat"
    ], dict.fromkeys(table_columns)
    assigned_names = evolution.assign_column_names(
        shape.kinds, [*table_columns, *base_cols]
    )
    columns = {
        name: column
        for name, column in sorted(assigned_names.items())
        if column not in base_cols
        and (column in table_columns or not shape.is_always_empty(name))
    }
    select_exprs = [quote_identifier(column) for column in base_cols]
    new_fields = [
        name
        for name in shape.kinds
        if name in columns and columns[name] not in table_columns
    ]
    overflow_fields = set(
        new_fields
        if ALL_FIELDS in table_columns
        else new_fields[max(0, MAX_COLUMNS - len(table_columns)) :]
    )
    if overflow_fields or len(shape.kinds) > MAX_COLUMNS or ALL_FIELDS in table_columns:
        columns = {
            name: column
            for name, column in columns.items()
            if name not in overflow_fields
        }
        select_exprs.append(f"_flat.fields AS {ALL_FIELDS}")
    schema = StructType([StructField(name, shape.type_of(name)) for name in columns])
    if columns:
        aliases = ", ".join(map(quote_identifier, columns.values()))
        # Spark's JSON reader reserves a name for corrupt records. Make it longer than any field name to avoid a collision.
        options = (
            f"map('columnNameOfCorruptRecord', {literal(max(columns, key=len) + '_')})"
        )
        select_exprs.append(
            f"inline(array(from_json(_flat.fields, {literal(schema.json())}, {options}))) AS ({aliases})"
        )
    if mixed_columns := {
        name: column for name, column in columns.items() if shape.is_mixed_text(name)
    }:
        select_exprs.append(f"{_original_kinds(mixed_columns)} AS {ORIGINAL_KINDS}")
    return flat_df.selectExpr(*select_exprs)


def _original_kinds(columns: dict[str, str]) -> str:
    entries = ", ".join(
        f"{literal(column)}, kinds[{literal(name)}]" for name, column in columns.items()
    )
    kinds_by_column = f"transform(array(from_json(_flat.kinds, 'map<string, string>')), kinds -> map({entries}))[0]"
    return (
        f"map_filter({kinds_by_column}, (name, kind) -> kind NOT IN ('string', 'null'))"
    )


def _iter_leaf_paths(struct: StructType) -> Iterator[tuple[str, ...]]:
    for struct_field in struct:
        if isinstance(struct_field.dataType, StructType):
            yield from (
                (struct_field.name, *subpath)
                for subpath in _iter_leaf_paths(struct_field.dataType)
            )
        else:
            yield (struct_field.name,)


@lru_cache(maxsize=1024)
def _parse_list_type(variant_schema: str) -> DataType:
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT< ", variant_schema
    )
    return _to_parquet_type(DataType.fromDDL(ddl))


def _to_parquet_type(inferred: DataType) -> DataType:
    """Make a type inferred from variants Parquet-compatible. Values without a common schema remain JSON strings."""
    match inferred:
        case ArrayType():
            return ArrayType(_to_parquet_type(inferred.elementType))
        case StructType() if inferred.names and not evolution.has_case_collision(
            set(inferred.names)
        ):
            return StructType(
                [StructField(f.name, _to_parquet_type(f.dataType)) for f in inferred]
            )
        case StructType() | VariantType():
            return StringType()
        case DecimalType():
            return (
                WIDE_INTEGER
                if inferred.scale == 0 and inferred.precision > 18
                else DoubleType()
            )
    return inferred
