"""Schema evolution: columns are added and widened, never dropped or narrowed.

A column that has only held nulls keeps the void type in the stored schema, so its first non-null values determine
its type. Until then, readers see it as a string column.
"""

import re
from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from millpond.functions.sql import literal, aliased_exprs, is_in, quote_identifier

# Per-row map from column name to original type kind, for values that were cast to string.
ORIGINAL_KINDS = "_original_kinds"
# A hash of the row as ingested, which a merge uses to detect unchanged rows.
DIGEST = "_digest"
# All leaf fields of a document as one JSON object, for tables with too many fields to store as separate columns.
ALL_FIELDS = "_all_fields"

WIDE_INTEGER = DecimalType(38, 0)
JSON_OPTIONS = """map('timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                      'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType(), WIDE_INTEGER]
_VARIANT_TYPES = {"integer": "BIGINT", "fraction": "DOUBLE|DECIMAL", "list": "ARRAY"}
# Fields cannot use the names of internal columns, including the temporary ones added while a table is rewritten.
_TABLE_COLUMNS = {
    ORIGINAL_KINDS,
    DIGEST,
    "_file",
    "_metadata",
    "_tmp_metadata_row_index",
    ALL_FIELDS,
}
_FOLDER_COLUMNS = {"_before", "_part", "_version", "_write"}
_MERGE_COLUMNS = {
    "_delete",
    "_effect",
    "_filled",
    "_flat",
    "_id_hash",
    "_is_stored",
    "_old",
    "_stored",
    "_table",
}
_COMPACTION_COLUMNS = {"_files_needed", "_partition"}
_RESERVED_COLUMNS = {
    "",
    *_TABLE_COLUMNS,
    *_FOLDER_COLUMNS,
    *_MERGE_COLUMNS,
    *_COMPACTION_COLUMNS,
}


def widen_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common supertype of two types, falling back to string."""
    if left == right or right == NullType():
        return left
    if left == NullType():
        return right
    if left in _INTEGER_TYPES and right in _INTEGER_TYPES:
        return max(left, right, key=_INTEGER_TYPES.index)
    match left, right:
        case NumericType(), NumericType():
            return DoubleType()
        case ArrayType(), ArrayType():
            return ArrayType(widen_type(left.elementType, right.elementType))
        case StructType(), StructType() if not has_case_collision(
            {*left.names, *right.names}
        ):
            return _merge_struct_types(left, right)
    return StringType()


def evolve_schema(stored: StructType, incoming: StructType) -> StructType:
    """Return the result of merging the incoming schema into the stored schema."""
    incoming = as_nullable(incoming)
    if has_case_collision({*stored.names, *incoming.names}):
        raise ValueError(
            f"columns that differ only by case cannot share a table: {stored.names}, {incoming.names}"
        )
    merged = _merge_struct_types(stored, incoming)
    merged_types = get_column_types(merged)
    if any(
        _is_cast_to_string(field.dataType, merged_types[field.name])
        for field in (*stored, *incoming)
    ):
        return _merge_struct_types(
            merged,
            StructType().add(ORIGINAL_KINDS, MapType(StringType(), StringType())),
        )
    return merged


def type_changes(stored: StructType, incoming: StructType) -> dict[str, list[str]]:
    """Return the stored, incoming and merged type of each column whose type differs between the schemas."""
    new_types = get_column_types(as_nullable(incoming))
    return {
        name: [
            dtype.simpleString()
            for dtype in (
                old_type,
                new_types[name],
                widen_type(old_type, new_types[name]),
            )
        ]
        for name, old_type in get_column_types(stored).items()
        if name in new_types
        and old_type != new_types[name]
        and NullType() not in (old_type, new_types[name])
    }


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    """Select and cast columns to match ``schema``, whose types must be wide enough, and append any ``extra_exprs``."""
    return df.selectExpr(*build_conform_exprs(df.schema, schema), *extra_exprs)


def build_conform_exprs(source: StructType, target: StructType) -> list[str]:
    """Build the select expressions that convert rows from the ``source`` schema to the ``target`` schema."""
    source_types = get_column_types(as_nullable(source))
    target_types = get_column_types(to_reader_schema(target))
    exprs = {
        name: _cast_sql(
            quote_identifier(name), source_types.get(name, NullType()), dtype
        )
        for name, dtype in target_types.items()
    }
    kind_exprs = [
        f"IF({quote_identifier(name)} IS NULL, map(), map({literal(name)}, '{_get_type_kind(dtype.simpleString())}'))"
        for name, dtype in source_types.items()
        if name in target_types and _is_cast_to_string(dtype, target_types[name])
    ]
    if kind_exprs and ORIGINAL_KINDS in exprs:
        exprs[ORIGINAL_KINDS] = (
            f"map_concat(coalesce({exprs[ORIGINAL_KINDS]}, map()), {', '.join(kind_exprs)})"
        )
    return aliased_exprs(exprs)


def assign_column_names(
    fields: Iterable[str], existing_columns: Iterable[str]
) -> dict[str, str]:
    """Map each field to a column name, avoiding case collisions with other fields and ``existing_columns``.

    Spark column names are case-insensitive, so only one variant keeps its name: the existing one, or else the
    lowercase one. Other variants, and fields with a reserved name, get a hash suffix derived only from the field name.
    """
    canonical = {_fold_case(column): column for column in existing_columns}
    names = {}
    for field in sorted(fields, key=lambda field: (field != field.lower(), field)):
        is_valid = _fold_case(field) not in _RESERVED_COLUMNS and "${" not in field
        names[field] = (
            field
            if is_valid and canonical.setdefault(_fold_case(field), field) == field
            else _add_hash_suffix(field)
        )
    return names


def resolve_case_collisions(
    df: DataFrame, existing_columns: Iterable[str]
) -> DataFrame:
    """Add a hash suffix to each column that differs only by case from one of ``existing_columns``."""
    canonical = {_fold_case(column): column for column in existing_columns}
    names = [
        (
            column
            if canonical.get(_fold_case(column), column) == column
            else _add_hash_suffix(column)
        )
        for column in df.columns
    ]
    return df if names == df.columns else df.toDF(*names)


def find_column_for_field(field: str, schema: StructType) -> str | None:
    """Return the name of the column that stores a field, or None if there is no such column."""
    return next(
        (name for name in (_add_hash_suffix(field), field) if name in schema.names),
        None,
    )


def has_column_sql(name_expr: str, columns: Iterable[str]) -> str:
    """Return a SQL predicate that checks whether one of ``columns`` stores the field named by ``name_expr``."""
    columns = set(columns) - _RESERVED_COLUMNS
    suffixed = f"format_string('%s_%08x', replace({name_expr}, {literal('${')}, '{{'), crc32(binary({name_expr})))"
    return f"({is_in(name_expr, columns)} OR {is_in(suffixed, columns)})"


def field_value_sql(field: str, sql_type: str, schema: StructType) -> str:
    """Return SQL that evaluates to a field's value if its original type was ``sql_type``, and to null otherwise."""
    column = find_column_for_field(field, schema)
    if column is None and ALL_FIELDS in schema.names:
        value = f"from_json({ALL_FIELDS}, 'map<string, variant>')[{literal(field)}]"
        kind = _get_type_kind(sql_type)
        has_type = f"schema_of_variant({value}) RLIKE '^({_VARIANT_TYPES.get(kind, kind.upper())})'"
        return (
            f"IF({has_type}, try_variant_get({value}, '$', {literal(sql_type)}), NULL)"
        )
    stored_type = schema[column].dataType.simpleString() if column is not None else None
    if stored_type == "string" and ORIGINAL_KINDS in schema.names:
        kind = f"coalesce({ORIGINAL_KINDS}[{literal(column)}], 'string')"
        return f"IF({kind} = '{_get_type_kind(sql_type)}', try_cast({quote_identifier(column)} AS {sql_type}), NULL)"
    return (
        quote_identifier(column)
        if stored_type == sql_type
        else f"CAST(NULL AS {sql_type})"
    )


def as_nullable(dtype: DataType, null_type: DataType = NullType()) -> DataType:
    """Make a type recursively nullable, as when read from Parquet, and replace the void type with ``null_type``."""
    match dtype:
        case NullType():
            return null_type
        case ArrayType():
            return ArrayType(as_nullable(dtype.elementType, null_type))
        case MapType():
            return MapType(dtype.keyType, as_nullable(dtype.valueType, null_type))
        case StructType():
            return StructType(
                [
                    StructField(field.name, as_nullable(field.dataType, null_type))
                    for field in dtype
                ]
            )
    return dtype


def to_reader_schema(schema: StructType) -> StructType:
    """Return the schema exposed to readers: nullable, with void types replaced by string."""
    return as_nullable(schema, StringType())


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping from column name to data type."""
    return {field.name: field.dataType for field in schema}


def has_case_collision(names: set[str]) -> bool:
    """Return whether any two names collide under Spark's case-insensitive resolution."""
    return len({_fold_case(name) for name in names}) < len(names)


def _merge_struct_types(left: StructType, right: StructType) -> StructType:
    types = get_column_types(left)
    for field in right:
        types[field.name] = widen_type(
            types.get(field.name, NullType()), field.dataType
        )
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def _cast_sql(expr: str, source: DataType, target: DataType) -> str:
    if source == target:
        return expr
    if source == NullType():
        expr = "CAST(NULL AS string)"
    elif not isinstance(source, AtomicType):
        expr = f"to_json({expr}, {JSON_OPTIONS})"
    if isinstance(target, AtomicType):
        return f"CAST({expr} AS {target.simpleString()})"
    # Round-trip through JSON to match struct fields by name; a cast would match them by position.
    return f"from_json({expr}, {literal(target.json())}, {JSON_OPTIONS})"


def _is_cast_to_string(source: DataType, target: DataType) -> bool:
    return target == StringType() and source not in (StringType(), NullType())


def _get_type_kind(sql_type: str) -> str:
    base_type = re.match(r"\w+", sql_type)[0]
    return {"bigint": "integer", "double": "fraction", "array": "list"}.get(
        base_type, base_type
    )


def _fold_case(name: str) -> str:
    # Spark compares names character by character, so it also treats the dotted capital I as a plain I.
    return name.replace("İ", "I").upper().lower()


def _add_hash_suffix(field: str) -> str:
    return f"{field.replace('${', '{')}_{crc32(field.encode()):08x}"
