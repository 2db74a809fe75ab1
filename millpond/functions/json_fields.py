"""Extract declared fields from JSON strings without type coercion.

A field is null if it is missing, null or of another JSON type: 5 is not a string and "true" is not a boolean.
Each JSON string is parsed once, regardless of how many fields are extracted.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from millpond.functions.sql import literal, aliased_exprs, quote_identifier

# The predicate that a value's schema_of_variant must satisfy for each SQL type.
_VARIANT_TESTS = {
    "boolean": "= 'BOOLEAN'",
    "bigint": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}
_JSON_OBJECT_START = r"\A\s*\{"


@dataclass(frozen=True)
class Field:
    """A dotted JSON path and its expected type: string, boolean, bigint, double (any number) or variant (any value)."""

    path: str
    type: str = "string"

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(self.path.split("."))


def strict_cast(variant: str, sql_type: str) -> str:
    """Build SQL that casts a variant to ``sql_type``, yielding null if its JSON type does not match."""
    if sql_type == "variant":
        return variant
    if sql_type == "string":
        # Anything can be cast to a string, but only a string can be cast to binary.
        return f"string(try_cast({variant} AS binary))"
    return f"IF(schema_of_variant({variant}) {_VARIANT_TESTS[sql_type]}, CAST({variant} AS {sql_type}), NULL)"


def variant_field(variant: str, key: str, sql_type: str = "string") -> str:
    """Build SQL that extracts one field from a variant, yielding null if the variant is not an object."""
    return strict_cast(f"try_variant_get({variant}, '$.{key}')", sql_type)


def extract_json_fields(
    rows: DataFrame, text: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Add one column per field from ``text``, which must be a valid JSON object. The parser skips undeclared fields."""
    variants = (
        ".".join(["_parsed", *map(quote_identifier, field.keys)])
        for field in fields.values()
    )
    return _expand_parsed_fields(
        rows,
        f"from_json({text}, {_schema_literal(fields)})",
        f"struct({_typed_fields_sql(variants, fields)})",
    )


def extract_validated_json_fields(
    rows: DataFrame, text: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Like :func:`extract_json_fields`, but for JSON that may be malformed.

    Also adds ``is_object``, which is true if ``text`` is exactly one valid JSON object.
    """
    # Spark's parser ignores content after the first value, so wrap the text in an array with its checksum.
    # The checksum is parsed as the second element only if the text was exactly one value.
    parse_expr = f"try_parse_json(concat('[', {text}, ',', crc32({text}), ']'))"
    is_single_value = f"try_variant_get(_parsed, '$[1]', 'bigint') = crc32({text})"
    is_object = f"{text} RLIKE {literal(_JSON_OBJECT_START)} AND {is_single_value}"
    variants = (
        f"try_variant_get(_parsed, {literal(f'$[0].{field.path}')})"
        for field in fields.values()
    )
    return _expand_parsed_fields(
        rows,
        parse_expr,
        f"IF({is_object}, struct({_typed_fields_sql(variants, fields)}, true AS is_object), NULL)",
    )


def _expand_parsed_fields(
    rows: DataFrame, parse_expr: str, struct_expr: str
) -> DataFrame:
    """Add the fields of ``struct_expr``, which references the result of ``parse_expr`` as ``_parsed``.

    Spark inlines an expression into every filter on its result, but never through a generator. Wrapping both steps
    in generators ensures that each is evaluated once per row.
    """
    parsed = rows.selectExpr("*", f"explode(array({parse_expr})) AS _parsed")
    return parsed.selectExpr("* EXCEPT (_parsed)", f"inline(array({struct_expr}))")


def _typed_fields_sql(variants: Iterable[str], fields: Mapping[str, Field]) -> str:
    cast_exprs = (
        strict_cast(variant, field.type)
        for variant, field in zip(variants, fields.values())
    )
    return ", ".join(aliased_exprs(dict(zip(fields, cast_exprs))))


def _schema_literal(fields: Mapping[str, Field]) -> str:
    return literal(_build_struct_ddl(field.keys for field in fields.values()))


def _build_struct_ddl(paths: Iterable[tuple[str, ...]]) -> str:
    field_ddls = []
    for key, group in groupby(sorted(set(paths)), key=lambda path: path[0]):
        child_paths = [path[1:] for path in group]
        field_ddls.append(
            f"{quote_identifier(key)}: {'variant' if child_paths == [()] else _build_struct_ddl(child_paths)}"
        )
    return f"struct<{', '.join(field_ddls)}>"
