"""Test that schema evolution is independent of row arrival order."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructType,
)

from millpond.operators import evolution
from millpond.operators.evolution import WIDE_INTEGER, widen_type
from tests.made_up import make_dataframe, collect_sorted_rows

_SCALAR_TYPES = [
    NullType(),
    BooleanType(),
    IntegerType(),
    LongType(),
    WIDE_INTEGER,
    DoubleType(),
    StringType(),
]
_type_strategy = st.recursive(
    st.sampled_from(_SCALAR_TYPES), lambda inner: inner.map(ArrayType), max_leaves=3
)
_field_names_strategy = st.sets(
    st.text("aAbB_.ß", max_size=3) | st.sampled_from(["_file", "_DIGEST", "${x}"])
)
_deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@_deterministic_settings
@given(_type_strategy, _type_strategy, _type_strategy)
def test_type_widening_is_commutative_and_associative(first, second, third):
    assert widen_type(first, second) == widen_type(second, first)
    assert widen_type(widen_type(first, second), third) == widen_type(
        first, widen_type(second, third)
    )


@pytest.mark.parametrize(
    ("left", "right", "wider"),
    [
        (NullType(), BooleanType(), BooleanType()),
        (LongType(), WIDE_INTEGER, WIDE_INTEGER),
        (LongType(), DoubleType(), DoubleType()),
        (LongType(), BooleanType(), StringType()),
        (ArrayType(LongType()), LongType(), StringType()),
    ],
)
def test_type_widening(left, right, wider):
    assert widen_type(left, right) == wider


@_deterministic_settings
@given(_field_names_strategy, _field_names_strategy)
def test_assigned_column_names_are_unique_and_stable(existing_fields, new_fields):
    initial_mapping = evolution.assign_column_names(existing_fields, ())
    updated_mapping = evolution.assign_column_names(
        existing_fields | new_fields, initial_mapping.values()
    )
    assert updated_mapping.items() >= initial_mapping.items()
    assert len(set(updated_mapping.values())) == len(updated_mapping)
    assert not evolution.has_case_collision(set(updated_mapping.values()))


def test_rejects_typed_columns_that_differ_only_by_case():
    with pytest.raises(ValueError, match="only by case"):
        evolution.evolve_schema(
            StructType().add("age", "long"), StructType().add("Age", "long")
        )


def test_struct_fields_in_arrays_are_resolved_by_name(spark):
    df = make_dataframe(
        spark, [([{"b": 1, "a": "x"}],)], "items array<struct<b bigint, a string>>"
    )
    target_schema = DataType.fromDDL(
        "items array<struct<a string, c boolean, b double>>, added int"
    )
    assert collect_sorted_rows(
        evolution.conform_to_schema(df, target_schema), "inline(items)", "added"
    ) == [("x", None, 1.0, None)]
