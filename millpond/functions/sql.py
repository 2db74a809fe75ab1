"""Quoting and escaping for SQL identifiers and literals, both of which often come from input data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark substitutes ${...} variables in SQL text before parsing it.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def aliased_exprs(column_exprs: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of column names to SQL expressions.

    Pass-through columns are not aliased. Spark's constraint propagation generates a constraint for every combination
    of aliases of the columns in an expression, which effectively hangs planning on wide schemas.
    """
    return [
        (
            expr
            if expr == quote_identifier(name)
            else f"{expr} AS {quote_identifier(name)}"
        )
        for name, expr in column_exprs.items()
    ]


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(text) for text in sorted(set(values)))
    return f"{expression} IN ({in_list})" if in_list else "false"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``agg``, which does not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]
