"""Arrow UDFs that flatten JSON documents with unknown schemas.

A leaf is a non-object value nested only within objects. Its name is its keys joined by ``__``; on a name collision,
the later leaf overwrites the earlier one. This is the library's only executor-side Python: Spark's variant type does
not preserve key order or number formatting, and SQL cannot recurse within a row.
"""

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SEPARATOR = "__"

_KINDS = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "fraction",
    str: "string",
    list: "list",
}
_CELLS = pa.list_(
    pa.struct(
        {
            "column_name": pa.string(),
            "kind": pa.string(),
            "text": pa.string(),
            "list_length": pa.int64(),
        }
    )
)
_PATHS = pa.list_(
    pa.struct(
        {
            "folded_name": pa.string(),
            "name": pa.string(),
            "path": pa.string(),
            "occurrence": pa.int32(),
        }
    )
)
_ENTRIES = pa.list_(
    pa.struct(dict.fromkeys(("column_name", "kind", "text", "entry"), pa.string()))
)
_FLAT = pa.struct({"fields": pa.string(), "kinds": pa.string(), "lists": pa.string()})

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def leaf_cells(json_col: str) -> Column:
    """Return an array with the ``column_name``, ``kind``, ``text`` and ``list_length`` of each leaf.

    The kinds are null, boolean, integer, fraction (a number with a decimal point or an exponent), string and list.
    """
    return _apply_document_udf(_cells, _CELLS, json_col)


def leaf_paths(json_col: str) -> Column:
    """Return an array with the name and path of each leaf, including leaves overwritten in a name collision.

    ``path`` distinguishes leaves with the same ``name``. ``folded_name`` is the lowercased name, and ``occurrence``
    is the leaf's 1-based index among the document's leaves with that ``folded_name``.
    """
    return _apply_document_udf(_describe_leaf_paths, _PATHS, json_col)


def flatten_documents(*json_cols: str) -> Column:
    """Flatten and merge the documents into a struct of three JSON objects. Later documents override earlier ones.

    ``fields`` holds every value by name, ``lists`` only the non-empty lists, and ``kinds`` each value's storage
    type: a kind as in :func:`leaf_cells`, ``empty_list``, or ``decimal`` for an integer that exceeds 64 bits.
    """
    return _apply_document_udf(_flatten, _FLAT, *json_cols)


def leaf_entries(json_col: str) -> Column:
    """Return an array with each leaf's ``column_name``, ``text`` (strings only) and ``entry`` (JSON key-value pair).

    Each element also has a ``kind``, as in :func:`flatten_documents`.
    """
    return _apply_document_udf(_entries, _ENTRIES, json_col)


def _apply_document_udf(
    convert: Callable, result_type: pa.DataType, *json_cols: str
) -> Column:
    def convert_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        results = [
            convert(*(json.loads(text) for text in texts if text)) for texts in rows
        ]
        try:
            return pa.array(results, result_type)
        except UnicodeEncodeError:
            # JSON can encode lone surrogates but UTF-8 cannot. Replace them with "?", as Spark's parser does.
            return pa.array(
                json.loads(
                    json.dumps(results, ensure_ascii=False).encode(errors="replace")
                ),
                result_type,
            )

    return arrow_udf(convert_batch, from_arrow_type(result_type))(*json_cols)


def _collect_leaves(node: dict, prefix: str, leaves: dict) -> dict:
    for key, value in node.items():
        if isinstance(value, dict):
            _collect_leaves(value, f"{prefix}{key}{SEPARATOR}", leaves)
        else:
            leaves[prefix + key] = value
    return leaves


def _walk_leaf_paths(
    node: dict, prefix: str = "", path: str = ""
) -> Iterator[tuple[str, str]]:
    for key, value in node.items():
        if isinstance(value, dict):
            yield from _walk_leaf_paths(
                value, f"{prefix}{key}{SEPARATOR}", f"{path}[{key!r}]"
            )
        else:
            yield prefix + key, f"{path}[{key!r}]"


def _describe_leaf_paths(document: dict) -> list[tuple]:
    paths, name_counts = [], {}
    for name, path in _walk_leaf_paths(document):
        folded_name = name.lower()
        name_counts[folded_name] = name_counts.get(folded_name, 0) + 1
        paths.append((folded_name, name, path, name_counts[folded_name]))
    return paths


def _cells(document: dict) -> list[tuple]:
    return [
        (
            (name, "string", value, None)
            if type(value) is str
            else _non_string_cell(name, value)
        )
        for name, value in _collect_leaves(document, "", {}).items()
    ]


def _non_string_cell(name: str, value) -> tuple:
    kind = _KINDS[type(value)]
    text = None if kind in ("null", "list") else repr(value).lower()
    return name, kind, text, len(value) if kind == "list" else None


def _flatten(*documents: dict) -> dict:
    leaves = {}
    for document in documents:
        _collect_leaves(document, "", leaves)
    kinds = {
        name: "string" if type(value) is str else _storage_kind(value)
        for name, value in leaves.items()
    }
    lists = {name: leaves[name] for name, kind in kinds.items() if kind == "list"}
    return {
        "fields": json.dumps(leaves),
        "kinds": json.dumps(kinds),
        "lists": json.dumps(lists) if lists else None,
    }


def _entries(*documents: dict) -> list[tuple]:
    return [
        (
            name,
            _storage_kind(value),
            value if type(value) is str else None,
            json.dumps({name: value})[1:-1],
        )
        for document in documents
        for name, value in _collect_leaves(document, "", {}).items()
    ]


def _storage_kind(value) -> str:
    kind = _KINDS[type(value)]
    if kind == "list" and not value:
        return "empty_list"
    if kind == "integer" and not -(2**63) <= value < 2**63:
        return "decimal" if abs(value) < 10**38 else "fraction"
    return kind
