"""Classify changes against stored rows, using a single scan of the key columns across any number of tables."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millpond.functions.sql import exprs, literal, quote_identifier
from millpond.lake.folders import WRITE_FOLDER, WriteFolders
from millpond.lake.history import Version
from millpond.operators.evolution import DIGEST
from millpond.operators.frames import shuffle_if_large, union_all

# A row is 'unchanged' if it is identical to the stored row, or is not newer than it.
EFFECTS = ("inserted", "updated", "unchanged", "deleted")
EFFECT_COUNTS = tuple(
    f"count_if(_effect = '{effect}') AS {effect}" for effect in EFFECTS
)


@dataclass(frozen=True)
class MatchCounts:
    """Change counts for each of the :data:`EFFECTS`, computed against one ``version`` of a table."""

    version: int
    effects: Mapping[str, int]


def with_effects(
    changes: DataFrame,
    tables: Mapping[str, tuple[WriteFolders, Version]],
    newer_by: str | None,
    narrow: Callable[[DataFrame], DataFrame],
    count: int | None = None,
) -> DataFrame:
    """Add each change's ``_effect`` on the table identified by ``_table``; null for a delete with no matching row.

    ``narrow`` filters out stored keys that match no change before the shuffle. The remaining keys are broadcast only
    if the tables are small or the change ``count`` is low.
    """
    compare_column = newer_by or DIGEST
    key_scans = _entries(changes.sparkSession, tables, compare_column)
    if not key_scans:
        return changes.selectExpr("*", "IF(_delete, NULL, 'inserted') AS _effect")
    aggs = exprs(
        "max_by(compared, _version) AS _stored",
        "max(_version) >= coalesce(max(_before), 0) AS _is_stored",
    )
    stored_df = (
        narrow(union_all(key_scans))
        .groupBy("_id", "_table")
        .agg(*aggs)
        .filter("_is_stored")
    )
    n_stored = sum(
        write.rows for _, version in tables.values() for write in version.writes
    )
    stored_df = shuffle_if_large(
        stored_df, n_stored if count is None else min(count, n_stored)
    )
    effect_expr = f"""CASE WHEN _delete THEN IF(_is_stored, 'deleted', NULL)
                      WHEN _is_stored IS NULL THEN 'inserted'
                      WHEN _stored {">=" if newer_by else "="} {quote_identifier(compare_column)} THEN 'unchanged'
                      ELSE 'updated' END AS _effect"""
    return changes.join(stored_df, ["_id", "_table"], "left").selectExpr(
        *map(quote_identifier, changes.columns), effect_expr
    )


def _entries(
    spark: SparkSession,
    tables: Mapping[str, tuple[WriteFolders, Version]],
    compare_column: str,
) -> list[DataFrame]:
    """Read the keys of stored and outdated rows, with one scan per distinct key schema."""
    label_by_folder = {}
    paths_by_schema = defaultdict(list)
    for label, (folders, version) in tables.items():
        for write in version.writes:
            label_by_folder[write.folder] = label
            key_fields = tuple(
                write.schema[name]
                for name in ("_id", compare_column)
                if name in write.schema.names
            )
            paths_by_schema[key_fields] += folders.key_paths(write, compare_column)
    map_args = ", ".join(
        f"'{folder}', '{label}'" for folder, label in label_by_folder.items()
    )
    scans = []
    for fields, paths in paths_by_schema.items():
        schema = WriteFolders.row_schema(StructType(list(fields))).add(
            "_before", "long"
        )
        scans.append(
            spark.read.schema(schema)
            .parquet(*paths, recursiveFileLookup=True)
            .selectExpr(
                f"map({map_args})[regexp_extract(_metadata.file_path, {literal(WRITE_FOLDER)}, 0)] AS _table",
                "_id",
                f"{quote_identifier(compare_column) if compare_column in schema.names else 'NULL'} AS compared",
                "_version",
                "_before",
            )
        )
    return scans
