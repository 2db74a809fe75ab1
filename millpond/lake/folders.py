"""A table's immutable Parquet folders, each written by a single Spark job.

``<table>/_data/_write=<version>-<id>`` stores rows in ``_part=rows``, partitioned like the table and tagged with the
``_version`` that added them. ``_part=outdated`` holds tombstones, which invalidate an id's rows ``_before`` a version.
Large tables span many partitions, so ``_part=keys`` is a key index of the rows' ids and digests, in one file per task.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import LongType, NullType, StructType

from millpond.files import Files
from millpond.functions.sql import exprs, aliased_exprs, quote_identifier
from millpond.lake.history import Version, Write
from millpond.operators import evolution
from millpond.operators.evolution import DIGEST
from millpond.operators.frames import shuffle_if_large, union_all
from millpond.scratch import parquet_writer

# Named like a Hive-style partition, so that Spark can scan several writes together and still prune partitions.
WRITE_FOLDER = r"_write=(\d+)-[0-9a-f]{32}"
# Join condition between ``stored`` rows and ``outdated`` tombstones.
IS_OUTDATED = "stored._id = outdated._id AND stored._version < outdated._before"
# Below this row count, a table has too few files to benefit from a separate key index.
MIN_KEYED_ROWS = 200

_KEY_COLUMNS = ("_id", DIGEST)
_NO_ROWS = "SELECT 0L AS _version, struct('' AS file_path, 0L AS file_size) AS _metadata LIMIT 0"


class WriteFolders:
    """Manages the write folders under a table's path, across all versions."""

    def __init__(self, spark: SparkSession, files: Files, table_path: str):
        self._spark = spark
        self._files = files
        self._root = f"{table_path}/_data"

    def path(self, folder: str, part: str | None = None) -> str:
        """Return the path of a write folder, or of its ``rows`` or ``outdated`` part."""
        return f"{self._root}/{folder}" + (f"/_part={part}" if part else "")

    def key_paths(self, write: Write, column: str) -> list[str]:
        """Return the paths that cover a write's tombstones and its rows' ``_id`` and ``column`` in the fewest files."""
        if not write.has_keys:
            return [self.path(write.folder)]
        counts = {
            "keys" if column in _KEY_COLUMNS else "rows": write.rows,
            "outdated": write.outdates,
        }
        return [
            self.path(write.folder, part) for part, count in counts.items() if count
        ]

    def write(
        self, version: Version, df: DataFrame, tombstones: DataFrame | None
    ) -> Write:
        """Write one file per task and partition, sorted by id to enable data skipping on id lookups."""
        partition_cols = ["_part", *version.partition_by]
        observation = Observation()
        stored_fields = [
            field
            for field in version.schema
            if field.dataType != NullType() or field.name in partition_cols
        ]
        schema = evolution.to_reader_schema(StructType(stored_fields))
        output_df = df.selectExpr(
            *map(quote_identifier, schema.names), "_version", "'rows' AS _part"
        )
        if has_keys := _needs_keys(version, schema):
            masked_exprs = {
                name: f"IF(_part = 'rows', {quote_identifier(name)}, NULL)"
                for name in schema.names
            }
            column_exprs = masked_exprs | {
                name: quote_identifier(name)
                for name in _KEY_COLUMNS
                if name in masked_exprs
            }
            exploded_df = output_df.selectExpr(
                "* EXCEPT (_part)", "explode(array('rows', 'keys')) AS _part"
            )
            output_df = exploded_df.selectExpr(
                *aliased_exprs(column_exprs), "_version", "_part"
            )
        if tombstones is not None:
            output_df = output_df.unionByName(
                tombstones.selectExpr("*", "'outdated' AS _part"),
                allowMissingColumns=True,
            )
        metrics = exprs(
            "count_if(_part = 'rows') AS rows",
            "count_if(_part = 'outdated') AS outdates",
        )
        sorted_df = output_df.observe(observation, *metrics).sortWithinPartitions(
            *map(quote_identifier, partition_cols), *{"_id"} & set(schema.names)
        )
        folder = self._files.new_folder(self._root, f"_write={version.number}-")
        parquet_writer(sorted_df).partitionBy(*partition_cols).save(folder)
        return Write(
            folder.rpartition("/")[2],
            schema,
            **{"rows": 0, "outdates": 0} | observation.get,
            has_keys=has_keys,
        )

    def rows(
        self, writes: Sequence[Write], schema: StructType, *extra_exprs: str
    ) -> DataFrame:
        """Read the writes and apply their tombstones, selecting ``schema``, ``_version``, then any ``extra_exprs``."""
        scans = [
            self._scan(group, "rows", self.row_schema(group_schema))
            for group_schema, group in _group_by_compatible_schema(writes)
        ]
        conformed = [
            evolution.conform_to_schema(scan, schema, "_version", *extra_exprs)
            for scan in scans or [self._spark.sql(_NO_ROWS)]
        ]
        return self._without_outdated(union_all(conformed), writes)

    def ids(self, version: Version) -> DataFrame:
        """Read the ``_id`` of each row in a version, using the key index where a write has one."""
        scans = []
        for write in (write for write in version.writes if write.rows):
            scan = self._scan(
                [write],
                "keys" if write.has_keys else "rows",
                self.row_schema(write.schema),
            )
            scans.append(
                evolution.conform_to_schema(scan, version.schema, "_version").select(
                    "_id", "_version"
                )
            )
        current_df = (
            self._without_outdated(union_all(scans), version.writes)
            if scans
            else self.rows([], version.schema)
        )
        return current_df.select("_id")

    def outdated(self, writes: Sequence[Write]) -> DataFrame | None:
        """Read the writes' tombstones (``_id`` and ``_before``), or return None if there are none."""
        if not (tombstone_writes := [write for write in writes if write.outdates]):
            return None
        return self._scan(
            tombstone_writes, "outdated", self.outdated_schema(tombstone_writes[-1])
        ).select("_id", "_before")

    def unused(self, in_use: Collection[str], latest_version: int) -> list[str]:
        """List folders of expired versions and failed writes. Writes after ``latest_version`` may be in progress."""
        matches = (
            re.fullmatch(WRITE_FOLDER, name) for name in self._files.names(self._root)
        )
        return [
            match[0]
            for match in matches
            if match and match[0] not in in_use and int(match[1]) <= latest_version
        ]

    def remove(self, folder: str) -> bool:
        """Delete a folder if this process wrote it."""
        return self._files.remove_own(self.path(folder))

    @staticmethod
    def row_schema(schema: StructType) -> StructType:
        return StructType(list(schema)).add("_version", LongType())

    @staticmethod
    def outdated_schema(write: Write) -> StructType:
        return (
            StructType()
            .add("_id", write.schema["_id"].dataType)
            .add("_before", LongType())
        )

    def _without_outdated(self, df: DataFrame, writes: Sequence[Write]) -> DataFrame:
        if (tombstones := self.outdated(writes[1:])) is None:
            return df
        tombstones = shuffle_if_large(
            tombstones, sum(write.outdates for write in writes[1:])
        )
        return df.alias("stored").join(
            tombstones.alias("outdated"), *exprs(IS_OUTDATED), "left_anti"
        )

    def _scan(
        self, writes: Sequence[Write], part: str, schema: StructType
    ) -> DataFrame:
        reader = self._spark.read.schema(schema).option("basePath", self._root)
        return reader.parquet(*(self.path(write.folder, part) for write in writes))


def _needs_keys(version: Version, schema: StructType) -> bool:
    """Check if a new write may span enough partitions to need a key index, based on changed and existing row counts."""
    if not version.partition_by or "_id" not in set(schema.names) - set(
        version.partition_by
    ):
        return False
    n_changed = version.notes.get("inserted", 0) + version.notes.get("updated", 0)
    return n_changed + sum(write.rows for write in version.writes) >= MIN_KEYED_ROWS


def _group_by_compatible_schema(
    writes: Sequence[Write],
) -> list[tuple[StructType, list[Write]]]:
    """Group consecutive non-empty writes with no column type changes, so that each group can be read in one scan."""
    groups: list[tuple[StructType, list[Write]]] = []
    for write in (write for write in writes if write.rows):
        if groups and not evolution.type_changes(groups[-1][0], write.schema):
            schema, group_writes = groups.pop()
            groups.append(
                (evolution.evolve_schema(schema, write.schema), [*group_writes, write])
            )
        else:
            groups.append((write.schema, [write]))
    return groups
