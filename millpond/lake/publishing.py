"""Publish tables as persistent Spark catalog views, so any application can query them in SQL without this library.

Each folder of a table is registered as an external table in ``<database>_folders``. The published view selects from
the folders of the current version, so no data is copied and a single statement switches versions.
"""

import re
from collections.abc import Iterable
from functools import cached_property
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from millpond.files import Files
from millpond.functions.sql import literal, quote_identifier
from millpond.lake.folders import IS_OUTDATED, WriteFolders
from millpond.lake.history import Version
from millpond.operators import evolution
from millpond.operators.evolution import DIGEST
from millpond.operators.frames import MAX_BROADCAST_ROWS

# View property that records the path of the underlying table.
_SOURCE = "table_path"
_PARTS = ("rows", "outdated")
_database_creation_lock = Lock()


class TableNameClash(ValueError):
    """Raised when two tables map to the same catalog name."""


def is_valid_catalog_name(name: str) -> bool:
    """Return whether a metastore would accept the name unchanged."""
    return re.fullmatch("[a-z0-9_]+", name) is not None


class Database:
    """A catalog database, created lazily when its first table is published."""

    def __init__(self, spark: SparkSession, name: str = "default"):
        self.name = name
        self._spark = spark

    @cached_property
    def session(self) -> SparkSession:
        """The session used for DDL. Folders are immutable, so the metastore need not track their partitions."""
        session = self._spark.newSession()
        for key, value in self._spark.conf.getAll.items():
            if key.startswith("spark.sql.sources.") and session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        with _database_creation_lock:
            for name in (self.name, f"{self.name}_folders"):
                session.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}")
        return session


class CatalogName:
    """The catalog view ``<database>.<name>``."""

    def __init__(self, database: Database, name: str):
        self._database = database
        self._name = name
        self._declared: set[str] = set()
        self._is_claimed = False

    def __str__(self) -> str:
        return f"{quote_identifier(self._database.name)}.{quote_identifier(self._name)}"

    def claim(self, table_path: str) -> None:
        """Raise :class:`TableNameClash` if the name is in use, unless by this table or one that no longer exists."""
        session = self._database.session
        if not self._is_claimed and session.catalog.tableExists(str(self)):
            source_path = dict(session.sql(f"SHOW TBLPROPERTIES {self}").collect()).get(
                _SOURCE
            )
            if source_path != table_path and (
                source_path is None or Files(session, source_path).exists(source_path)
            ):
                raise TableNameClash(
                    f"{self} exists and does not stand for {table_path}"
                )
        self._is_claimed = True

    def point_at(
        self, table_path: str, folders: WriteFolders, version: Version
    ) -> None:
        """Create or replace the view to expose the given version with all its columns."""
        self.claim(table_path)
        row_selects, outdated_selects = [], []
        for write in version.writes:
            if write.rows:
                table = self._declare(
                    folders,
                    write.folder,
                    "rows",
                    folders.row_schema(write.schema),
                    version,
                )
                select_exprs = evolution.build_conform_exprs(
                    write.schema, version.schema
                )
                row_selects.append(
                    f"SELECT {', '.join(select_exprs)}, _version FROM {table}"
                )
            if write.outdates:
                table = self._declare(
                    folders,
                    write.folder,
                    "outdated",
                    folders.outdated_schema(write),
                    version,
                )
                outdated_selects.append(f"SELECT _id, _before FROM {table}")
        empty_select = f"SELECT {', '.join(evolution.build_conform_exprs(StructType(), version.schema))}, 0L AS _version LIMIT 0"
        columns = ", ".join(
            quote_identifier(name) for name in version.schema.names if name != DIGEST
        )
        hint = (
            "/*+ MERGE(outdated) */ "
            if sum(write.outdates for write in version.writes) > MAX_BROADCAST_ROWS
            else ""
        )
        query = f"SELECT {hint}{columns} FROM ({' UNION ALL '.join(row_selects) or empty_select}) stored"
        if outdated_selects:
            query += f" ANTI JOIN ({' UNION ALL '.join(outdated_selects)}) outdated ON {IS_OUTDATED}"
        properties = f"TBLPROPERTIES ({_SOURCE} = {literal(table_path)})"
        self._database.session.sql(
            f"CREATE OR REPLACE VIEW {self} {properties} AS {query}"
        )

    def forget(self, folders: Iterable[str]) -> None:
        """Drop the external tables of unreferenced folders from the catalog, leaving their files in place."""
        for table in (
            self._table_of(folder, part) for folder in folders for part in _PARTS
        ):
            self._database.session.sql(f"DROP TABLE IF EXISTS {table}")
            self._declared.discard(table)

    def _declare(
        self,
        folders: WriteFolders,
        folder: str,
        part: str,
        schema: StructType,
        version: Version,
    ) -> str:
        table = self._table_of(folder, part)
        if table not in self._declared:
            partition_columns = (
                ", ".join(map(quote_identifier, version.partition_by))
                if part == "rows"
                else ""
            )
            self._database.session.sql(
                f"""CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet
                    {f"PARTITIONED BY ({partition_columns})" if partition_columns else "OPTIONS (recursiveFileLookup true)"}
                    LOCATION {literal(folders.path(folder, part))}"""
            )
            self._declared.add(table)
        return table

    def _table_of(self, folder: str, part: str) -> str:
        return f"{quote_identifier(f'{self._database.name}_folders')}.{part}_{folder.rpartition('-')[2]}"
