"""Input tables: the archived change feed, record stores, user directory, location hierarchy and allow lists."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from millpond.files import Files
from millpond.functions.sql import is_in
from millpond.model import CASE_TOPIC, DOCUMENT_TOPICS, FORM_TOPIC
from millpond.operators.allow_list import AllowList
from millpond.scratch import Scratch
from millpond.session import apply_defaults

MESSAGE_SCHEMA = "msg_offset bigint, topic string, msg_partition int, msg_time timestamp_ntz, msg_key string, msg_value string"
_LOCATION_SCHEMA = """
    location_id string, tenant string, parent_id string, location_type string, location_name string, site_code string,
    latitude double, longitude double, is_archived boolean"""

SCHEMAS = {
    "change_feed": MESSAGE_SCHEMA,
    "case_docs": "case_id string, tenant string, modified_at timestamp_ntz, doc string",
    "form_docs": "form_id string, tenant string, received_at timestamp_ntz, doc string",
    "case_dump": "line_no bigint, line_text string",
    "case_revisions": """
        case_id string, revision_no bigint, tenant string, case_type string, arrived_at timestamp_ntz,
        owner_id string, is_closed boolean,
        details struct<age int, weight_kg double,
                       contact struct<phone string, address struct<village string, ward int>>>,
        tag_list array<string>, links array<struct<identifier string, referenced_id string>>""",
    "field_users": "user_id string, tenant string, username string, location_id string, is_active boolean",
    "locations": _LOCATION_SCHEMA,
    "locations_before": _LOCATION_SCHEMA,
    "allowed_tenants": "tenant string",
    "allowed_types": "raw_type string, topic string",
    "record_states": """
        state_no bigint, topic string, record_id string, tenant string, valid_from timestamp_ntz, doc string""",
}

# Record store for each topic: (table name, ID column, save timestamp column).
_STORES = {
    CASE_TOPIC: ("case_docs", "case_id", "modified_at"),
    FORM_TOPIC: ("form_docs", "form_id", "received_at"),
}


class Inputs:
    """Reads the tables at ``<folder>/<name>.parquet``, each a file or a directory. Every read sees the latest files.

    Creating an instance applies the library's default configuration to the session.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self._folder = folder.rstrip("/")
        self._derived: dict[tuple, DerivedCache] = {}

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def messages(self, *topics: str) -> DataFrame:
        """Read the archived change feed for the given topics (default: all)."""
        feed_df = self.table("change_feed")
        return feed_df.filter(is_in("topic", topics)) if topics else feed_df

    def records(self, *topics: str) -> DataFrame:
        """Read ``topic``, ``tenant``, ``_id``, ``saved_at`` and ``doc`` from the topics' stores (default: both)."""
        store_dfs = []
        for topic in topics or DOCUMENT_TOPICS:
            name, id_column, time_column = _STORES[topic]
            columns = (
                f"'{topic}' AS topic",
                "tenant",
                f"{id_column} AS _id",
                f"{time_column} AS saved_at",
                "doc",
            )
            store_dfs.append(self.table(name).selectExpr(*columns))
        return store_dfs[0] if len(store_dfs) == 1 else store_dfs[0].union(store_dfs[1])

    def states(self, topic: str) -> DataFrame:
        """Read a topic's record history, with the columns of :meth:`records` plus ``state_no``."""
        states_df = self.table("record_states").filter(is_in("topic", [topic]))
        return states_df.selectExpr(
            "topic",
            "tenant",
            "record_id AS _id",
            "valid_from AS saved_at",
            "doc",
            "state_no",
        )

    def allow_list(self) -> AllowList:
        """Return a snapshot of the allow lists. A running stream keeps the snapshot it started with."""
        return AllowList(self.table("allowed_tenants"), self.table("allowed_types"))

    def derived[T](
        self, tables: Sequence[str], build: Callable[..., T]
    ) -> "Derived[T]":
        """Return the cache for ``build(*table_dfs, scratch)``, shared by all jobs that use these inputs."""
        return self._derived.setdefault(
            (*tables, build), DerivedCache(self, tables, build)
        )

    def fingerprint(self, name: str) -> tuple:
        """Return a value that changes whenever the table is rewritten or files are added to it."""
        return Files(self.spark, self._folder).modified_at(self._path(name)), sorted(
            self.table(name).inputFiles()
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


class DerivedCache[T]:
    """Caches a value derived from input tables for long-running jobs, rebuilding it only after a table changes."""

    def __init__(self, inputs: Inputs, tables: Sequence[str], build: Callable[..., T]):
        self._inputs = inputs
        self._tables = tables
        self._build = build
        self._lock = Lock()
        self._built: tuple[list, T] | None = None
        self._scratches: list[Scratch] = []

    def current(self) -> T:
        """Return the cached value, building it first if it is missing or stale."""
        with self._lock:
            fingerprints = [self._inputs.fingerprint(name) for name in self._tables]
            if self._built is None or self._built[0] != fingerprints:
                # Keep the previous result on disk until the next rebuild, as a running batch may still be reading it.
                while len(self._scratches) > 1:
                    self._scratches.pop(0).close()
                self._scratches.append(Scratch(self._inputs.spark))
                self._built = fingerprints, self._build(
                    *map(self._inputs.table, self._tables), self._scratches[-1]
                )
            return self._built[1]
