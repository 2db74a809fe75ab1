"""Record handlers that resolve requested IDs to table rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from millpond.concurrency import run_in_parallel
from millpond.functions.json_fields import Field, extract_json_fields
from millpond.functions.leaves import SEPARATOR
from millpond.functions.sql import aliased_exprs
from millpond.lake.catalog import Lake
from millpond.lake.writer import BatchScope, Step, TableWrite, run_steps, write_batch
from millpond.model import (
    DOCUMENT_PARTITIONS,
    FORM_TOPIC,
    LEVELS,
    LOCATION_PARTITIONS,
    LOCATION_TOPIC,
    OWNER_PARTITIONS,
    RECORD_KEY,
    ROUTE_KEY,
)
from millpond.operators import enrichment, evolution, hierarchy, records
from millpond.operators.allow_list import AllowList
from millpond.operators.frames import shuffle_if_large
from millpond.operators.narrowing import Filter
from millpond.operators.notices import IS_DELETED, IS_UPSERTED
from millpond.scratch import Scratch
from millpond.sources.inputs import Inputs

# Intermediate columns that are available to transform steps but dropped before writing.
_INTERNAL_COLUMNS = (
    "upsert_count",
    "delete_count",
    "notice",
    "saved_at",
    "doc_type",
    "raw_type",
    "own_type",
    "author_id",
    "time_text",
    "record_time",
    "is_flagged",
    "levels",
)


@dataclass(frozen=True)
class TransformHooks:
    """User-defined transformations and filters. Each step takes a DataFrame and returns a DataFrame.

    Before flattening, a step receives the records of all tables: the JSON string ``doc``, the triggering ``notice``,
    the columns from :func:`millpond.operators.records.parse_headers` and, after enrichment, the hierarchy level IDs.
    Any columns it adds are stored, and records that still have a ``defect`` afterwards are quarantined. After
    flattening, a step receives the final rows of a single table.
    """

    before_enrichment: Sequence[Step] = ()
    after_enrichment: Sequence[Step] = ()
    after_flattening: Sequence[Step] = ()


class RecordHandler(Protocol):
    """Interface for fetching and writing one topic's records."""

    topic: str

    def prepare(self) -> object:
        """Refresh the lookup tables. Call this early to overlap the refresh with other work."""

    def apply(
        self, lake: Lake, actions_df: DataFrame, scope: BatchScope
    ) -> list[TableWrite]:
        """Apply a batch's net actions: all upserts, then all deletes."""


class DocumentHandler:
    """Fetches cases or forms from their store, enriches them with location levels and dates, and flattens them.

    :param tree: name of the locations input table. If ``None``, records get no level IDs and are partitioned by month.
    :param partition_by: partition columns, by default month and supervisor. A column not added by enrichment or by a
        step before flattening is extracted as a string from the document field of the same name.
    :param as_of: SQL timestamp expression over a request's latest ``notice``, for point-in-time record lookups.
    :param replace_rows: when updating a row, set columns missing from the batch to null instead of preserving them.
    """

    def __init__(
        self,
        inputs: Inputs,
        topic: str,
        *,
        tree: str | None = "locations",
        steps: TransformHooks = TransformHooks(),
        partition_by: Sequence[str] | None = None,
        as_of: str | None = None,
        replace_rows: bool = False,
    ):
        self.topic = topic
        self._inputs = inputs
        self._steps = steps
        self._authors = (
            inputs.derived(["field_users", tree], enrichment.get_author_levels)
            if tree
            else None
        )
        default_partitions = DOCUMENT_PARTITIONS if tree else ("month",)
        self._partition_by = (
            default_partitions if partition_by is None else partition_by
        )
        self._as_of = as_of
        self._replace_rows = replace_rows

    def prepare(self) -> DataFrame | None:
        return self._authors.current() if self._authors else None

    def apply(
        self, lake: Lake, actions_df: DataFrame, scope: BatchScope
    ) -> list[TableWrite]:
        requests_df = shuffle_if_large(actions_df.filter(IS_UPSERTED), scope.size)
        return self.store(
            lake,
            self.fetch(requests_df, scope.narrow),
            actions_df.filter(IS_DELETED),
            scope,
        )

    def fetch(self, requests_df: DataFrame, pushdown_filter: Filter) -> DataFrame:
        """Fetch the documents for the requested records."""
        store_df = self._inputs.records(self.topic)
        if self._as_of is None:
            return records.fetch(requests_df, store_df, pushdown_filter)
        return records.fetch_as_of(
            requests_df,
            store_df,
            self._inputs.states(self.topic),
            self._as_of,
            pushdown_filter,
        )

    def backfill(self, lake: Lake, allow_list: AllowList) -> list[TableWrite]:
        """Load every allowed record that is not soft-deleted, even if it never appeared in the change feed."""
        return self.load(lake, self._live_records(allow_list))

    def resync(self, lake: Lake, allow_list: AllowList) -> list[TableWrite]:
        """Reconcile the tables to match the result of a backfill into an empty lake.

        Rows are fully replaced, or deleted if their source record is missing, incomplete, soft-deleted or of another
        type. Unchanged rows are not rewritten. Tables for tenants and types outside the allow list are not modified.
        """
        existing_keys_df = (
            lake.read_keys(self.topic).filter(allow_list.route_condition).hint("merge")
        )
        active_df = self._live_records(allow_list).selectExpr(
            "*", "record_type AS own_type"
        )
        with Scratch(lake.spark) as scratch:
            stale_df = scratch.save(
                existing_keys_df.join(
                    active_df.filter(records.IS_COMPLETE), list(RECORD_KEY), "left_anti"
                )
            )
            return self.store(lake, active_df, stale_df, replace_rows=True)

    def load(self, lake: Lake, parsed_df: DataFrame) -> list[TableWrite]:
        """Write documents with parsed headers, routing each by its own tenant and type."""
        return self.store(lake, parsed_df.selectExpr("*", "record_type AS own_type"))

    def store(
        self,
        lake: Lake,
        fetched_df: DataFrame,
        deletes_df: DataFrame | None = None,
        scope: BatchScope | None = None,
        replace_rows: bool = False,
    ) -> list[TableWrite]:
        """Write the fetched documents that are complete and quarantine the rest."""
        df, json_columns = fetched_df, ["doc"]
        if self.topic == FORM_TOPIC:
            df = df.selectExpr("*", "own_type AS type")
        df = run_steps(df, self._steps.before_enrichment)
        if (authors_df := self.prepare()) is not None:
            df = enrichment.with_levels(df, authors_df).selectExpr(
                "*", f"{enrichment.NONSTANDARD_LEVEL_IDS} AS _unusual"
            )
            json_columns.append("_unusual")
        df = run_steps(df, self._steps.after_enrichment).drop(*_INTERNAL_COLUMNS)
        missing_fields = {
            name: Field(name.replace(SEPARATOR, "."))
            for name in self._partition_by
            if name not in df.columns
        }
        return write_batch(
            lake,
            extract_json_fields(df, "doc", missing_fields) if missing_fields else df,
            deletes_df,
            scope=scope or BatchScope(lake.tables(self.topic)),
            partition_by=self._partition_by,
            documents=json_columns,
            steps=self._steps.after_flattening,
            replace_rows=replace_rows or self._replace_rows,
        )

    def _live_records(self, allow_list: AllowList) -> DataFrame:
        return records.get_allowed_records(
            self._inputs.records(self.topic), allow_list
        ).filter("NOT is_flagged")


class CentreHandler:
    """Maintains field centre rows, denormalized with the attributes of every ancestor level.

    Upserting a location fully rewrites its descendant centres. Deletes do not cascade.
    ``steps`` are applied to the denormalized rows before they are written.
    """

    topic = LOCATION_TOPIC

    def __init__(
        self, inputs: Inputs, *, tree: str = "locations", steps: Sequence[Step] = ()
    ):
        self._spark = inputs.spark
        self._steps = steps
        self._rows = inputs.derived([tree], _build_centre_rows)
        self._closure = inputs.derived([tree], hierarchy.build_centre_closure)

    def prepare(self) -> list[DataFrame]:
        return run_in_parallel(self._spark, [self._rows.current, self._closure.current])

    def all_rows(self) -> DataFrame:
        """Return one row per centre, for a table's initial load before streaming starts."""
        return run_steps(self._rows.current(), self._steps)

    def apply(
        self, lake: Lake, actions_df: DataFrame, scope: BatchScope
    ) -> list[TableWrite]:
        centres_df, closure_df = self.prepare()
        changed_df = actions_df.filter(IS_UPSERTED).selectExpr(
            *ROUTE_KEY, "_id AS ancestor_id"
        )
        affected_df = (
            changed_df.join(closure_df, "ancestor_id")
            .selectExpr(*ROUTE_KEY, "location_id AS _id")
            .distinct()
        )
        return write_batch(
            lake,
            affected_df.join(run_steps(centres_df, self._steps), "_id"),
            actions_df.filter(IS_DELETED),
            scope=BatchScope(scope.routes),
            partition_by=LOCATION_PARTITIONS,
            replace_rows=True,
        )


def get_default_handler(inputs: Inputs, topic: str) -> RecordHandler:
    """Return the default record handler for a topic."""
    return (
        CentreHandler(inputs)
        if topic == LOCATION_TOPIC
        else DocumentHandler(inputs, topic)
    )


def create_custom_handler(
    inputs: Inputs, topic: str, partition_by: Sequence[str] | None = None, **options
) -> DocumentHandler:
    """Create a :class:`DocumentHandler` with custom options, partitioned by owner unless ``partition_by`` is given."""
    return DocumentHandler(
        inputs,
        topic,
        partition_by=OWNER_PARTITIONS if partition_by is None else partition_by,
        **options,
    )


def _build_centre_rows(locations: DataFrame, scratch: Scratch) -> DataFrame:
    extra_levels = sorted(
        {level for (level,) in locations.select("location_type").distinct().collect()}
        - set(LEVELS)
    )
    column_exprs = hierarchy.level_column_exprs(
        [*LEVELS, *extra_levels], hierarchy.LEVEL_DETAILS
    )
    column_exprs["_id"] = "location_id"
    aliases = evolution.assign_column_names(column_exprs, ())
    centres_df = hierarchy.get_nearest_levels(
        locations, scratch, hierarchy.LEVEL_DETAILS
    ).filter(hierarchy.IS_CENTRE)
    return scratch.save(
        centres_df.selectExpr(
            *aliased_exprs(
                {aliases[field]: expr for field, expr in column_exprs.items()}
            )
        )
    )
