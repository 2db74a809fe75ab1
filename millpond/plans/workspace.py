"""Shared setup and helpers for the built-in jobs."""

from collections.abc import Mapping
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millpond.lake.catalog import Lake
from millpond.lake.publishing import CatalogName, Database
from millpond.lake.table import Table
from millpond.lake.writer import Step
from millpond.operators import enrichment, notices
from millpond.operators.allow_list import AllowList
from millpond.operators.frames import create_small_df
from millpond.scratch import Scratch
from millpond.sources.feeds import replay_by_month
from millpond.sources.inputs import Inputs
from millpond.streaming.checkpoints import Checkpoints
from millpond.streaming.ingestion import IngestionPipeline
from millpond.streaming.kinds import RecordHandler


class Workspace:
    """A job's input tables from ``data_dir``, plus an empty lake and fresh checkpoints in scratch space.

    Lake tables are read by path. If ``named`` is true, they are also registered in a new catalog database.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, named: bool = False):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.database = f"scratch_{uuid4().hex}" if named else None

    @cached_property
    def scratch(self) -> Scratch:
        return Scratch(self.spark)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.scratch.path("lake"), self.database)

    @cached_property
    def checkpoints(self) -> Checkpoints:
        return Checkpoints(self.spark, self.scratch.path("checkpoints"))

    @cached_property
    def allowed(self) -> AllowList:
        return self.inputs.allow_list()

    def accepted(self, *topics: str) -> DataFrame:
        """Return the accepted change notices from the archived feed, including redeliveries."""
        return notices.accepted(self.inputs.messages(*topics), self.allowed)

    def authors(self, locations_table: str = "locations") -> DataFrame:
        """Return each author's hierarchy levels from the given locations table."""
        return self.inputs.derived(
            ["field_users", locations_table], enrichment.get_author_levels
        ).current()

    def new_table(self, name: str | None = None) -> Table:
        """Return a handle to a table outside the lake without creating it. ``name`` requires a ``named`` workspace."""
        catalog_name = (
            CatalogName(Database(self.spark, self.database), name) if name else None
        )
        return Table(self.spark, self.scratch.path("table"), catalog_name)

    def ingestion(
        self,
        handler: RecordHandler,
        job_class: type[IngestionPipeline] = IngestionPipeline,
        **options,
    ) -> IngestionPipeline:
        """Build an ingestion job that writes to this lake, filtered by the workspace's allow list by default."""
        return job_class(
            self.lake,
            handler,
            options.pop("allowed", self.allowed),
            self.checkpoints,
            **options,
        )

    def ingest_monthly(self, job: IngestionPipeline) -> None:
        """Run a job over its topic's archived messages, one calendar month per batch."""
        job.run(replay_by_month(self.inputs.messages(job.kind.topic)))


def add_columns_step(*expressions: str) -> Step:
    """Return a transform step that adds the given SQL expressions as columns."""
    return lambda df: df.selectExpr("*", *expressions)


def string_columns(*names: str) -> dict[str, str]:
    """Declare columns of type string."""
    return dict.fromkeys(names, "string")


def read_or_empty(table: Table, schema: Mapping[str, str]) -> DataFrame:
    """Read the columns in ``schema``, or return an empty DataFrame if the table is missing (e.g. an empty feed)."""
    return (
        table.read().selectExpr(*schema)
        if table.exists()
        else create_small_df(table.spark, [], schema)
    )
