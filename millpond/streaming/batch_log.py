"""Audit log of per-batch streaming metrics."""

import json
import logging
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame

from millpond.files import Files
from millpond.lake.catalog import Lake

_log = logging.getLogger(__name__)

_SCHEMA = """
    stream string, generation int, batch_id bigint, topic string, messages bigint, rejected bigint,
    last_time timestamp_ntz,
    tables array<struct<tenant string, record_type string, upsert_ids bigint, delete_ids bigint, rows_written bigint>>
"""


@dataclass(frozen=True)
class TableCounts:
    """Counts of upsert messages, delete messages and distinct records actually written for one table."""

    tenant: str
    record_type: str
    upsert_ids: int
    delete_ids: int
    rows_written: int


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one batch. ``generation`` counts checkpoint resets; ``last_time`` is the latest message timestamp."""

    stream: str
    generation: int
    batch_id: int
    topic: str
    messages: int
    rejected: int
    last_time: str | None
    tables: list[TableCounts]


class BatchLog:
    """Stores one entry per batch under ``<lake>/_batches``. A retried batch keeps its original entry."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._folder = f"{lake.base}/_batches/log"
        self._files = Files(lake.spark, self._folder)

    def add(self, report: BatchReport) -> None:
        """Store a completed batch's report and log its totals."""
        entry_path = f"{self._folder}/{quote(report.stream, safe='')}-{report.generation}/{report.batch_id}.json"
        self._files.create(entry_path, json.dumps(asdict(report)))
        _log.info(
            "%s batch %d: %d messages, %d rejected, %d records written to %d tables",
            report.stream,
            report.batch_id,
            report.messages,
            report.rejected,
            sum(table.rows_written for table in report.tables),
            sum(table.rows_written > 0 for table in report.tables),
        )

    def read(self) -> DataFrame:
        """Return one row per batch, with the fields of :class:`BatchReport`."""
        self._files.make_folder(self._folder)
        return (
            self._spark.read.schema(_SCHEMA)
            .option("recursiveFileLookup", True)
            .json(self._folder)
        )
