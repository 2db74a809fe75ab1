"""Running totals of cases per supervisor."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millpond.functions.json_fields import Field
from millpond.functions.sql import exprs
from millpond.lake.table import Table
from millpond.model import CASE_TOPIC, RECORD_KEY
from millpond.operators import enrichment, narrowing, notices, records
from millpond.operators.allow_list import AllowList
from millpond.scratch import Scratch
from millpond.sources.inputs import Inputs
from millpond.streaming.sinks import for_each_materialized_batch

_GROUP_COLUMNS = ("tenant", "record_type", "supervisor_id")


class SupervisorTotals:
    """Maintains the ``totals`` table of total and open case counts per tenant, type and supervisor.

    A case is counted while its latest notice is an upsert and its record is complete. A state table tracks each case's
    group, so its contribution can be retracted when the record changes or is deleted. The totals record which version
    of the state table they reflect, so a retried batch is not double-counted.
    """

    def __init__(self, inputs: Inputs, allow_list: AllowList, folder: str):
        self.totals = Table(inputs.spark, f"{folder}/totals")
        self._counted = Table(inputs.spark, f"{folder}/counted")
        self._inputs = inputs
        self._allowed = allow_list
        self._authors = inputs.derived(
            ["field_users", "locations"], enrichment.get_author_levels
        )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return the writer for a message stream. Each case's latest notice is kept in streaming state."""
        accepted_df = notices.accepted(
            messages.filter(f"topic = '{CASE_TOPIC}'"), self._allowed
        )
        return for_each_materialized_batch(
            self._inputs.spark, notices.get_latest_notices(accepted_df), self._process
        )

    def _process(self, latest_notices_df: DataFrame, scratch: Scratch) -> None:
        requests_df = latest_notices_df.filter("NOT is_deletion")
        store_df = self._inputs.records(CASE_TOPIC)
        pushdown_filter = narrowing.build_pushdown_filter(
            requests_df, requests_df.count()
        )
        cases_df = records.fetch(
            requests_df,
            store_df,
            pushdown_filter,
            {"closed": Field("closed", "boolean")},
        )
        enriched_df = enrichment.with_levels(
            cases_df.filter(records.IS_COMPLETE), self._authors.current()
        )
        case_states_df = enriched_df.selectExpr(
            *RECORD_KEY, "supervisor_id", "closed IS NOT TRUE AS is_open"
        )
        changes_df = latest_notices_df.join(
            case_states_df, list(RECORD_KEY), "left"
        ).selectExpr(
            "to_json(array(tenant, record_type, _id)) AS _id",
            *_GROUP_COLUMNS,
            "is_open",
            "is_open IS NULL AS _delete",
        )
        self._update_totals(self._counted.merge(scratch.save(changes_df)).number)

    def _update_totals(self, state_version: int) -> None:
        applied_version = (
            self.totals.version().notes["counted_version"]
            if self.totals.exists()
            else 0
        )
        removed_df, added_df = self._counted.read_changes(
            applied_version, state_version
        )
        counts_df = _to_signed_counts(removed_df, -1).union(
            _to_signed_counts(added_df, 1)
        )
        if applied_version:
            counts_df = counts_df.unionByName(self.totals.read())
        totals_df = counts_df.groupBy(*_GROUP_COLUMNS).agg(
            *exprs("sum(case_count) AS case_count", "sum(open_count) AS open_count")
        )
        self.totals.create(
            totals_df.filter("case_count > 0"), notes={"counted_version": state_version}
        )


def _to_signed_counts(cases_df: DataFrame, sign: int) -> DataFrame:
    return cases_df.selectExpr(
        *_GROUP_COLUMNS,
        f"{sign}L AS case_count",
        f"IF(is_open, {sign}L, 0L) AS open_count",
    )
