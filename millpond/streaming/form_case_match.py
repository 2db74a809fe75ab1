"""Detection of forms with no matching case change notice within a time tolerance."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millpond.functions.json_fields import Field, extract_json_fields
from millpond.functions.times import epoch_micros
from millpond.lake.table import Table
from millpond.model import CASE_TOPIC, FORM_TOPIC, MESSAGE_KEY
from millpond.operators import narrowing, notices
from millpond.operators.allow_list import AllowList
from millpond.operators.ordered import find_earliest_in_range
from millpond.scratch import Scratch
from millpond.sources.inputs import Inputs
from millpond.streaming.sinks import for_each_materialized_batch

_CASE_KEY = ["tenant", "case_id"]
_FORM_COLUMNS = [
    "_id",
    "msg_partition",
    "msg_offset",
    "msg_time",
    *_CASE_KEY,
    "form_id",
    "micros",
]
_MICROS_PER_WEEK = timedelta(weeks=1) // timedelta(microseconds=1)


class FormCaseMatcher:
    """Maintains the ``forms`` table, matching each form upsert to its case's earliest notice within ``tolerance``.

    Either side of the join can arrive arbitrarily late, so both are stored in tables rather than in watermarked state.
    Each batch re-evaluates only the forms near its own time range; the tables are partitioned by week for pruning.
    """

    def __init__(
        self,
        inputs: Inputs,
        allow_list: AllowList,
        folder: str,
        tolerance: timedelta = timedelta(minutes=10),
    ):
        self.forms = Table(inputs.spark, f"{folder}/forms")
        self._case_notices = Table(inputs.spark, f"{folder}/case_notices")
        self._inputs = inputs
        self._allowed = allow_list
        self._reach = tolerance // timedelta(microseconds=1)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return the writer for a stream containing both case and form messages."""
        is_form_upsert = (
            f"topic = '{FORM_TOPIC}' AND NOT is_deletion AND {self._allowed.condition}"
        )
        notices_df = notices.parse_valid_notices(messages).filter(
            f"topic = '{CASE_TOPIC}' OR {is_form_upsert}"
        )
        events_df = notices_df.selectExpr(
            *MESSAGE_KEY,
            "msg_time",
            "tenant",
            "_id",
            f"{epoch_micros('msg_time')} AS micros",
        )
        return for_each_materialized_batch(self._inputs.spark, events_df, self._process)

    def _process(self, batch_df: DataFrame, scratch: Scratch) -> None:
        start, end = batch_df.selectExpr("min(micros)", "max(micros)").first()
        if start is None:
            return
        # A retried batch appends duplicate case notices, which does not affect the earliest match.
        case_notices_df = batch_df.filter(f"topic = '{CASE_TOPIC}'").selectExpr(
            "tenant", "_id AS case_id", "micros"
        )
        self._case_notices.append(_with_week(case_notices_df), ["week"])

        forms_df = self.announced_forms(batch_df)
        if self.forms.exists():
            forms_df = forms_df.union(
                _read_time_range(
                    self.forms, start - self._reach, end + self._reach
                ).select(*_FORM_COLUMNS)
            )
        forms_df = scratch.save(forms_df.dropDuplicates(["_id"]))
        candidates_df = _read_time_range(
            self._case_notices, start - 2 * self._reach, end + 2 * self._reach
        )
        matches_df = find_earliest_in_range(
            forms_df, candidates_df, _CASE_KEY, "micros", self._reach
        )
        result_df = forms_df.join(
            matches_df, [*_CASE_KEY, "micros"], "left"
        ).selectExpr(
            *_FORM_COLUMNS,
            "msg_time + (earliest - micros) * INTERVAL 1 MICROSECOND AS first_match_time",
        )
        self.forms.upsert(scratch.save(_with_week(result_df)), ["week"])

    def announced_forms(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's notices for forms that reference a case. The store scan is filtered to requested forms."""
        requests_df = batch_df.filter(f"topic = '{FORM_TOPIC}'")
        pushdown_filter = narrowing.build_pushdown_filter(
            requests_df, requests_df.count()
        )
        forms_df = requests_df.join(
            pushdown_filter(self._inputs.records(FORM_TOPIC)),
            ["topic", "tenant", "_id"],
        )
        return (
            extract_json_fields(
                forms_df.withColumnRenamed("_id", "form_id"),
                "doc",
                {"case_id": Field("form.case.case_id")},
            )
            .filter("case_id IS NOT NULL")
            .selectExpr(
                "concat(msg_partition, ':', msg_offset) AS _id", *_FORM_COLUMNS[1:]
            )
        )


def _with_week(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"(micros - pmod(micros, {_MICROS_PER_WEEK})) DIV {_MICROS_PER_WEEK} AS week",
    )


def _read_time_range(table: Table, start_micros: int, end_micros: int) -> DataFrame:
    partition_filter = f"week BETWEEN {start_micros // _MICROS_PER_WEEK} AND {end_micros // _MICROS_PER_WEEK}"
    return table.read().filter(
        f"{partition_filter} AND micros BETWEEN {start_micros} AND {end_micros}"
    )
