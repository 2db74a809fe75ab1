"""Jobs that create, merge, version and maintain tables of case revisions and stored records."""

from pyspark.sql import DataFrame, SparkSession

from millpond.functions.sql import exprs, literal
from millpond.functions.times import month_label
from millpond.lake.diff import diff
from millpond.lake.table import Table
from millpond.lake.writer import TableWrite, delete_batch, write_batch
from millpond.model import (
    CASE_TOPIC,
    DOCUMENT_PARTITIONS,
    FILES_PER_PARTITION,
    FORM_TOPIC,
    OWNER_PARTITIONS,
    RECORD_KEY,
    ROUTE_KEY,
    Route,
)
from millpond.operators import enrichment, notices, records
from millpond.operators.frames import null_safe_join, create_small_df, union_or_empty
from millpond.operators.ordered import get_latest_per_key
from millpond.plans.workspace import Workspace, string_columns

_ARRIVAL_MONTH = month_label("arrived_at")
_STATE_COLUMNS = {
    "revision_no": "bigint",
    "arrived_at": "timestamp_ntz",
    "owner_id": "string",
    "is_closed": "boolean",
}
_RETENTION_HOURS = 7 * 24


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table of each case's highest revision, partitioned by owner, and read it back by name."""
    workspace = Workspace(spark, data_dir, named=True)
    table = workspace.new_table("latest_case_revisions")
    table.create(
        get_latest_per_key(_read_revisions(workspace), ["_id"], "revision_no"),
        OWNER_PARTITIONS,
    )
    return spark.table(str(table.name)).selectExpr(
        "_id",
        "revision_no",
        "tenant",
        "case_type",
        "arrived_at",
        "owner_id",
        "is_closed",
        "details.contact.address.village",
        "tag_list",
    )


def upsert_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest month's revisions into a table of earlier revisions, and report each row's outcome."""
    workspace = Workspace(spark, data_dir)
    revisions_df = _read_revisions(workspace)
    last_month = revisions_df.selectExpr(month_label("max(arrived_at)")).first()[0]
    is_update = f"{_ARRIVAL_MONTH} = {literal(last_month or '')}"
    table = workspace.new_table()
    base_version = table.create(
        get_latest_per_key(
            revisions_df.filter(f"NOT {is_update}"), ["_id"], "revision_no"
        ),
        OWNER_PARTITIONS,
    )
    table.upsert(
        workspace.scratch.save(
            get_latest_per_key(revisions_df.filter(is_update), ["_id"], "revision_no")
        )
    )
    joined_df = table.read().join(
        table.read(base_version.number).selectExpr("_id", "struct(owner_id) AS old"),
        "_id",
        "left",
    )
    return joined_df.selectExpr(
        "_id",
        *_STATE_COLUMNS,
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_update} THEN 'updated' ELSE 'kept' END AS outcome",
        "old IS NOT NULL AND NOT (old.owner_id <=> owner_id) AS moved",
    )


def create_or_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each month's revisions to a table per tenant and type, and return metrics for each write."""
    workspace = Workspace(spark, data_dir)
    write_metrics = [
        (
            *write.route.parts,
            month,
            write.version.operation,
            write.version.number,
            write.upserts,
            write.matched,
        )
        for month, writes in _merge_into_lake(workspace).items()
        for write in writes
    ]
    metrics_schema = {
        **string_columns(*ROUTE_KEY, "batch", "action"),
        "version": "int",
        "upserts": "bigint",
        "updated": "bigint",
    }
    versions_df = workspace.lake.read_each(
        lambda _, table: _read_all_versions(table, {}), {"version": "int"}
    )
    row_counts_df = versions_df.groupBy(*ROUTE_KEY, "version").count()
    return row_counts_df.join(
        create_small_df(spark, write_metrics, metrics_schema), [*ROUTE_KEY, "version"]
    ).selectExpr(
        "tenant",
        "record_type AS case_type",
        "batch",
        "action",
        "upserts - updated AS inserted",
        "updated",
        "count AS rows_after",
    )


def delete_announced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the allowed cases, apply every delete in the feed regardless of target table, and return what remains."""
    workspace = Workspace(spark, data_dir)
    cases_df = records.with_record_type(workspace.inputs.records(CASE_TOPIC)).filter(
        workspace.allowed.condition
    )
    write_batch(
        workspace.lake,
        cases_df.selectExpr(*RECORD_KEY, "saved_at AS modified_at", "doc"),
    )
    delete_batch(
        workspace.lake,
        notices.parse_valid_notices(workspace.inputs.messages(CASE_TOPIC)).filter(
            "is_deletion"
        ),
    )
    return workspace.lake.read_fields({"modified_at": "timestamp_ntz"}).drop(
        "topic", "table_name"
    )


def compact_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append forms to a table in monthly batches, then compact it, repartitioning by type and supervisor."""
    workspace = Workspace(spark, data_dir)
    complete_df = records.get_allowed_records(
        workspace.inputs.records(FORM_TOPIC), workspace.allowed
    ).filter(records.IS_COMPLETE)
    forms_df = enrichment.with_levels(complete_df, workspace.authors()).selectExpr(
        "_id",
        "tenant",
        "saved_at AS received_at",
        "record_type AS type",
        *DOCUMENT_PARTITIONS,
        "doc",
    )
    append_table = workspace.new_table()
    for batch_df in workspace.scratch.split(
        forms_df, month_label("received_at")
    ).values() or [forms_df]:
        append_table.append(batch_df, DOCUMENT_PARTITIONS)

    partition_columns = ("type", "supervisor_id")
    table = Table(spark, append_table.path)
    table.compact(FILES_PER_PARTITION, partition_columns)
    compacted_df = table.read_with_files()
    file_counts_df = compacted_df.groupBy(*partition_columns).agg(
        *exprs("count(DISTINCT _file) AS partition_files")
    )
    # Every form has a type, so a null here was an empty string, which a partition directory name cannot represent.
    return null_safe_join(compacted_df, file_counts_df, partition_columns).selectExpr(
        "_id",
        "tenant",
        "received_at",
        "coalesce(type, '') AS type",
        *DOCUMENT_PARTITIONS,
        "partition_files",
    )


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revisions in monthly batches, then read the table snapshot for each month."""
    return _read_all_versions(
        _build_versioned_table(Workspace(spark, data_dir)),
        {"_id": "string", **_STATE_COLUMNS},
    )


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revisions in monthly batches, then diff each table version against the previous one."""
    table = _build_versioned_table(Workspace(spark, data_dir))
    diff_columns = ("revision_no", "owner_id", "is_closed")
    side_columns = [
        (side, column) for column in diff_columns for side in ("old", "new")
    ]
    value_exprs = [
        f"{side}.{column} AS {side}_{column}" for side, column in side_columns
    ]
    change_dfs = [
        diff(table, version - 1, version, diff_columns).selectExpr(
            f"{version} AS version", "_id", "change", *value_exprs
        )
        for version in table.version_numbers()[1:]
    ]
    value_schema = {
        f"{side}_{column}": _STATE_COLUMNS[column] for side, column in side_columns
    }
    return union_or_empty(
        spark,
        change_dfs,
        {"version": "int", **string_columns("_id", "change"), **value_schema},
    )


def version_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revisions in monthly batches, then expire versions superseded at least a week before the last commit.

    Returns the version history, with row counts for the retained versions.
    """
    table = _build_versioned_table(Workspace(spark, data_dir))
    commit_times = {
        version: table.version(version).committed_at
        for version in table.version_numbers()
    }
    table.drop_old_versions(
        _RETENTION_HOURS, now=max(commit_times.values(), default=None)
    )
    retained_versions = table.version_numbers()
    history_df = create_small_df(
        spark,
        [
            (
                version,
                committed_at,
                commit_times.get(version + 1),
                version in retained_versions,
            )
            for version, committed_at in commit_times.items()
        ],
        {
            "version": "int",
            "committed_at": "timestamp_ntz",
            "replaced_at": "timestamp_ntz",
            "retained": "boolean",
        },
    )
    count_exprs = exprs("count(*) AS row_count", "count_if(is_closed) AS closed_count")
    row_counts_df = (
        _read_all_versions(table, {"is_closed": "boolean"})
        .groupBy("version")
        .agg(*count_exprs)
    )
    return history_df.join(row_counts_df, "version", "left")


def maintain_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake in monthly batches, compact every table, expire old versions, and return partition statistics."""
    workspace = Workspace(spark, data_dir)
    _merge_into_lake(workspace, newer_by="revision_no")
    workspace.lake.maintain(FILES_PER_PARTITION, retention_hours=0)

    def read_with_metadata(_: Route, table: Table) -> DataFrame:
        return table.read_with_files().selectExpr(
            "*", f"{len(table.version_numbers())}L AS versions"
        )

    stats_exprs = exprs(
        "count(*) AS row_count",
        "count_if(is_closed) AS closed_count",
        "max(arrived_at) AS newest_arrival",
        "count(DISTINCT _file) AS data_files",
        "max(versions) AS versions_kept",
    )
    lake_df = workspace.lake.read_each(
        read_with_metadata, {**_STATE_COLUMNS, "_file": "string", "versions": "bigint"}
    )
    return lake_df.groupBy(
        *exprs("tenant", "record_type AS case_type", "owner_id")
    ).agg(*stats_exprs)


def _read_revisions(workspace: Workspace) -> DataFrame:
    return workspace.inputs.table("case_revisions").withColumnRenamed("case_id", "_id")


def _build_monthly_batches(
    workspace: Workspace, revisions_df: DataFrame, key_columns: tuple[str, ...]
) -> dict[str, DataFrame]:
    """Return one batch per arrival month, in order, each deduplicated to the highest revision per key."""
    with_month_df = revisions_df.selectExpr("*", f"{_ARRIVAL_MONTH} AS batch")
    batches = workspace.scratch.split(
        get_latest_per_key(with_month_df, ["batch", *key_columns], "revision_no"),
        "batch",
    )
    return {month: batch_df.drop("batch") for month, batch_df in batches.items()}


def _build_versioned_table(workspace: Workspace) -> Table:
    """Build a table of all cases with one version per month, using the month's last arrival as the commit time."""
    revisions_df = _read_revisions(workspace)
    table = workspace.new_table()
    last_arrivals = dict(
        revisions_df.groupBy(*exprs(_ARRIVAL_MONTH))
        .agg(*exprs("max(arrived_at)"))
        .collect()
    )
    for month, batch_df in _build_monthly_batches(
        workspace, revisions_df, ("_id",)
    ).items():
        table.upsert(
            batch_df,
            OWNER_PARTITIONS,
            newer_by="revision_no",
            committed_at=last_arrivals[month],
        )
    return table


def _merge_into_lake(
    workspace: Workspace, **merge_options
) -> dict[str, list[TableWrite]]:
    routed_df = _read_revisions(workspace).selectExpr(
        "*", f"'{CASE_TOPIC}' AS topic", "case_type AS raw_type"
    )
    allowed_df = routed_df.filter(workspace.allowed.condition).withColumnRenamed(
        "raw_type", "record_type"
    )
    return {
        month: write_batch(
            workspace.lake, batch_df, partition_by=OWNER_PARTITIONS, **merge_options
        )
        for month, batch_df in _build_monthly_batches(
            workspace, allowed_df, RECORD_KEY
        ).items()
    }


def _read_all_versions(table: Table, schema: dict[str, str]) -> DataFrame:
    version_dfs = [
        table.read(version).selectExpr(f"{version} AS version", *schema)
        for version in table.version_numbers()
    ]
    return union_or_empty(table.spark, version_dfs, {"version": "int", **schema})
