"""Field activity reports, the downstream consumers of the enriched records."""

from pyspark.sql import DataFrame, SparkSession

from millpond import operations
from millpond.functions.json_fields import Field, variant_field, extract_json_fields
from millpond.functions.sql import exprs
from millpond.model import CASE_TOPIC, CENTRE_LEVEL, DOCUMENT_PARTITIONS, FORM_TOPIC
from millpond.operators import enrichment, hierarchy, records
from millpond.operators.frames import null_safe_join
from millpond.operators.links import traverse_links
from millpond.operators.ordered import exact_median
from millpond.plans.workspace import Workspace

_INACTIVITY_INTERVAL = "INTERVAL 720 HOURS"


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation operation to roll up monthly case, form and author counts to every hierarchy node."""
    return operations.run(Workspace(spark, data_dir).inputs, "aggregation")


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew and fragmentation each table would have if partitioned by month and supervisor."""
    workspace = Workspace(spark, data_dir)
    table_keys = ["topic", "tenant", "record_type"]
    complete_records = records.get_allowed_records(
        workspace.inputs.records(), workspace.allowed
    ).filter(records.IS_COMPLETE)
    enriched = enrichment.with_levels(complete_records, workspace.authors())
    partition_sizes = workspace.scratch.save(
        enriched.groupBy(*table_keys, *DOCUMENT_PARTITIONS).count()
    )
    size_aggs = exprs(
        "sum(count) AS row_count",
        "count(*) AS partition_count",
        "max(count) AS largest_rows",
        "count_if(count = 1) AS single_row_partitions",
        "sum(IF(supervisor_id IS NULL, count, 0)) AS unplaced_rows",
    )
    totals = partition_sizes.groupBy(*table_keys).agg(*size_aggs)
    return totals.join(
        exact_median(partition_sizes, table_keys, "count", workspace.scratch),
        table_keys,
    ).selectExpr(
        *table_keys,
        "row_count",
        "partition_count",
        "largest_rows",
        "median AS median_rows",
        "single_row_partitions",
        "unplaced_rows",
    )


def supervisor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forms, active authors and centres, late submissions and median visit length by supervisor and month."""
    workspace = Workspace(spark, data_dir)
    group_keys = ["tenant", "supervisor_id", "month"]
    fields = {"minutes": Field("form.visit.minutes", "double")}
    allowed_forms = records.get_allowed_records(
        workspace.inputs.records(FORM_TOPIC), workspace.allowed, fields
    )
    enriched = enrichment.with_levels(
        allowed_forms.filter(f"{records.IS_COMPLETE} AND NOT is_flagged"),
        workspace.authors(),
    )
    forms = workspace.scratch.save(
        enriched.selectExpr(
            *group_keys, "author_id", "flwc_id", "minutes", f"{records.IS_LATE} AS late"
        )
    )
    activity_aggs = exprs(
        "sum(forms) AS form_count",
        "count(author_id) AS author_count",
        "count(DISTINCT flwc_id) AS centre_count",
        "sum(late_forms) AS late_count",
    )
    totals = (
        forms.groupBy(*group_keys, "author_id", "flwc_id")
        .agg(*exprs("count(*) AS forms", "count_if(late) AS late_forms"))
        .groupBy(*group_keys)
        .agg(*activity_aggs)
    )
    medians = exact_median(
        forms, group_keys, "minutes", workspace.scratch
    ).withColumnRenamed("median", "median_minutes")
    return null_safe_join(totals, medians, group_keys, "left")


def silent_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-archived field centres that submitted no forms in the 30 days up to the dataset's latest form."""
    workspace = Workspace(spark, data_dir)
    locations = workspace.inputs.table("locations")
    users = workspace.inputs.table("field_users")
    forms = workspace.inputs.records(FORM_TOPIC)
    levels = hierarchy.get_nearest_levels(locations, workspace.scratch).drop(
        "location_type"
    )
    author_stats = (
        records.parse_headers(forms)
        .groupBy("author_id")
        .agg(*exprs("count(*) AS forms", "max(saved_at) AS last"))
    )
    centre_stats = (
        author_stats.join(enrichment.get_user_locations(users), "author_id")
        .join(levels, "location_id")
        .groupBy(*exprs(f"levels['{CENTRE_LEVEL}'].id AS location_id"))
        .agg(*exprs("sum(forms) AS form_count", "max(last) AS last_received_at"))
    )
    return (
        locations.filter(f"{hierarchy.IS_CENTRE} AND NOT is_archived")
        .join(levels, "location_id")
        .join(centre_stats, "location_id", "left")
        .join(
            users.filter("is_active").groupBy("location_id").count(),
            "location_id",
            "left",
        )
        .withColumn(
            "now",
            workspace.inputs.table("form_docs").selectExpr("max(received_at)").scalar(),
        )
        .filter(
            f"last_received_at IS NULL OR last_received_at <= now - {_INACTIVITY_INTERVAL}"
        )
        .selectExpr(
            "location_id",
            "tenant",
            "levels['supervisor'].id AS supervisor_id",
            "coalesce(form_count, 0) AS form_count",
            "last_received_at",
            "coalesce(count, 0) AS active_users",
        )
    )


def case_form_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's form count and the outcome of its latest form."""
    inputs = Workspace(spark, data_dir).inputs
    fields = {
        "case_id": Field("form.case.case_id"),
        "outcome": Field("form.visit.outcome"),
        "deleted": Field("deleted", "boolean"),
    }
    form_stats = (
        extract_json_fields(inputs.records(FORM_TOPIC), "doc", fields)
        .filter("case_id IS NOT NULL AND deleted IS NOT TRUE")
        .groupBy("case_id", "tenant")
        .agg(
            *exprs(
                "count(*) AS forms",
                "min(saved_at) AS first",
                "max(struct(saved_at, _id, outcome)) AS last",
            )
        )
    )
    cases = inputs.table("case_docs")
    return cases.join(form_stats, ["case_id", "tenant"], "left").selectExpr(
        "case_id",
        "tenant",
        "coalesce(forms, 0) AS form_count",
        "first AS first_received_at",
        "last.saved_at AS last_received_at",
        "last._id AS last_form_id",
        "last.outcome AS last_outcome",
    )


def supply_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each form's supplies into one row per entry, treating a single object as a one-element array."""
    workspace = Workspace(spark, data_dir)
    forms = records.parse_headers(
        workspace.inputs.records(FORM_TOPIC),
        {"supplies": Field("form.supplies", "variant")},
    )
    is_object = "startswith(schema_of_variant(supplies), 'OBJECT')"
    entries_expr = (
        f"IF({is_object}, array(supplies), try_cast(supplies AS array<variant>))"
    )
    return (
        enrichment.with_levels(
            forms.filter("supplies IS NOT NULL"), workspace.authors()
        )
        .selectExpr(
            "_id",
            "tenant",
            "supervisor_id",
            f"posexplode({entries_expr}) AS (position, entry)",
        )
        .selectExpr(
            "_id AS form_id",
            "position + 1 AS entry_no",
            "tenant",
            "supervisor_id",
            f"{variant_field('entry', 'item')} AS item",
            f"{variant_field('entry', 'quantity', 'bigint')} AS quantity",
        )
    )


def case_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each case's root by traversing parent links within its tenant, to group cases by household."""
    workspace = Workspace(spark, data_dir)
    fields = {"case_type": Field("type"), "indices": Field("indices", "variant")}
    parents_expr = f"filter(try_cast(indices AS array<variant>), entry -> {variant_field('entry', 'identifier')} = 'parent')"
    nodes = (
        extract_json_fields(workspace.inputs.records(CASE_TOPIC), "doc", fields)
        .selectExpr(
            "*",
            f"get(transform({parents_expr}, entry -> {variant_field('entry', 'referenced_id')}), 0) AS parent_id",
        )
        .selectExpr(
            "struct(tenant, _id) AS node",
            "IF(parent_id IS NULL, NULL, struct(tenant, parent_id AS _id)) AS link",
            "struct(_id, case_type, IF(parent_id IS NULL, 'root', 'unknown_parent') AS ending) AS trail",
        )
    )
    return traverse_links(
        workspace.scratch.save(nodes), "next_trail", "link IS NULL", workspace.scratch
    ).selectExpr(
        "node._id AS case_id",
        "node.tenant",
        "IF(link IS NULL, trail.ending, 'loop') AS ending",
        "IF(link IS NULL, trail._id, NULL) AS root_id",
        "IF(link IS NULL, trail.case_type, NULL) AS root_type",
        "IF(link IS NULL, int(steps - 1), NULL) AS depth",
    )
