"""Enrich records with their author's location hierarchy."""

from pyspark.sql import DataFrame

from millpond.functions.sql import exprs, aliased_exprs, is_in
from millpond.model import CASE_TOPIC, FORM_TOPIC, LEVELS
from millpond.operators import hierarchy
from millpond.operators.frames import shuffle_if_large
from millpond.scratch import Scratch

_NONSTANDARD_LEVELS = (
    f"map_filter(levels, (level, found) -> NOT {is_in('level', LEVELS)})"
)
# The ids of the non-standard levels, as a JSON object to merge into the document.
NONSTANDARD_LEVEL_IDS = f"""
    to_json(transform_keys(
        transform_values({_NONSTANDARD_LEVELS}, (level, found) -> found.id),
        (level, id) -> concat(level, '_id')))"""


def get_user_locations(users: DataFrame) -> DataFrame:
    """Return each user's ``author_id`` and ``location_id``, converting empty location ids to null."""
    return users.selectExpr(
        "user_id AS author_id", "nullif(location_id, '') AS location_id"
    )


def get_author_levels(
    users: DataFrame, locations: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each ``author_id`` assigned to a known location, with the ``levels`` of that location.

    Levels are repetitive, so their size on disk is far below their broadcast size. The join strategy is therefore
    chosen by row count.
    """
    n_users = users.count()
    levels = hierarchy.get_nearest_levels(locations, scratch)
    author_levels = shuffle_if_large(get_user_locations(users), n_users).join(
        levels, "location_id"
    )
    return shuffle_if_large(
        scratch.save(author_levels.selectExpr("author_id", "levels")), n_users
    )


def with_levels(records: DataFrame, authors: DataFrame) -> DataFrame:
    """Add the author's ``levels`` and an id column per standard level, all null if the author has no known location.

    Spark broadcasts ``authors`` if it is small enough. Otherwise, adaptive query execution handles skew by splitting
    the records of a high-volume author across tasks.
    """
    return records.join(authors, "author_id", "left").selectExpr(
        "*", *aliased_exprs(hierarchy.level_column_exprs(LEVELS))
    )


def aggregate_by_location(
    records: DataFrame, users: DataFrame, locations: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count cases, forms and authors per location and month; unmatched records are counted under a null location.

    Each author has one location, so author counts are additive and only pre-aggregated totals are rolled up.
    """
    sums = exprs(
        *(
            f"sum({metric}) AS {metric}"
            for metric in ("case_count", "form_count", "author_count")
        )
    )
    per_author = records.groupBy("author_id", "month").agg(
        *exprs(
            f"count_if(topic = '{CASE_TOPIC}') AS case_count",
            f"count_if(topic = '{FORM_TOPIC}') AS form_count",
            "IF(author_id IS NULL, 0L, 1L) AS author_count",
        )
    )
    per_location = (
        per_author.join(get_user_locations(users), "author_id", "left")
        .groupBy("location_id", "month")
        .agg(*sums)
    )
    return (
        per_location.join(
            hierarchy.build_closure(
                hierarchy.build_ancestor_chains(locations, scratch)
            ),
            "location_id",
            "left",
        )
        .groupBy(*exprs("ancestor_id AS location_id", "month"))
        .agg(*sums)
        .join(locations.select("location_id", "location_type"), "location_id", "left")
        .select(
            "location_id",
            "month",
            "location_type",
            "case_count",
            "form_count",
            "author_count",
        )
    )
