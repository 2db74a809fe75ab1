"""Tests for reports and audits, using small synthetic inputs and hand-computed expected results."""

import pytest

from millpond.model import CASE_TOPIC, LOCATION_TOPIC
from millpond.plans import feed, locations, reports
from tests import made_up
from tests.made_up import (
    parse_timestamp,
    make_case,
    make_form,
    location,
    make_message,
    make_raw_message,
    collect_sorted_rows,
    make_user,
)

DECEMBER, JANUARY = "2023-12-1", "2024-01-1"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects sorted rows without the tenant column."""
    return lambda job, **tables: collect_sorted_rows(
        job(spark, made_up.write_inputs(tmp_path, **tables)).drop("tenant")
    )


def test_location_totals_roll_up_through_author_hierarchy(run):
    cases = [
        make_case("a"),
        make_case("b"),
        make_case("c", user_id="bo"),
        make_case("d", user_id="nobody"),
    ]
    assert run(
        reports.location_totals,
        case_docs=[*cases, make_case("undated", opened_on="soon")],
    ) == [
        ("east", DECEMBER, "supervisor", 2, 0, 1),
        ("ford", DECEMBER, "flwc", 1, 0, 1),
        ("mid", DECEMBER, "block", 3, 0, 2),
        ("mill", DECEMBER, "flwc", 2, 0, 1),
        ("top", DECEMBER, "state", 3, 0, 2),
        ("west", DECEMBER, "supervisor", 1, 0, 1),
        (None, DECEMBER, None, 1, 0, 1),
    ]


def test_partition_profile_reports_size_statistics(run):
    cases = [
        *map(make_case, "abc"),
        make_case("d", user_id="bo"),
        make_case("e", user_id=None),
        make_case("f", type="unlisted"),
    ]
    assert run(reports.partition_profile, case_docs=cases) == [
        (CASE_TOPIC, "home", 5, 3, 3, 1.0, 2, 1)
    ]


def test_form_is_late_only_when_delay_exceeds_one_day(run):
    forms = [
        make_form("just in time", "01-11 11:00:00.000001", {"visit": {"minutes": 10}}),
        make_form("late", "01-11 11:00:00.000002", {"visit": {"minutes": 15}}),
        make_form("untimed", answers={"visit": {"minutes": "99"}}),
        make_form("withdrawn", deleted=True),
        make_form("anonymous", user_id=None),
    ]
    assert run(reports.supervisor_activity, form_docs=forms) == [
        ("east", JANUARY, 3, 1, 1, 1, 12.5),
        (None, JANUARY, 1, 0, 0, 0, None),
    ]


def test_centre_is_reported_after_thirty_days_of_inactivity(run):
    tree = [
        *made_up.LOCATION_TREE,
        location("new", "east", "flwc"),
        location("shut", "east", "flwc", is_archived=True),
    ]
    users = [
        make_user("ana", "mill"),
        make_user("bo", "ford"),
        make_user("cy", "ford", is_active=False),
    ]
    forms = [make_form("latest", "03-31"), make_form("old", "03-01", user_id="bo")]
    assert run(
        reports.silent_centres, locations=tree, field_users=users, form_docs=forms
    ) == [
        ("ford", "west", 1, parse_timestamp("03-01"), 1),
        ("new", "east", 0, None, 0),
    ]


def test_last_outcome_does_not_fall_back_to_earlier_form(run):
    case_ref = {"case": {"case_id": "a"}}
    forms = [
        make_form("1", "01-01", case_ref | {"visit": {"outcome": "well"}}),
        make_form("2", "01-02", case_ref | {"visit": {"outcome": "absent"}}),
        make_form("3", "01-02", case_ref),
        make_form("4", "01-03", case_ref, deleted=True),
    ]
    assert run(
        reports.case_form_summary,
        case_docs=[make_case("a"), make_case("b")],
        form_docs=forms,
    ) == [
        ("a", 3, parse_timestamp("01-01"), parse_timestamp("01-02"), "3", None),
        ("b", 0, None, None, None, None),
    ]


def test_supplies_are_exploded_into_numbered_rows(run):
    forms = [
        make_form(
            "list",
            answers={
                "supplies": [
                    {"item": "soap", "quantity": 2},
                    {"item": 4, "quantity": 1.0},
                ]
            },
        ),
        make_form("lone", answers={"supplies": {"item": "gauze"}}, user_id="bo"),
        make_form("none", answers={"supplies": []}),
    ]
    assert run(reports.supply_entries, form_docs=forms) == [
        ("list", 1, "east", "soap", 2),
        ("list", 2, "east", None, None),
        ("lone", 1, "west", "gauze", None),
    ]


def test_parent_traversal_stops_at_root_unknown_parent_or_cycle(run):
    parents = {
        "child": "root",
        "grandchild": "child",
        "orphan": "nowhere",
        "self": "self",
    }
    cases = [
        make_case(
            case_id,
            indices=[{"identifier": "parent", "referenced_id": parents[case_id]}],
        )
        for case_id in parents
    ]
    assert run(
        reports.case_roots, case_docs=[*cases, make_case("root", type="house")]
    ) == [
        ("child", "root", "root", "house", 1),
        ("grandchild", "root", "root", "house", 2),
        ("orphan", "unknown_parent", "orphan", "home", 0),
        ("root", "root", "root", "house", 0),
        ("self", "loop", None, None, None),
    ]


def test_offset_audit_reports_duplicates_and_gaps(run):
    messages = [make_raw_message(offset, "01-01", None) for offset in (3, 4, 4, 6, 10)]
    assert run(feed.offset_audit, change_feed=messages) == [
        (CASE_TOPIC, 0, 4, 1, 3, 11, 2, 4, 3)
    ]


def test_dropped_types_flags_misspelt_type_as_near_miss(run):
    messages = [
        *[make_message(1, "01-01", "a", document_subtype="Home ")] * 2,
        make_message(2, "01-05", "a", document_subtype="Home "),
        make_message(3, "01-02", "b", domain="south"),
        make_message(4, "01-02", "accepted"),
    ]
    assert run(feed.dropped_types, change_feed=messages) == [
        (
            CASE_TOPIC,
            "Home ",
            "type",
            2,
            1,
            parse_timestamp("01-01"),
            parse_timestamp("01-05"),
            True,
        ),
        (
            CASE_TOPIC,
            "home",
            "tenant",
            1,
            1,
            parse_timestamp("01-02"),
            parse_timestamp("01-02"),
            False,
        ),
    ]


def test_detects_record_type_mismatch_between_feed_and_source(run):
    misrouted = make_message(2, "01-01", "a", document_subtype="Baby-Check")
    messages = [make_message(1, "01-01", "a"), misrouted, make_message(3, "01-01", "b")]
    assert run(
        feed.misrouted_records,
        change_feed=messages,
        case_docs=[make_case("a"), make_case("b", type=None)],
    ) == [
        (CASE_TOPIC, "Baby-Check", "a", "home", 1, True),
        (CASE_TOPIC, "home", "b", None, 1, False),
    ]


def test_reconciliation_reports_reason_for_each_discrepancy(run):
    messages = [
        make_message(offset, "01-01", case_id)
        for offset, case_id in enumerate(["right", "flagged", "deleted", "barn"])
    ]
    cases = [
        *map(make_case, ["right", "deleted", "quiet"]),
        make_case("flagged", deleted=True),
        make_case("barn", type="barn"),
    ]
    messages.append(make_message(9, "01-01", "deleted", delete=True))
    discrepancies = run(
        feed.reconciliation,
        change_feed=messages,
        case_docs=[*cases, make_case("undated", opened_on=1)],
    )
    assert [row[2:] for row in discrepancies] == [
        ("barn", "lake_only", "wrong_table"),
        ("deleted", "source_only", "deleted_by_feed"),
        ("flagged", "lake_only", "flagged_deleted"),
        ("quiet", "source_only", "never_announced"),
        ("undated", "source_only", "incomplete"),
    ]


def test_detects_records_modified_after_last_upsert_notice(run):
    messages = [
        make_message(1, "02-01", "stale"),
        make_message(2, "03-01", "fresh"),
        make_message(3, "03-02", "stale", delete=True),
    ]
    assert run(
        feed.unannounced_changes,
        change_feed=messages,
        case_docs=[make_case("stale"), make_case("fresh")],
    ) == [(CASE_TOPIC, "stale", parse_timestamp("02-01"), parse_timestamp("03-01"))]


def test_tree_changes_reports_change_type_and_presence_in_feed(run):
    moved_location = location("mill", "west", "flwc", location_name="Old Mill")
    current_tree = [
        *made_up.LOCATION_TREE[:4],
        moved_location,
        location("new", "east", "flwc"),
    ]
    assert run(
        locations.tree_changes,
        locations=current_tree,
        change_feed=[make_message(1, "01-01", "mill", LOCATION_TOPIC)],
    ) == [
        ("ford", "flwc", "removed", False),
        ("mill", "flwc", "moved,renamed", True),
        ("new", "flwc", "added", False),
    ]
