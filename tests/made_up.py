"""Builders for small test input tables. All tenants, users, locations and records are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from millpond.model import CASE_TOPIC, FORM_TOPIC, LOCATION_TOPIC
from millpond.session import DEFAULT_NAMESPACE_PREFIX
from millpond.sources.inputs import SCHEMAS

TENANT = "north-side"
VISIT_NAMESPACE = f"{DEFAULT_NAMESPACE_PREFIX}Visit"


def parse_timestamp(text: str) -> datetime:
    """Parse a string such as ``01-31 23:59`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_raw_message(
    offset: int,
    time: str,
    value: str | None,
    topic: str = CASE_TOPIC,
    partition: int = 0,
) -> dict:
    return dict(
        msg_offset=offset,
        topic=topic,
        msg_partition=partition,
        msg_time=parse_timestamp(time),
        msg_value=value,
    )


def make_message(
    offset: int,
    time: str,
    record_id: str,
    topic: str = CASE_TOPIC,
    partition: int = 0,
    delete: bool = False,
    **fields,
) -> dict:
    change_event = {
        "domain": TENANT,
        "document_id": record_id,
        "document_type": "Location",
        "document_subtype": VISIT_NAMESPACE if topic == FORM_TOPIC else "home",
        "is_deletion": delete,
        **fields,
    }
    return {
        **make_raw_message(offset, time, json.dumps(change_event), topic, partition),
        "msg_key": record_id,
    }


def make_case(record_id: str, tenant: str = TENANT, **fields) -> dict:
    header = {
        "_id": record_id,
        "domain": tenant,
        "doc_type": "CaseRecord",
        "type": "home",
        "user_id": "ana",
    }
    doc = {**header, "opened_on": "2023-12-05T10:00:00.5Z", **fields}
    return dict(
        case_id=record_id,
        tenant=tenant,
        modified_at=parse_timestamp("03-01"),
        doc=json.dumps(doc),
    )


def make_form(
    record_id: str,
    received_time: str = "01-10 12:00",
    answers: dict | None = None,
    **fields,
) -> dict:
    header = {
        "_id": record_id,
        "domain": TENANT,
        "doc_type": "FormRecord",
        "xmlns": VISIT_NAMESPACE,
        "user_id": "ana",
    }
    doc = {
        **header,
        "form": {"meta": {"timeEnd": "2024-01-10T11:00:00.000001Z"}, **(answers or {})},
        **fields,
    }
    return dict(
        form_id=record_id,
        tenant=TENANT,
        received_at=parse_timestamp(received_time),
        doc=json.dumps(doc),
    )


def make_record_version(
    version_number: int, effective_time: str, record: dict, **overrides
) -> dict:
    """Build a version of a :func:`make_case` or :func:`make_form` record that is valid from ``effective_time``."""
    topic, record_id = (
        (CASE_TOPIC, record["case_id"])
        if "case_id" in record
        else (FORM_TOPIC, record["form_id"])
    )
    key = dict(
        state_no=version_number,
        topic=topic,
        record_id=record_id,
        tenant=record["tenant"],
    )
    return (
        key
        | dict(valid_from=parse_timestamp(effective_time), doc=record["doc"])
        | overrides
    )


def location(location_id: str, parent_id: str | None, level: str, **fields) -> dict:
    defaults = dict(
        tenant=TENANT,
        location_name=location_id.title(),
        site_code=f"c-{location_id}",
        is_archived=False,
    )
    return (
        dict(location_id=location_id, parent_id=parent_id, location_type=level)
        | defaults
        | fields
    )


def make_user(
    user_id: str, location_id: str | None, is_active: bool | None = True
) -> dict:
    return dict(
        user_id=user_id,
        tenant=TENANT,
        username=user_id,
        location_id=location_id,
        is_active=is_active,
    )


def make_revision(
    case_id: str,
    revision_number: int,
    arrival_time: str,
    owner_id: str | None,
    **fields,
) -> dict:
    state = dict(
        tenant=TENANT,
        case_type="home",
        arrived_at=parse_timestamp(arrival_time),
        owner_id=owner_id,
        is_closed=revision_number > 2,
    )
    return dict(case_id=case_id, revision_no=revision_number) | state | fields


LOCATION_TREE = [
    location("top", None, "state", latitude=1.5, longitude=-2.25),
    location("mid", "top", "block"),
    location("east", "mid", "supervisor"),
    location("west", "mid", "supervisor", location_name=None),
    location("mill", "east", "flwc"),
    location("ford", "west", "flwc"),
]

_DEFAULT_TABLES = {
    "locations": LOCATION_TREE,
    "locations_before": LOCATION_TREE,
    "field_users": [make_user("ana", "mill"), make_user("bo", "ford")],
    "allowed_tenants": [{"tenant": TENANT}],
    "allowed_types": [
        {"raw_type": "home", "topic": CASE_TOPIC},
        {"raw_type": "Baby-Check", "topic": CASE_TOPIC},
        {"raw_type": VISIT_NAMESPACE, "topic": FORM_TOPIC},
    ],
}


def make_arrow_table(rows: list[dict], ddl: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(DataType.fromDDL(ddl)))


def make_dataframe(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that executors need no Python workers."""
    schema = DataType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table([dict(zip(schema.names, row)) for row in rows], ddl), schema
    )


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions (default: all columns) as tuples in a deterministic order."""
    return sorted(map(tuple, result.selectExpr(*columns or "*").collect()), key=repr)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted locations, users and allowlists use defaults; other omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table((_DEFAULT_TABLES | tables).get(name, []), ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    edge_case_locations = [
        location("annex", "mill", "flwc", is_archived=True),
        location("camp", "east", "Out Post"),
        location("orphan", "nowhere", "flwc", tenant="south"),
        location("knot", "loop", "supervisor"),
        location("loop", "knot", "district"),
        location("tail", "loop", "flwc"),
        location("self", "self", "flwc"),
    ]
    previous_locations = [
        {**row, "parent_id": "west"} if row["location_id"] == "mill" else row
        for row in LOCATION_TREE
    ]
    edge_case_users = [
        make_user("cy", ""),
        make_user("di", None, None),
        make_user("ed", "gone"),
        make_user("flo", "camp"),
        make_user("gil", "tail"),
    ]
    return {
        "change_feed": _make_edge_case_feed(),
        "case_docs": _make_edge_case_cases(),
        "form_docs": _make_edge_case_forms(),
        "case_dump": _make_edge_case_dump(),
        "case_revisions": _make_edge_case_revisions(),
        "record_states": _make_edge_case_record_versions(),
        "field_users": [*_DEFAULT_TABLES["field_users"], *edge_case_users],
        "locations": [*LOCATION_TREE, *edge_case_locations],
        "locations_before": [
            *previous_locations,
            location("closed", "east", "flwc"),
            *edge_case_locations[2:],
        ],
        "allowed_tenants": [
            {"tenant": TENANT},
            {"tenant": TENANT},
            {"tenant": "unheard-of"},
        ],
        "allowed_types": [
            *_DEFAULT_TABLES["allowed_types"] * 2,
            {"raw_type": "well", "topic": FORM_TOPIC},
        ],
    }


def _make_edge_case_feed() -> list[dict]:
    # These payloads are intentionally malformed.
    malformed_payloads = [
        None,
        "",
        "  ",
        '{"domain": "no',
        "[1]",
        "7",
        '{"domain": "a"} x',
        '{"domain": 5}',
        '{"domain": "a"}',
    ]
    return [
        *(
            make_raw_message(100 + i, "01-02", payload)
            for i, payload in enumerate(malformed_payloads)
        ),
        make_message(110, "01-02", "plain", is_deletion="true"),
        make_message(111, "01-02", "plain", document_id=None),
        *[
            make_message(
                1, "01-03 10:00", "plain", published_at="2024-01-03T07:59:59.9Z"
            )
        ]
        * 2,
        make_message(
            2, "01-03 10:00", "o'hara, J/1", published_at="2024-02-30T00:00:00.0Z"
        ),
        make_message(3, "01-04", "undated", published_at="2024-01-05T00:00:00.123456Z"),
        make_message(4, "01-04", "unknown"),
        make_message(5, "01-04", "foreign"),
        make_message(6, "01-05", "reborn", delete=True),
        make_message(6, "01-05", "reborn", partition=1),
        make_message(8, "01-06", "revived", delete=True),
        make_message(9, "01-07", "flagged"),
        make_message(10, "01-08", "baby", document_subtype="Baby-Check"),
        make_message(11, "01-10 12:10", "baby"),
        make_message(2**40, "02-01", "revived"),
        make_message(20, "02-02", "baby", document_subtype="Baby-Check", delete=True),
        make_message(21, "02-03", "plain"),
        make_message(22, "02-03", "odd-fields"),
        make_message(23, "02-03", "plain", domain="North-Side "),
        *(
            make_message(30 + i, "02-04", "plain", document_subtype=subtype)
            for i, subtype in enumerate(["well", "HOME", "é"])
        ),
        *(
            make_message(1 + i, "01-10 12:00", form_id, FORM_TOPIC)
            for i, form_id in enumerate(["visit", "late", "bare"])
        ),
        make_message(5, "01-10 11:59:59.999999", "visit", FORM_TOPIC),
        make_message(6, "02-10", "late", FORM_TOPIC, delete=True),
        make_message(7, "02-11", "lone", FORM_TOPIC),
        make_message(1, "01-15", "east", LOCATION_TOPIC),
        make_message(2, "01-15", "annex", LOCATION_TOPIC, delete=True),
        make_message(3, "02-15", "mill", LOCATION_TOPIC),
        make_message(4, "02-15", "loop", LOCATION_TOPIC),
        make_message(5, "02-16", "west", LOCATION_TOPIC, delete=True),
        make_message(1, "02-20", "text", "sms"),
    ]


def _make_edge_case_cases() -> list[dict]:
    def make_indices(parent_id: str | None) -> list[dict]:
        return [
            {"identifier": "host", "referenced_id": "baby"},
            {"identifier": "parent", "referenced_id": parent_id},
        ]

    edge_case_properties = {
        "Village": "Up",
        "village": "down",
        "address": "none",
        "a.b c": 1.0,
        "x__y": 1,
        "x": {"y": "later"},
    }
    return [
        make_case(
            "plain",
            name="Plain",
            closed=True,
            indices=[],
            properties={"phone": "1", "size": 2.5, "code": "7"},
        ),
        make_case(
            "o'hara, J/1",
            name="x: []\n😀",
            user_id="",
            meta={"userID": "bo"},
            indices=make_indices("plain"),
        ),
        make_case(
            "odd-fields",
            name=5,
            closed="yes",
            user_id="flo",
            properties=edge_case_properties,
            month="own",
            supervisor_id=3,
        ),
        make_case(
            "undated",
            opened_on="2023-12-05T10:00:00Z",
            user_id="cy",
            indices=make_indices("undated"),
        ),
        make_case(
            "foreign", tenant="south", user_id="ed", indices=make_indices("plain")
        ),
        make_case(
            "reborn",
            user_id="gil",
            indices=make_indices("o'hara, J/1"),
            properties={"address": {"lane": ""}},
        ),
        make_case(
            "revived",
            user_id=None,
            opened_on="1970-01-01T00:00:00.000Z",
            tags=[],
            indices=make_indices(None),
        ),
        make_case("flagged", deleted=True, user_id="nobody", properties={}),
        make_case("baby", type="Baby-Check", user_id="di"),
        make_case("untyped", type=None),
        make_case("unannounced"),
    ]


def _make_edge_case_forms() -> list[dict]:
    supplies = [
        {"item": "soap", "quantity": 2},
        {"item": 4, "quantity": 1.5},
        "loose",
        None,
    ]
    visit = {
        "case": {"case_id": "baby"},
        "visit": {"outcome": " Referred ", "minutes": 10},
        "supplies": supplies,
    }
    return [
        make_form("visit", answers={**visit, "consent": True}),
        make_form(
            "late",
            "02-20",
            {"case": {"case_id": "baby"}, "visit": {"minutes": 12.5}, "supplies": []},
        ),
        make_form(
            "lone",
            "02-21",
            {"visit": "skipped", "supplies": {"item": "gauze"}, "consent": "yes"},
            user_id="gil",
        ),
        make_form("bare", xmlns=None),
        make_form("undated", "03-30", form={"meta": {"timeEnd": None}}, user_id="bo"),
        make_form(
            "withdrawn",
            "03-01",
            {"case": {"case_id": "plain"}},
            deleted=True,
            user_id=7,
        ),
    ]


def _make_edge_case_dump() -> list[dict]:
    lines = [
        make_case("plain", name="Oldest")["doc"],
        "",
        "# a comment",
        make_case(
            "plain",
            name="Older",
            properties={"ration_card": "R1", "phone": "0", "size": 2, "code": 7},
        )["doc"],
        make_case("plain", name="Cut")["doc"][:-9],
        make_case("revived", properties={"ration_card": "R2"})["doc"],
        make_case("removed", opened_on="soon", properties={"ration_card": None})["doc"],
        make_case("untyped", type=None)["doc"],
    ]
    return [dict(line_no=3 * i, line_text=text) for i, text in enumerate(lines)]


def _make_edge_case_record_versions() -> list[dict]:
    return [
        make_record_version(
            1,
            "01-01",
            make_case("plain", owner_id="red", properties={"phone": "555 0100"}),
        ),
        make_record_version(
            3,
            "02-29 23:59:59.999999",
            make_case("plain", owner_id="a/b", modified_on="soon"),
        ),
        make_record_version(
            2, "02-29 23:59:59.999999", make_case("plain", owner_id="lost the tie")
        ),
        make_record_version(4, "03-01", make_case("plain", owner_id="too late")),
        make_record_version(
            5,
            "01-02",
            make_case("o'hara, J/1", owner_id="", properties={"phone": "555 0199"}),
        ),
        make_record_version(
            6,
            "01-02",
            make_case("odd-fields", owner_id=7, properties={"phone": 5550123}),
        ),
        make_record_version(7, "01-02", make_case("flagged")),
        make_record_version(8, "01-20", make_case("flagged"), doc=None),
        make_record_version(9, "01-02", make_case("undated", opened_on="soon")),
        make_record_version(10, "03-05", make_form("visit")),
    ]


def _make_edge_case_revisions() -> list[dict]:
    details = {
        "age": 4,
        "contact": {"phone": "1", "address": {"village": "Up", "ward": None}},
    }
    return [
        *[make_revision("a", 1, "01-01", "red", details=details, tag_list=[])] * 2,
        make_revision(
            "a",
            5,
            "02-01",
            "a/b=c d",
            tag_list=["x", None],
            links=[{"identifier": "parent"}],
        ),
        make_revision("a", 3, "03-31", "red"),
        make_revision("b", 1, "01-31 23:59:59.999999", ""),
        make_revision("b", 2, "03-01", None, details={"age": None}),
        make_revision("c", 1, "02-10", "007", case_type="Baby-Check", is_closed=None),
        make_revision("d", 9, "03-02", "red", tenant="south"),
    ]
