"""The data lake's domain model: topics, location levels and the routing of notices to tables."""

from dataclasses import dataclass

# Broker topics, one per record category.
CASE_TOPIC = "case-sql"
FORM_TOPIC = "form-sql"
LOCATION_TOPIC = "location"
DOCUMENT_TOPICS = (CASE_TOPIC, FORM_TOPIC)
TOPICS = (*DOCUMENT_TOPICS, LOCATION_TOPIC)

# The standard levels of the location hierarchy, from top to bottom. The lowest is the field centre.
LEVELS = ("state", "district", "block", "supervisor", "flwc")
CENTRE_LEVEL = LEVELS[-1]
LEVEL_IDS = tuple(f"{level}_id" for level in LEVELS)

# Partition columns by table type.
DOCUMENT_PARTITIONS = ("month", "supervisor_id")
LOCATION_PARTITIONS = ("supervisor_id",)
OWNER_PARTITIONS = ("owner_id",)

MESSAGES_PER_BATCH = 500
FILES_PER_PARTITION = 3

# Key columns that identify a broker message, a table, and a row across all tables.
MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")
ROUTE_KEY = ("tenant", "topic", "record_type")
RECORD_KEY = (*ROUTE_KEY, "_id")


@dataclass(frozen=True, order=True)
class Route:
    """Identifies the target table for a tenant, topic and record type."""

    tenant: str
    topic: str
    record_type: str

    @property
    def table_name(self) -> str:
        """The SQL table name. Case and hyphens are normalised, so the names of two routes can collide."""
        return "_".join(self.parts).lower().replace("-", "_")

    @property
    def table_path(self) -> str:
        """The table's path relative to the lake's base path."""
        return "/".join(self.parts)

    @property
    def parts(self) -> tuple[str, str, str]:
        return self.tenant, self.topic, self.record_type
