"""SQL expressions for record types and table names, matching the names from :class:`millpond.model.Route`."""

from pyspark.sql import SparkSession

from millpond.functions.sql import literal
from millpond.model import FORM_TOPIC
from millpond.session import get_namespace_prefix


def normalise_name(name_expr: str) -> str:
    """Build SQL that normalises a string for table names: lowercase, with hyphens replaced by underscores."""
    return f"lower(replace({name_expr}, '-', '_'))"


TABLE_NAME = normalise_name("concat_ws('_', tenant, topic, record_type)")
TABLE_PATH = "concat_ws('/', tenant, topic, record_type)"


def record_type(spark: SparkSession) -> str:
    """Build SQL for the record type: ``raw_type``, with every occurrence of the namespace prefix removed for forms."""
    return f"IF(topic = '{FORM_TOPIC}', replace(raw_type, {literal(get_namespace_prefix(spark))}), raw_type)"
