import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millpond import session
from millpond.scratch import Scratch
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which finish before JIT optimisation would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return session.start("millpond tests", settings)


@pytest.fixture
def unbroadcast(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled and AQE partition sizes of a few kilobytes."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.shuffle.partitions", "32")
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    new_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session.apply_defaults(new_session)


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest generated dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a generated dataset large enough to measure estimation error."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a few rows per table, mostly edge cases, and return the directory."""
    return made_up.write_inputs(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )
