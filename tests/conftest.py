import os
from pathlib import Path

import pytest

from tests.building import write_tables
from tests.comparing import get_executed_scans
from tests.odd_data import generate_edge_case_tables
from waxtally.session import setting, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of jobs too short to benefit from the optimizing JIT compiler or large buffers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("waxtally-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables_of(tmp_path_factory):
    """Return a factory that writes the given rows as tables in a new directory, leaving all other tables empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def scans_of(spark):
    """Yield a function that lists a table's file scans across all queries executed since the test started."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(200)
        return [recent.apply(i) for i in range(recent.size())]

    prior_ids = {query.executionId() for query in list_executions()}

    def get_scans(table: str) -> list[str]:
        plans = [
            query.physicalPlanDescription()
            for query in list_executions()
            if query.executionId() not in prior_ids
        ]
        return [scan for plan in plans for scan in get_executed_scans(plan, table)]

    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        yield get_scans


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
