"""Shared Spark session and dataset fixtures."""

import os

import pytest

from hushgate.session import build_session
from tests.support.awkward import write_edge_case_data
from tests.support.sessions import LARGE_SCALE_SETTINGS, create_session_with_settings


@pytest.fixture(scope="session")
def spark():
    """Provide a session with a fractional-hour UTC offset, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Otherwise Spark evaluates small test inputs as local relations before the plan is fully optimized.
            "spark.sql.execution.arrow.localRelationThreshold": "0",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["small-scale plans", "large-scale plans"])
def either_spark(request, spark):
    """Run the test twice: with the default limits, and with limits that force large-scale plans on small inputs."""
    return create_session_with_settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "large-scale plans" else {}
    )


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor such as "sf0.01" to its sample data directory."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write a small edge-case dataset and return its directory."""
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))
