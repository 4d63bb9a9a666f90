import os
from pathlib import Path

import pytest

from rostermill import build_session
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import Tables


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            2,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a large UTC offset and a skipped calendar day, which exposes time zone bugs.
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return Tables(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_folder("sf0.001"), folder)
    return Tables(folder)


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins and partition coalescing to force large-scale query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Provide the unmodified sample tables, then handcrafted edge-case tables with large-scale plans."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_tables")
