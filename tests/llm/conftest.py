import pytest

from rostermill.llm.frames import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def without_broadcast(spark, at_scale):
    """Disable broadcast joins so that small tables use the same shuffle joins as large ones."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)
