import pytest

from tests.checks import session_settings
from tillwise.operators import layout


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that query plans match those used for large inputs."""
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
