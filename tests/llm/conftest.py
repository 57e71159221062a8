import pytest


@pytest.fixture
def without_broadcasts(monkeypatch, setting):
    """Disable broadcasts so that joins use the same strategy as on a large corpus."""
    monkeypatch.setattr("zoneflow.llm.frames.MAX_BROADCAST_ROWS", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
