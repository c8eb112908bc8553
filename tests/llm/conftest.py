import pytest


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test once with broadcast joins and once with the salted joins used for large tables."""
    if request.param == "salted":
        monkeypatch.setattr("namesake.operators.joins.BROADCAST_ROWS", 0)
        monkeypatch.setattr("namesake.operators.joins.ROWS_PER_SALT", 3)
        monkeypatch.setattr("namesake.llm.boilerplate.BROADCAST_ROWS", 0)
