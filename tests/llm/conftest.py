"""Fixtures for the text operator tests."""

import pytest

from pricemill.operators import joins


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
