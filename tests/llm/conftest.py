from __future__ import annotations

import pytest

from catchment.session import BROADCAST_ROWS, TILE_ROWS


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session with small Arrow batches, small tiles and a very low broadcast threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 2)
    session.conf.set(TILE_ROWS.key, 600)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session
