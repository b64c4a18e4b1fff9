from __future__ import annotations

import json
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from catchment.session import BROADCAST_ROWS, REGION_TILES, TILE_ROWS, build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which jobs are tested",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(
                f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
                for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def event_log(spark):
    """Return a context manager that yields a list, filled on exit with the block's task metrics."""
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return path.stat().st_size

    @contextmanager
    def capture_task_metrics():
        task_metrics, start_offset = [], get_log_size()
        yield task_metrics
        with path.open() as log:
            log.seek(start_offset)
            lines = log.read(get_log_size() - start_offset).splitlines()[1:-1]
        task_metrics += filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        )

    return capture_task_metrics


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session whose low thresholds force large-table plans on small inputs."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 0)
    session.conf.set(TILE_ROWS.key, 40)
    session.conf.set(REGION_TILES.key, 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request):
    """Parametrise a test over sessions that use the small-table and large-table plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
