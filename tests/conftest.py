from __future__ import annotations

import pytest

from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tillwise-tests", master="local[8]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
