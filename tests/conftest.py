"""Test session: local Spark with a private working folder per test run."""

from __future__ import annotations

import pytest

from fleetrow.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session(app_name="fleetrow-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": str(work)})
    yield session
    session.stop()
