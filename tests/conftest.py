"""Shared fixture: one local Spark session."""

from __future__ import annotations

import tempfile

import pytest

from fleetmeter.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(extra={"spark.sql.shuffle.partitions": "8"})
    if not s.conf.get("fleetmeter.output.dir", None):
        s.conf.set("fleetmeter.output.dir", tempfile.mkdtemp(prefix="fleetmeter-test-"))
    yield s
