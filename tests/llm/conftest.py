"""A local session for the corpus tests; the tables are built by the tests."""

from __future__ import annotations

import tempfile

import pytest

from fleetmeter.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session()
    if not session.conf.get("fleetmeter.output.dir", None):
        session.conf.set("fleetmeter.output.dir", tempfile.mkdtemp(prefix="fleetmeter-corpus-"))
    yield session


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows, with an extra column."""
    def build(rows):
        full = [(*r, None, None)[:4] + (len(r[1] or ""), 1) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, score int")
    return build
