"""The hourly history after each load against a full rebuild, and the store of model replies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetmeter.operators.enrich import ReplyStore
from fleetmeter.operators.rollups import fleet_hourly_rollup
from fleetmeter.operators.windows import dedup_records, window_metrics
from fleetmeter.plans import models, monitor

from comparing import _close, _norm, _sort_key, data_dir

HOUR_MS = 3_600_000


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def same(a, b):
    assert len(a) == len(b) > 0
    assert all(_close(x, y) for x, y in zip(a, b)), next((x, y) for x, y in zip(a, b) if not _close(x, y))


def model(log: str, refuse: str | None = None):
    """Answers in upper case and notes each prompt in a file; fails on prompts that hold `refuse`."""
    def answer(prompts: list[str]) -> list[str]:
        if refuse is not None and any(refuse in p for p in prompts):
            raise ConnectionError("the made-up model is not available")
        with open(log, "a") as file:
            file.writelines(f"{p}\n" for p in prompts)
        return [p.upper() for p in prompts]
    return answer


def asked(log: str) -> list[str]:
    return open(log).read().splitlines() if os.path.exists(log) else []


def test_no_summary_is_asked_for_twice(spark, tmp_path):
    events = spark.createDataFrame([(f"event {k % 40}",) for k in range(100)], "summary string")
    day, log = dt.date(2026, 11, 2), str(tmp_path / "log")
    store = ReplyStore(spark, str(tmp_path / "replies"), batch_size=5)
    with pytest.raises(Exception, match="not available"):
        store.ask(events, model(log, refuse="event 7"), day)
    kept = store.replies().count()
    first = asked(log)
    store.ask(events, model(log), day + dt.timedelta(1))
    again = asked(log)[len(first):]
    assert len(again) == len(set(again)) == 40 - kept
    store.ask(events, model(log, refuse="event"), day)
    assert {r["summary"]: r["recommendation"] for r in store.replies().collect()} == {f"event {k}": f"EVENT {k}" for k in range(40)}
    assert store.replies().where(F.col("asked_on") == day).count() == kept


def test_advice_for_every_idle_event(spark, tmp_path):
    root, log = data_dir("sf0.001"), str(tmp_path / "log")
    found = models.remediation_text_store(spark, root, model(log)).collect()
    events = monitor.idle_window_events(spark, root)
    assert sum(r["events"] for r in found) == events.count() and len(found) == events.select("summary").distinct().count()
    assert sorted(asked(log)) == sorted(r["summary"] for r in found)
    days = {r["summary"]: r["asked_on"] for r in found}
    assert all(days[r["summary"]] == r["window_start"].date() for r in events.select("summary", "window_start").collect())
    assert models.remediation_text_store(spark, root, model(log, refuse="")).count() == len(found)
