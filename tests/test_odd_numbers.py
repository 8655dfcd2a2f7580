"""Jobs on values that once broke a division or a fit, and the text-model join."""

from __future__ import annotations

import datetime as dt

import numpy as np

from fleetmeter import schema as S
from fleetmeter.operators import frontier
from fleetmeter.operators.arima import _fit_chunk
from fleetmeter.operators.enrich import enrich_with_model


def test_energy_of_zero_gives_no_ratio(spark):
    rows = [(run, "m", c, 50.0, 10.0, 5.0, j, 1, 7) for run, c, j in (("a", 1, 0), ("a", 2, 0), ("b", 1, 4), ("b", 2, 2))]
    points = spark.createDataFrame(rows, S.FRONTIER_SCHEMA)
    specs = spark.createDataFrame([("m", 1e9, 2, 1e12, 1e11)], S.SPECS_SCHEMA)
    assert {r["run_id"]: r["batching_span"] for r in frontier.frontier_summary(points, specs).collect()} == {"a": None, "b": 2.0}
    assert [r["delta_pct"] for r in frontier.compare_frontiers(points, "a").collect()] == [None, None]
    assert frontier.method_offset(points).count() == 4


def test_fit_leaves_out_windows_without_a_value(spark):
    import pandas as pd
    n = 80
    values = 50 + 10 * np.sin(np.arange(n) * np.pi / 6)
    values[40] = np.nan
    rows = pd.DataFrame({"deployment_id": "d", "gpu_uuid": "g", "window_start_ms": np.arange(n) * 15_000, "avg_gpu_util": values,
                         "n_before": np.arange(n), "_halo": False})
    fitted = _fit_chunk(rows, ["avg_gpu_util"])
    assert len(fitted) == n and np.isfinite(fitted["a_forecast"].iloc[50:]).all()


def test_reply_lands_on_its_event(spark):
    events = spark.createDataFrame([("d", f"g{k}", dt.datetime(2026, 1, 1), "idle", f"event {k}") for k in range(20)],
                                   "deployment_id string, gpu_uuid string, window_start timestamp, event_type string, summary string")
    found = enrich_with_model(events, lambda prompts: [p.upper() for p in prompts], "Be brief.").collect()
    assert {r["gpu_uuid"]: r["recommendation"] for r in found} == {f"g{k}": f"BE BRIEF.\n\nEVENT {k}" for k in range(20)}
