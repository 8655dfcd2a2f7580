"""Reference SQL for DuckDB, one statement per query, over views named after the tables.

The statements restate each query's definition independently of the Spark plans (for example
the seasonal term as a slot-partitioned window frame), so tests can compare the two engines.
Files starting with an underscore are shared CTE prefixes.
"""

from __future__ import annotations

from importlib import resources

_W = ["_windows"]
_A = ["_windows", "_anomalies"]
_F = ["_windows", "_anomalies", "_forecast"]
_P = ["_phases"]

COMPOSITION = {
    "window_efficiency": _W, "window_useful_work": _W, "high_util_waste": _W, "busy_waste_remediation": _W,
    "idle_window_events": _W, "fleet_hourly_rollup": _W, "wasted_fraction": _W,
    "deployment_reclaimable_spend": _W, "deployment_unit_cost": _W,
    "efficiency_anomalies": _A, "efficiency_alerts": _A, "utilization_decomposition": _A,
    "anomaly_interval_coverage": _A,
    "utilization_forecast": _F, "capacity_risk": _F,
    "sweep_phases": _P, "sweep_frontier": _P, "counter_method_aligned": _P, "hardware_efficiency": _P,
    "range_violations": [], "power_load_check": [], "counter_decreases": [], "reset_aware_window_deltas": [], "model_fleet_efficiency": [],
    "telemetry_dedup": [], "frontier_mfu_mbu": [], "frontier_summary": [], "frontier_curve": [],
    "frontier_sanity": [], "unit_cost_frontier": [], "method_offset": [], "model_frontier_comparison": [],
    "waste_episodes": _W, "deployment_timeline": _F, "calibrated_idle_risk": _F, "deployment_forecast_idle_hours": _F,
    "fleet_power_envelope": [], "batching_headroom_plan": [], "production_frontier": [], "sweep_frontier_vs_published": _P,
    "sweep_run_summary": [], "idle_power_baseline": [], "run_timeline": [],
}


def _read(name: str) -> str:
    return resources.files("fleetmeter.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {name: "\n".join(_read(p) for p in [*parts, name]) for name, parts in COMPOSITION.items()}
