"""Sweep and frontier jobs. Each public function takes (spark, root), where root is the folder
holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators import frontier as FR
from fleetmeter.operators import sweep as SW
from fleetmeter.session import job_dir
from fleetmeter.sources.frontier_csv import read_frontier, write_frontier, write_reports
from fleetmeter.sources.lake import materialize
from fleetmeter.sources.tables import read_archive, read_table, write_archive


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sweep_samples")


def _published(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sweep_frontiers")


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_specs")


def sweep_phases(spark: SparkSession, root: str) -> DataFrame:
    return SW.sweep_phases(_samples(spark, root))


def sweep_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Recomputes every run's frontier and writes it as CSV, one output folder per run."""
    path = f"{job_dir(spark, 'sweep_frontier', root)}/frontier_csv"
    write_frontier(SW.efficiency_frontier(_samples(spark, root)), path)
    return read_frontier(spark, path)


def sweep_frontier_vs_published(spark: SparkSession, root: str) -> DataFrame:
    """Published results of archived runs beside those that the samples give."""
    return SW.frontier_against_reports(SW.efficiency_frontier(_samples(spark, root)), read_table(spark, root, "sweep_reports"))


def sweep_archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archives every run as gzipped JSON lines, then reports on the archives alone, also as CSV per run."""
    base = job_dir(spark, "sweep_archive_report", root)
    archived = read_archive(spark, write_archive(_samples(spark, root), f"{base}/archives"))
    out = materialize(SW.archive_report(archived), f"{base}/report")
    write_reports(out, f"{base}/report_csv")
    return out


def hardware_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return SW.hardware_efficiency(_samples(spark, root), _specs(spark, root))


def counter_method_aligned(spark: SparkSession, root: str) -> DataFrame:
    return SW.counter_method_aligned(_samples(spark, root))


def idle_power_baseline(spark: SparkSession, root: str) -> DataFrame:
    return SW.idle_baseline(_samples(spark, root))


def sweep_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return SW.run_summary(_samples(spark, root))


def run_timeline(spark: SparkSession, root: str) -> DataFrame:
    return SW.run_timeline(_samples(spark, root))


def frontier_mfu_mbu(spark: SparkSession, root: str) -> DataFrame:
    return FR.mfu_mbu(_published(spark, root), _specs(spark, root))


def frontier_summary(spark: SparkSession, root: str) -> DataFrame:
    return FR.frontier_summary(_published(spark, root), _specs(spark, root))


def frontier_curve(spark: SparkSession, root: str) -> DataFrame:
    return FR.frontier_curve(_published(spark, root))


def frontier_sanity(spark: SparkSession, root: str) -> DataFrame:
    return FR.frontier_sanity(_published(spark, root))


def unit_cost_frontier(spark: SparkSession, root: str) -> DataFrame:
    return FR.unit_cost(_published(spark, root))


def model_frontier_comparison(spark: SparkSession, root: str, base_run: str | None = None) -> DataFrame:
    """Every published frontier against `base_run` (default: the least run_id)."""
    return FR.compare_frontiers(_published(spark, root), base_run)


def method_offset(spark: SparkSession, root: str) -> DataFrame:
    return FR.method_offset(_published(spark, root))
