"""Monitoring and history reports over the landing listing and the operation logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import history, monitor
from salesmart.plans.tables import table


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landed_files")


def fingerprint_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.fingerprint_files(landed(spark, tables_dir))


def profile_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.profile_source(landed(spark, tables_dir))


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.detect_changes(landed(spark, tables_dir), table(spark, tables_dir, "source_log"))


def detect_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.detect_schema_drift(landed(spark, tables_dir))


def latest_source_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_source_state(table(spark, tables_dir, "source_log"))


def latest_schema_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_schema_state(table(spark, tables_dir, "schema_log"))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.run_history(table(spark, tables_dir, "run_log"))


def last_successful_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.last_successful_run(run_history(spark, tables_dir))


def active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.active_alerts(table(spark, tables_dir, "alert_log"))


def localize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.localize_timestamps(table(spark, tables_dir, "alert_log"))


def localized_active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.localized_active_alerts(table(spark, tables_dir, "alert_log"))


def source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every registered source at a glance."""
    tables = ("data_sources", "landed_files", "source_log", "run_log", "alert_log")
    return monitor.source_status(*[table(spark, tables_dir, name) for name in tables])


def _watched_warehouse(spark: SparkSession, tables_dir: str, purpose: str):
    from salesmart.plans.tables import table_path
    from salesmart.plans.warehouse import Warehouse
    from salesmart.session import new_work_dir

    logs = {n: table_path(tables_dir, n) for n in ("source_log", "schema_log", "run_log", "alert_log")}
    return Warehouse(spark, new_work_dir(spark, purpose), base_logs=logs)


def refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every registered source against its logs and carry out the chosen actions."""
    from salesmart.plans import refresh as refresher

    wh = _watched_warehouse(spark, tables_dir, "refresh")
    return refresher.refresh(wh, table(spark, tables_dir, "data_sources"), landed(spark, tables_dir), raise_on_failure=False)


def watch_refresh(spark: SparkSession, tables_dir: str, checks: int = 2, interval_seconds: float = 0) -> DataFrame:
    """Consecutive checks of all sources; after a first check has loaded, unchanged files are no-ops."""
    from pyspark.sql import functions as F

    from salesmart.plans import refresh as refresher

    wh = _watched_warehouse(spark, tables_dir, "watch")
    plans = refresher.watch(
        wh,
        lambda: table(spark, tables_dir, "data_sources"),
        lambda: landed(spark, tables_dir),
        interval_seconds=interval_seconds,
        checks=checks,
    )
    out = None
    for i, plan in enumerate(plans, start=1):
        numbered = plan.select(F.lit(i).alias("check"), "*")
        out = numbered if out is None else out.unionByName(numbered)
    return out
