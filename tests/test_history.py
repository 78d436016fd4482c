"""Log views: alerts raised and cleared, run history, latest states."""

# Invoice lines, alerts and runs in these tests are made up for them.

from __future__ import annotations

import datetime as dt

from salesmart.operators import history
from salesmart.schema import ALERT_LOG_SCHEMA, RUN_LOG_SCHEMA, SOURCE_LOG_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def alerts(spark, events):
    rows = [("s1", seq, T0, ev, kind, "m" if ev == "raise" else None, "2024-01-01T00:00:00+00:00") for seq, ev, kind in events]
    return spark.createDataFrame(rows, ALERT_LOG_SCHEMA)


def test_clear_of_one_kind_and_repeats(spark):
    log = alerts(spark, [(1, "raise", "schema_change"), (2, "raise", "etl_failure"), (3, "clear", "schema_change"), (4, "raise", "schema_change")])
    active = history.active_alerts(log).collect()
    assert [(r["seq"], r["kind"]) for r in active] == [(4, "schema_change"), (2, "etl_failure")]


def test_null_kind_clears_everything_before_it(spark):
    log = alerts(spark, [(1, "raise", "schema_change"), (2, "raise", "etl_failure"), (3, "clear", None), (5, "raise", "etl_failure")])
    assert [r["seq"] for r in history.active_alerts(log).collect()] == [5]


def test_repeated_rows_count_once(spark):
    log = alerts(spark, [(1, "raise", "etl_failure"), (1, "raise", "etl_failure")])
    assert history.active_alerts(log).count() == 1


def test_localized_alerts_keep_empty_times(spark):
    rows = [("s1", 1, T0, "raise", "etl_failure", "m", ""), ("s1", 2, T0, "raise", "etl_failure", "m", "2026-06-15T12:00:00Z")]
    out = {r["seq"]: r["created_at"] for r in history.localized_active_alerts(spark.createDataFrame(rows, ALERT_LOG_SCHEMA)).collect()}
    assert out == {1: "", 2: "15/06/2026 15:00 IDT"}


def test_unfinished_runs_stay_running_and_latest_finish_wins(spark):
    rows = [
        ("s1", 1, T0, 10, "start", "full", "running", None, None, None, None, None),
        ("s1", 2, T0, 10, "finish", "full", "failed", 0, "boom", None, None, None),
        ("s1", 3, T0, 10, "finish", "full", "success", 5, None, "p", dt.datetime(2024, 1, 1), None),
        ("s1", 4, T0, 11, "start", "incremental", "running", None, None, None, None, None),
        ("s2", 5, T0, 12, "finish", "full", "success", 1, None, "q", None, None),
    ]
    runs = {r["run_id"]: r for r in history.run_history(spark.createDataFrame(rows, RUN_LOG_SCHEMA)).collect()}
    assert set(runs) == {10, 11}
    assert runs[10]["status"] == "success" and runs[10]["rows_written"] == 5
    assert runs[11]["status"] == "running" and runs[11]["finished_at"] is None
    last = history.last_successful_run(history.run_history(spark.createDataFrame(rows, RUN_LOG_SCHEMA))).collect()
    assert [(r["source_id"], r["run_id"]) for r in last] == [("s1", 10)]


def test_appending_a_later_fingerprint_changes_only_that_source(spark):
    rows = [("a", 1, T0, "p", 1, "x"), ("b", 2, T0, "q", 2, "y")]
    before = {r["source_id"]: tuple(r) for r in history.latest_source_state(spark.createDataFrame(rows, SOURCE_LOG_SCHEMA)).collect()}
    after = {
        r["source_id"]: tuple(r)
        for r in history.latest_source_state(spark.createDataFrame(rows + [("a", 3, T0, "p", 9, "z")], SOURCE_LOG_SCHEMA)).collect()
    }
    assert after["b"] == before["b"] and after["a"][1] == 3
