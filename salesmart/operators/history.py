"""Reading the append-only operation logs: latest states, runs, successes and alerts.

The logs are the system of record: events are only ever appended, ``seq``
comes from one sequence across all four logs, and a retried append may
repeat a row verbatim (same ``seq``). Every view here is an aggregate or an
equi-join on small aggregated sides, so a source with very many events is
combined map-side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.localtime import with_local_forms


def _latest_row(log: DataFrame, key: str = "source_id") -> DataFrame:
    cols = [c for c in log.columns if c != key]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*cols), "seq").alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_source_state(source_log: DataFrame) -> DataFrame:
    """Per source, the stored fingerprint with the highest seq and its check time."""
    return _latest_row(source_log.select("source_id", "seq", "at", "path", "size_bytes", "sha256"))


def latest_schema_state(schema_log: DataFrame) -> DataFrame:
    """Per source, the latest recorded column list and type text."""
    return _latest_row(schema_log.select("source_id", "seq", "at", "columns", "dtypes_json"))


def run_history(run_log: DataFrame) -> DataFrame:
    """One row per started run; finish details from its latest finish event, else 'running'."""
    starts = (
        run_log.where(F.col("event") == "start")
        .groupBy("run_id")
        .agg(F.min_by(F.struct("source_id", "mode", "at"), "seq").alias("s"))
    )
    finishes = (
        run_log.where(F.col("event") == "finish")
        .groupBy("run_id")
        .agg(F.max_by(F.struct("at", "status", "rows_written", "error", "output_path", "high_water"), "seq").alias("f"))
    )
    joined = starts.join(finishes, "run_id", "left")
    return joined.select(
        "run_id",
        F.col("s.source_id").alias("source_id"),
        F.col("s.mode").alias("mode"),
        F.col("s.at").alias("started_at"),
        F.col("f.at").alias("finished_at"),
        F.coalesce(F.col("f.status"), F.lit("running")).alias("status"),
        F.col("f.rows_written").alias("rows_written"),
        F.col("f.error").alias("error"),
        F.col("f.output_path").alias("output_path"),
        F.col("f.high_water").alias("high_water"),
    )


def last_successful_run(history: DataFrame) -> DataFrame:
    """Per source, the successful run with the highest id, whatever its mode."""
    ok = history.where(F.col("status") == "success")
    latest = ok.groupBy("source_id").agg(
        F.max_by(F.struct("run_id", "mode", "finished_at", "rows_written", "high_water"), "run_id").alias("r")
    )
    return latest.select(
        "source_id",
        F.col("r.run_id").alias("run_id"),
        F.col("r.mode").alias("mode"),
        F.col("r.finished_at").alias("finished_at"),
        F.col("r.rows_written").alias("rows_written"),
        F.col("r.high_water").alias("high_water"),
    )


def active_alerts(alert_log: DataFrame) -> DataFrame:
    """Raises not followed by a clear of the same source with the same kind or a null kind.

    A raise is cleared exactly when some matching clear has a higher seq, so
    it is enough to compare with the newest matching clear: the newest clear
    per (source, kind) and the newest kind-less clear per source, both joined
    on equality keys.
    """
    log = alert_log.dropDuplicates(["seq"])
    raises = log.where(F.col("event") == "raise")
    clears = log.where(F.col("event") == "clear")
    by_kind = clears.where(F.col("kind").isNotNull()).groupBy("source_id", "kind").agg(F.max("seq").alias("kind_clear"))
    by_all = clears.where(F.col("kind").isNull()).groupBy("source_id").agg(F.max("seq").alias("all_clear"))
    joined = raises.join(by_kind, ["source_id", "kind"], "left").join(by_all, "source_id", "left")
    active = joined.where(
        (F.col("seq") > F.coalesce(F.col("kind_clear"), F.lit(-1)))
        & (F.col("seq") > F.coalesce(F.col("all_clear"), F.lit(-1)))
    )
    return active.select("source_id", "seq", "at", "kind", "message", "created_at").orderBy(F.col("seq").desc())


def localize_timestamps(alert_log: DataFrame, zone: str = "Asia/Jerusalem") -> DataFrame:
    """created_at next to its long and compact local-time forms ('—' when it does not parse)."""
    shown = with_local_forms(alert_log.select("seq", "created_at"), "created_at", zone)
    return shown.select("seq", "created_at", "local_long", "local_compact")


def localized_active_alerts(alert_log: DataFrame, zone: str = "Asia/Jerusalem") -> DataFrame:
    """Active alerts with a non-empty created_at shown in local long form."""
    active = with_local_forms(active_alerts(alert_log), "created_at", zone, long_name="_long", compact_name="_compact")
    empty = F.col("created_at").isNull() | (F.col("created_at") == "")
    return active.select(
        "source_id",
        "seq",
        "at",
        "kind",
        "message",
        F.when(empty, F.col("created_at")).otherwise(F.col("_long")).alias("created_at"),
    ).orderBy(F.col("seq").desc())
