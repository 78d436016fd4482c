"""Change-driven refresh of registered sources, and a watch that repeats it.

``refresh`` decides an action per source with ``monitor.refresh_plan`` and
carries it out:

- noop: record the fingerprint (check time) and a successful noop run; alerts untouched.
- schema_alert: record the header, raise a schema_change alert, load nothing
  and keep the old fingerprint, so the alert repeats on every check until the
  file is fixed.
- full_refresh / refresh: clear schema_change alerts, record the header, run
  a full or incremental load of the source's file; on success record the new
  fingerprint and clear etl_failure alerts; on failure raise etl_failure, mark
  the run failed and keep the old fingerprint.

The plan has one row per registered source and is the only thing brought to
the driver. Sources whose staging is written anew are loaded in jobs that all of
them share, if the listing holds their files; each other load has jobs of its own,
several at a time. Log events are numbered in one sequence by the warehouse.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import monitor
from salesmart.plans import loads
from salesmart.plans.warehouse import Warehouse
from salesmart.schema import RAW_SCHEMA
from salesmart.sources.raw import lines_from_listing, read_raw_csv

log = logging.getLogger(__name__)

PLAN_COLUMNS = ("source_id", "action", "mode", "changed")


class LoadFailed(RuntimeError):
    """A refresh ran and at least one load failed; the failures are logged and alerted."""


def _dtypes_json(columns, dtypes) -> str:
    import json

    return json.dumps(dict(zip(columns, dtypes)))


def refresh(
    wh: Warehouse,
    sources: DataFrame,
    listing: DataFrame,
    raise_on_failure: bool = True,
    read_lines: Callable[[str], DataFrame] | None = None,
    parallel_sources: int | None = None,
) -> DataFrame:
    """Check every registered source once and act on it; returns the plan that was carried out.

    ``listing`` names the landed files. With a ``content`` column they are taken
    from there; without one (drop it from a ``binaryFile`` listing) they may be
    of any size: they are hashed as streams, and only changed ones are read, in
    blocks by many tasks. ``read_lines`` replaces the way that raw lines are
    read from a landing path. ``parallel_sources`` are handled at a time, by
    default as many as there are cores: a load of one file seldom fills more.
    """
    source_log, held = wh.log("source_log"), "content" in listing.columns
    landed = monitor.landed_contents(listing) if held else monitor.landed_files(listing, sources, source_log)
    decided = monitor.refresh_plan(sources, landed, source_log, wh.log("run_log"))
    # The plan is written before acting on it: the logs it reads change as it runs.
    plan_path = f"{wh.root}/plans/seq={wh.next_seq()}"
    decided.select(*PLAN_COLUMNS, "landing_path", "size_bytes", "sha256", "header").write.mode("overwrite").parquet(plan_path)
    plan = wh.spark.read.parquet(plan_path)
    monitor.check_plan_files(plan)
    steps = plan.orderBy("source_id").collect()
    wanted = [s["landing_path"] for s in steps if s["action"] != "noop"]
    profiles = {}
    if wanted:
        profiled = (
            monitor.profile_source(listing.where(F.col("path").isin(wanted))) if held
            else monitor.profile_stored_files(wh.spark, wanted)
        )
        for r in profiled.select("path", "columns", "dtypes").collect():
            profiles[r["path"]] = (list(r["columns"]), list(r["dtypes"]))

    def fingerprint(s) -> dict:
        return dict(source_id=s["source_id"], path=s["landing_path"], size_bytes=s["size_bytes"], sha256=s["sha256"])

    def schema_event(s) -> dict:
        columns, dtypes = profiles.get(s["landing_path"], (list(s["header"]), []))
        return dict(source_id=s["source_id"], columns=columns, dtypes_json=_dtypes_json(columns, dtypes))

    def alert(s, event: str, kind: str, message: str | None = None) -> dict:
        return dict(source_id=s["source_id"], event=event, kind=kind, message=message, created_at=_iso(wh))

    # What needs no load is logged for all sources at once.
    same = [s for s in steps if s["action"] == "noop"]
    wh.append("source_log", [fingerprint(s) for s in same])
    runs = wh.start_runs([(s["source_id"], "noop") for s in same])
    wh.finish_runs(
        [dict(run_id=r, source_id=s["source_id"], mode="noop", status="success", rows_written=0) for r, s in zip(runs, same)]
    )
    drifted = [s for s in steps if s["action"] == "schema_alert"]
    loading = [s for s in steps if s["mode"] in ("full", "incremental")]
    wh.append("alert_log", [alert(s, "clear", "schema_change") for s in loading])
    wh.append("schema_log", [schema_event(s) for s in drifted + loading])
    wh.append("alert_log", [alert(s, "raise", "schema_change", monitor_message(list(s["header"]))) for s in drifted])

    def succeeded(some: list) -> None:
        wh.append("source_log", [fingerprint(s) for s in some])
        wh.append("alert_log", [alert(s, "clear", "etl_failure") for s in some])

    started: dict[str, int] = {}
    if read_lines is None and held:
        anew = [s for s in loading if s["mode"] == "full" or not wh.staging_paths(s["source_id"])]
        if len(anew) > 1:
            started = dict(zip([s["source_id"] for s in anew], wh.start_runs([(s["source_id"], s["mode"]) for s in anew])))
            done = _loaded_together(wh, listing, anew, started)
            succeeded([s for s in anew if s["source_id"] in done])
            loading = [s for s in loading if s["source_id"] not in done]
        read_lines = stored_lines(wh, listing, [s["landing_path"] for s in loading])
    elif read_lines is None:
        read_lines = partial(read_raw_csv, wh.spark)

    def load(s) -> BaseException | None:
        sid, run_id = s["source_id"], started.get(s["source_id"])
        try:
            try:
                raw = read_lines(s["landing_path"])
            except Exception as exc:
                # The file could not be read, so no load started: log the failed run here.
                run_id = run_id or wh.start_run(sid, s["mode"])
                wh.finish_run(run_id, sid, s["mode"], "failed", 0, error=f"{type(exc).__name__}: {exc}")
                raise
            if s["mode"] == "incremental":
                loads.incremental_load(wh, raw, sid, run_id=run_id)
            else:
                loads.full_load(wh, raw, sid, run_id=run_id)
        except Exception as exc:
            wh.append("alert_log", [alert(s, "raise", "etl_failure", f"{type(exc).__name__}: {exc}")])
            return exc
        succeeded([s])
        return None

    # Sources are independent: their loads run as concurrent Spark jobs.
    workers = parallel_sources or wh.spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        outcomes = list(pool.map(load, loading))
    failures = [(s["source_id"], exc) for s, exc in zip(loading, outcomes) if exc is not None]
    if failures and raise_on_failure:
        raise LoadFailed(f"loads failed for sources {[sid for sid, _ in failures]}") from failures[0][1]
    return plan.select(*PLAN_COLUMNS)


def _loaded_together(wh: Warehouse, listing: DataFrame, steps: list, started: dict[str, int]) -> set[str]:
    """The sources that jobs for all of them have loaded; the others must be loaded one by one."""
    runs = [(started[s["source_id"]], s["source_id"], s["mode"], s["landing_path"]) for s in steps]
    try:
        raw = lines_from_listing(listing.where(F.col("path").isin([s["landing_path"] for s in steps])))
        done = loads.load_together(wh, raw, runs)
    except Exception:
        log.warning("sources could not be loaded together and are loaded one by one", exc_info=True)
        return set()
    return {source_id for run_id, source_id, _, _ in runs if run_id in done}


def stored_lines(wh: Warehouse, listing: DataFrame, paths: list[str]) -> Callable[[str], DataFrame]:
    """Stores the lines of the listed files, each file's apart, and gives a function that reads those of one path.

    One job parses all files, so that a load need not go through the listing for
    its own. When it fails, files are parsed one by one, so that only the loads
    of faulty ones fail.
    """
    folder = f"{wh.root}/landed/{uuid.uuid4().hex[:12]}"
    numbers = {path: n for n, path in enumerate(dict.fromkeys(paths))}

    def parsed(path: str) -> DataFrame:
        return lines_from_listing(listing.where(F.col("path") == path))

    def stored(path: str) -> DataFrame:
        # A file without lines has no folder.
        part = f"{folder}/file={numbers[path]}"
        return wh.spark.read.schema(RAW_SCHEMA).parquet(part) if wh.exists(part) else wh.spark.createDataFrame([], RAW_SCHEMA)

    if not numbers:
        return parsed
    numbered = F.broadcast(wh.spark.createDataFrame(list(numbers.items()), "src_file string, file long"))
    try:
        lines = lines_from_listing(listing.where(F.col("path").isin(list(numbers)))).join(numbered, "src_file")
        lines.select(*RAW_SCHEMA.names, "file").repartition("file").write.partitionBy("file").parquet(folder)
    except Exception:
        log.warning("landed files could not be parsed together and are parsed one by one", exc_info=True)
        return parsed
    return stored


def monitor_message(columns: list[str]) -> str:
    from salesmart.schema import EXPECTED_COLUMNS

    def listed(names):
        return "[" + ", ".join(f"'{n}'" for n in names) + "]"

    return f"Schema changed. Expected {listed(EXPECTED_COLUMNS)} but got {listed(columns)}"


def _iso(wh: Warehouse) -> str:
    return wh.clock().isoformat()


def watch(
    wh: Warehouse,
    sources: Callable[[], DataFrame],
    listing: Callable[[], DataFrame],
    interval_seconds: float = 300,
    checks: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> list[DataFrame]:
    """Refresh every ``interval_seconds`` until a load fails (or after ``checks`` checks).

    The registry and the listing are re-read at every check, so new sources
    and rewritten files are seen. A failed load raises ``LoadFailed`` after
    it has been logged, which ends the watch.
    """
    plans = []
    done = 0
    while checks is None or done < checks:
        plans.append(refresh(wh, sources(), listing(), raise_on_failure=True))
        done += 1
        if checks is None or done < checks:
            sleep(interval_seconds)
    return plans
