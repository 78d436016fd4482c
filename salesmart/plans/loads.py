"""Loading jobs: full and incremental loads, mart rebuilds, exports and run-all.

A full load cleans every landed line and writes a new staging base. An
incremental load keeps only lines strictly later than the recorded high
water mark, cleans them, drops those whose natural key is already staged
(the stored row wins) and appends the rest as a delta. A full load builds
the four marts from the whole staging; an append recomputes only the mart
groups its delta touches and carries the rest over, which gives the same
marts. Both commit by appending the run's success
event, which names the new folder and the new high water mark; a retried run
starts again from the last committed mark, so a half-written attempt can
neither hide rows nor add them twice.
"""

from __future__ import annotations

import datetime as dt
import logging
import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import ntz_literal, parse_invoice_date
from salesmart.operators.clean import (
    add_line_total, clean_sales, filter_valid_lines, first_valid_lines, keep_first, parsed_lines, spread,
)
from salesmart.operators.marts import MARTS, invoice_sums
from salesmart.operators.metrics import top_by_revenue
from salesmart.plans.pairs import ADDED, BASE, distinct_pairs, near, stored_pairs, was_appended, write_pairs
from salesmart.plans.warehouse import DEFAULT_SOURCE, Warehouse
from salesmart.schema import EXPORT_FORMATS, MART_NAMES, NATURAL_KEY, STAGING_COLUMNS, STAGING_SCHEMA
from salesmart.sources.csvfiles import header_names
from salesmart.sources.raw import lines_from_listing, missing_names
from salesmart.sources.staging import read_stored_staging, with_stored_order

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    run_id: int
    mode: str
    rows_written: int
    staging_paths: list[str]
    high_water: dt.datetime | None
    cutoff: dt.datetime | None = None
    #: Lines that a merge added, and those that it put in the place of staged ones.
    added: int | None = None
    replaced: int | None = None


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality on the natural key (nulls equal)."""
    cond = None
    for k in NATURAL_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def dedupe_stored(ordered: DataFrame) -> DataFrame:
    """One row per natural key of stored staging, the first in stored row order, columns unchanged."""
    return keep_first(ordered, NATURAL_KEY, ("_load", "_file", "_row")).select(*STAGING_COLUMNS)


def has_repeated_keys(staging: DataFrame) -> bool:
    """Whether any natural key occurs twice (one aggregate; stops at the first repeat found)."""
    return bool(staging.groupBy(*NATURAL_KEY).count().where(F.col("count") > 1).limit(1).count())


def rows_after(raw: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Raw lines whose parsed InvoiceDate is strictly later than ``cutoff``; all of them without one.

    The comparison is computed in a projection, where Spark evaluates the
    date parser's shared parts once, and rows are selected with ``inline``
    rather than a filter, which would be evaluated without that sharing.
    """
    if cutoff is None:
        return raw
    cols = raw.columns
    flagged = spread(raw).withColumn("_later", parse_invoice_date(F.col("InvoiceDate")) > ntz_literal(cutoff))
    keep = F.when(F.col("_later"), F.array(F.struct(*[F.col(c) for c in cols])))
    return flagged.select(F.inline(keep))


def newest_date(staging: DataFrame) -> dt.datetime | None:
    return staging.agg(F.max("InvoiceDate")).first()[0]


def new_lines(
    cleaned: DataFrame,
    staging: DataFrame,
    cutoff: dt.datetime | None = None,
    date_range: tuple[dt.datetime, dt.datetime] | None = None,
    invoices: DataFrame | None = None,
) -> DataFrame:
    """Cleaned rows whose natural key is not staged yet (a null-safe anti join).

    The key contains the date, so only staged rows dated like some candidate
    can match: after the cut-off when there is one, and within the
    candidates' first and last date when given. Both bounds are plain
    comparisons on the stored column, so they reach the Parquet scan, which
    skips the row groups of other dates (staging files are sorted by date).

    A line of an invoice that is not staged is new. So with ``invoices`` (the
    InvoiceNo of all staged lines) stored keys are read only for the dates of
    candidates whose invoice is known or null, and not at all if there are none.
    """
    if invoices is not None:
        known = near(invoices, "InvoiceNo", cleaned).select("InvoiceNo").distinct()
        unsure = cleaned.join(known, "InvoiceNo", "left_semi").select("InvoiceDate")
        date_range = _date_range(unsure.union(cleaned.where("InvoiceNo is null").select("InvoiceDate")))
        if date_range is None:
            return cleaned
    stored = staging.select(*NATURAL_KEY)
    if cutoff is not None:
        stored = stored.where(F.col("InvoiceDate") > ntz_literal(cutoff))
    if date_range is not None:
        lo, hi = date_range
        stored = stored.where((F.col("InvoiceDate") >= ntz_literal(lo)) & (F.col("InvoiceDate") <= ntz_literal(hi)))
    if cutoff is None and date_range is None:
        return cleaned.join(stored, key_match(cleaned, stored), "left_anti")
    # Stored dates are known here. Compared first and plainly, they make a merge join sort
    # its lines by date, so a task that writes them need not hold and sort them once more.
    same_date = cleaned["InvoiceDate"] == stored["InvoiceDate"]
    others = [k for k in NATURAL_KEY if k != "InvoiceDate"]
    return cleaned.join(stored, same_date & _same_keys(cleaned, stored, others), "left_anti")


def _date_range(df: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    row = df.agg(F.min("InvoiceDate").alias("lo"), F.max("InvoiceDate").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def write_staging(df: DataFrame, path: str) -> None:
    """Write staging rows, each file sorted by InvoiceDate.

    Sorting within files costs no shuffle and makes Parquet row-group
    statistics narrow in time, so date slices skip most row groups.
    """
    df.sortWithinPartitions("InvoiceDate").write.mode("overwrite").parquet(path)


def _written(spark, path: str) -> tuple[int, dt.datetime | None]:
    """Number of rows written to a staging folder, and their newest date."""
    return tuple(read_stored_staging(spark, path).agg(F.count("*"), F.max("InvoiceDate")).first())


def write_marts(wh: Warehouse, source_id: str, run_id: int, staging: DataFrame) -> dict[str, str]:
    """Write the four marts of a staging into the run's mart folder.

    Lines are read twice: for the product mart, and to be summed per invoice for the
    others. The four are independent jobs, so they are submitted together and
    share the cluster instead of running one by one.
    """
    folder = wh.marts_dir(source_id, run_id)
    paths = {name: f"{folder}/{name}" for name in MART_NAMES}
    invoices = _stored(invoice_sums(staging), f"{folder}/{INVOICES}")

    def write(name: str) -> None:
        mart = MARTS[name](staging if name == PRODUCTS else invoices)
        # Sums of sums are wider than the mart's revenue.
        mart.withColumn("revenue", F.col("revenue").cast("decimal(28,4)")).write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=len(MART_NAMES)) as pool:
        for done in [pool.submit(write, name) for name in MART_NAMES]:
            done.result()
    return paths


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Rows that several marts are made from: written once, then read by each."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Grouping columns of each mart; the monthly mart groups by a month derived from InvoiceDate.
MART_KEYS = {
    "mart_sales_monthly": ("year_month",),
    "mart_product_summary": ("StockCode", "Description"),
    "mart_country_summary": ("Country",),
    "mart_customer_summary": ("CustomerID",),
}

#: The only mart that needs the lines of an invoice one by one.
PRODUCTS = "mart_product_summary"

#: The stored pairs that hold every staged invoice number.
STAGED_INVOICES = "mart_sales_monthly-invoices"


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


#: Beside the marts of a run: its lines summed per invoice, and earlier lines of the same invoices.
INVOICES, CONTINUED = "invoices", "continued"

#: Beside the marts of several runs: what each run changed in them.
CHANGES = "changes"


def _summed(change: DataFrame, keys: Sequence[str]) -> DataFrame:
    return change.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in change.columns if c.startswith("d_")])


def _changed_mart(old: DataFrame, change: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A mart with what has been added to each of its groups."""
    both = old.join(change, _same_keys(old, change, keys), "full_outer")
    types = dict(old.dtypes)
    return both.select(
        *[
            F.coalesce(old[c], change[c]).alias(c) if c in keys
            else (F.coalesce(old[c], F.lit(0)) + F.coalesce(change[f"d_{c}"], F.lit(0))).cast(types[c]).alias(c)
            for c in old.columns
        ]
    )


def update_marts(
    wh: Warehouse,
    source_id: str,
    run_id: int,
    before: DataFrame,
    delta: DataFrame,
    previous: dict[str, str] | None,
) -> dict[str, str]:
    """Marts after appending ``delta`` to the staging ``before``, updated instead of rebuilt.

    Sums add. A distinct count (invoices, and customers per country) grows by
    the delta's (group, value) pairs that ``before`` does not hold yet. From the
    second append in a row they are looked up in stored tables of pairs, which
    each append extends (see ``plans.pairs``). The first one finds them by a
    semi join of the stored key columns against the delta's few pairs, with no
    aggregation of stored rows. Only lines of invoices that the delta continues can
    hold its invoice pairs, so all marts look in those. The result equals a full
    rebuild (tests check it after several appends).

    A ``delta`` with a column ``run`` holds the lines of several runs. What each of
    them changes is then stored too, so that the marts after every one are known
    (see ``marts_after``). Without ``previous`` marts they are computed from ``before``.
    All marts but that of products take the delta summed per invoice.
    """
    from salesmart.operators.marts import year_month

    folder = wh.marts_dir(source_id, run_id)
    paths = {name: f"{folder}/{name}" for name in MART_NAMES}
    distinct = {"invoices": "InvoiceNo"}
    keep_pairs = was_appended(wh, source_id)
    by = ["run"] if "run" in delta.columns else []
    invoices = _stored(invoice_sums(delta, *by), f"{folder}/{INVOICES}")
    if not keep_pairs:
        continued = before.join(invoices.select("InvoiceNo").distinct(), "InvoiceNo", "left_semi")
        continued = _stored(continued.drop("Quantity", "UnitPrice", "line_total"), f"{folder}/{CONTINUED}")

    def keyed(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("year_month", year_month()) if name == "mart_sales_monthly" else df

    def new_pairs(name: str, measure: str, added: DataFrame, keys: list[str], value: str) -> DataFrame:
        pairs = distinct_pairs(added, keys, value)
        if by:  # A pair counts for the first run that has it.
            pairs = added.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.min("run").alias("run"))
        if keep_pairs:
            table = f"{name}-{measure}"
            target = wh.pairs_dir(source_id, run_id, table)
            known = stored_pairs(wh, source_id, table)
            if known is None:
                known = write_pairs(distinct_pairs(keyed(before, name), keys, value), value, f"{target}/{BASE}")
            known = near(known, value, added)
            return write_pairs(pairs.join(known, _same_keys(pairs, known, keys + [value]), "left_anti"), value, f"{target}/{ADDED}")
        stored = keyed(continued if value == "InvoiceNo" else before, name)
        seen = stored.select(*keys, value).join(pairs, _same_keys(stored, pairs, keys + [value]), "left_semi")
        return pairs.join(seen, _same_keys(pairs, seen, keys + [value]), "left_anti")

    def write(name: str) -> None:
        keys = list(MART_KEYS[name])
        counted = dict(distinct, **({"customers": "CustomerID"} if name == "mart_country_summary" else {}))
        added = keyed(delta if name == PRODUCTS else invoices, name)
        change = added.groupBy(*by, *keys).agg(
            F.sum("line_total").cast("decimal(28,4)").alias("d_revenue"), F.sum("Quantity").cast("bigint").alias("d_units")
        )
        for measure, value in counted.items():
            grown = (
                new_pairs(name, measure, added, keys, value)
                .groupBy(*by, *keys)
                .agg(F.count("*").alias(f"d_{measure}"))
                .select(*[F.col(k).alias(f"_g_{k}") for k in by + keys], f"d_{measure}")
            )
            cond = None
            for k in by + keys:
                c = change[k].eqNullSafe(grown[f"_g_{k}"])
                cond = c if cond is None else cond & c
            change = change.join(grown, cond, "left").drop(*[f"_g_{k}" for k in by + keys])
        old = wh.spark.read.parquet(previous[name]) if previous else MARTS[name](before)
        if by:
            change.write.parquet(f"{folder}/{CHANGES}/{name}")
            change = _summed(wh.spark.read.parquet(f"{folder}/{CHANGES}/{name}"), keys)
        _changed_mart(old, change, keys).write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=len(MART_NAMES)) as pool:
        for done in [pool.submit(write, name) for name in MART_NAMES]:
            done.result()
    return paths


def _fail(wh: Warehouse, run_id: int, source_id: str, mode: str, exc: BaseException) -> None:
    text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    wh.finish_run(run_id, source_id, mode, "failed", 0, error=text)


def full_load(
    wh: Warehouse, raw: DataFrame, source_id: str = DEFAULT_SOURCE, anonymous: bool = False, run_id: int | None = None
) -> LoadResult:
    """Clean all landed lines into a new staging base and rebuild the marts; ``run_id`` names a run already started."""
    run_id = run_id or wh.start_run(source_id, "full")
    try:
        path = wh.staging_dir(source_id, run_id)
        write_staging(clean_sales(raw, anonymous), path)
        staging = read_stored_staging(wh.spark, path)
        write_marts(wh, source_id, run_id, staging)
        rows, high = _written(wh.spark, path)
    except Exception as exc:
        _fail(wh, run_id, source_id, "full", exc)
        raise
    wh.finish_run(run_id, source_id, "full", "success", rows, output_path=path, high_water=high)
    return LoadResult(run_id, "full", rows, [path], high)


def load_together(wh: Warehouse, raw: DataFrame, runs: Sequence[tuple[int, str, str, str]]) -> set[int]:
    """Load sources whose staging is written anew, each from its own file, in jobs that all of them share.

    ``runs`` are started runs as (run_id, source_id, mode, src_file). Every source gets
    the staging and marts that ``full_load`` gives it, in folders of its own. Returns
    the runs that have succeeded; those of files without a valid line are left to the caller.
    """
    spark, folder = wh.spark, wh.shared_dir(uuid.uuid4().hex[:12])
    files = F.broadcast(spark.createDataFrame([(r[3], r[0]) for r in runs], "src_file string, run long"))
    valid = filter_valid_lines(parsed_lines(raw)).join(files, "src_file")
    lines = add_line_total(keep_first(valid, ("run", *NATURAL_KEY))).select("run", *STAGING_COLUMNS)
    path = f"{folder}/staging"
    lines.repartition("run").sortWithinPartitions("run", "InvoiceDate").write.partitionBy("run").parquet(path)
    if not any(wh.exists(f"{path}/run={r[0]}") for r in runs):
        return set()
    staging = spark.read.schema(f"{STAGING_SCHEMA.toDDL()}, run long").parquet(path)

    def write(name: str) -> None:
        MARTS[name](staging, "run").repartition("run").write.partitionBy("run").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(MART_NAMES)) as pool:
        list(pool.map(write, MART_NAMES))
    written = {r["run"]: r for r in staging.groupBy("run").agg(F.count("*").alias("rows"), F.max("InvoiceDate").alias("high")).collect()}
    wh.finish_runs(
        [
            dict(
                run_id=run_id, source_id=source_id, mode=mode, status="success", rows_written=written[run_id]["rows"],
                output_path=f"{path}/run={run_id}", high_water=written[run_id]["high"],
            )
            for run_id, source_id, mode, _ in runs if run_id in written
        ]
    )
    return set(written)


def report_incomplete_files(wh: Warehouse, listing: DataFrame) -> tuple[str, int]:
    """Writes which files lack expected columns, and which ones, to ``rejected_files``; gives the folder and their number."""
    lacking = listing.select("path", missing_names(header_names(F.col("content"))).alias("missing"))
    report = f"{wh.root}/rejected_files/{uuid.uuid4().hex[:12]}"
    lacking.where(F.size("missing") > 0).write.parquet(report)
    rejected = wh.spark.read.parquet(report).count()
    if rejected:
        log.warning("%d files lack expected columns and were rejected; see %s", rejected, report)
    return report, rejected


def load_csv_files(
    wh: Warehouse, listing: DataFrame, source_id: str = DEFAULT_SOURCE, anonymous: bool = False
) -> LoadResult:
    """Replace staging by the records of CSV files given as (path, content) rows, columns matched by name in each.

    Files that lack an expected column are rejected whole; a report of them with
    the names they lack is written to ``rejected_files`` in the warehouse. When no
    file is left the run fails and earlier staging stays.
    """
    report, rejected = report_incomplete_files(wh, listing)
    files = listing.count()
    if rejected == files:
        error = ValueError(f"none of {files} files has all expected columns; see {report}")
        _fail(wh, wh.start_run(source_id, "full"), source_id, "full", error)
        raise error
    return full_load(wh, lines_from_listing(listing, complete_only=True), source_id, anonymous)


def merge_corrections(
    wh: Warehouse, listing: DataFrame, source_id: str = DEFAULT_SOURCE, anonymous: bool = False
) -> LoadResult:
    """Merge CSV files into staging: a valid line replaces the staged one with its natural key, or is added.

    ``listing`` has path, modification_time and content. Of several files with the
    same key the latest wins, then the greater path; within a file its first valid
    line. Invalid lines change nothing, and merging the same files again neither.
    Files that lack an expected column are rejected whole and reported. Staging and
    marts are written anew and become visible together when the run succeeds.
    """
    run_id = wh.start_run(source_id, "full")
    try:
        report_incomplete_files(wh, listing)
        times = listing.groupBy(F.col("path").alias("src_file")).agg(F.max("modification_time").alias("_changed"))
        lines = filter_valid_lines(parsed_lines(lines_from_listing(listing, complete_only=True)), anonymous)
        landed = add_line_total(lines.join(times, "src_file")).withColumn("_staged", F.lit(False))
        paths = wh.staging_paths(source_id)
        if paths:
            stored = with_stored_order(wh.spark, paths).withColumn("_staged", F.lit(True))
            landed = landed.unionByName(stored, allowMissingColumns=True)
        key = Window.partitionBy(*NATURAL_KEY)
        newest_first = ["_staged", F.desc("_changed"), F.desc("src_file"), "src_line"]
        if paths:
            newest_first += ["_load", "_file", "_row"]
        merged = landed.select(
            "*", F.row_number().over(key.orderBy(*newest_first)).alias("_place"), F.bool_or("_staged").over(key).alias("_known")
        ).where("_place = 1")
        counts = Observation()
        corrected = merged.observe(
            counts,
            F.expr("count_if(not _staged and not _known)").alias("added"),
            F.expr("count_if(not _staged and _known)").alias("replaced"),
        )
        out = wh.staging_dir(source_id, run_id)
        write_staging(corrected.select(*STAGING_COLUMNS), out)
        staging = read_stored_staging(wh.spark, out)
        write_marts(wh, source_id, run_id, staging)
        rows, high = _written(wh.spark, out)
    except Exception as exc:
        _fail(wh, run_id, source_id, "full", exc)
        raise
    wh.finish_run(run_id, source_id, "full", "success", rows, output_path=out, high_water=high)
    log.info("merged corrections: %(added)d lines added, %(replaced)d replaced", counts.get)
    return LoadResult(run_id, "full", rows, [out], high, **counts.get)


def adopt_staging(wh: Warehouse, path: str, source_id: str = DEFAULT_SOURCE) -> LoadResult:
    """Take an existing staging table as the source's base, logging it as a full run."""
    run_id = wh.start_run(source_id, "full")
    rows, high = _written(wh.spark, path)
    wh.finish_run(run_id, source_id, "full", "success", rows, output_path=path, high_water=high)
    return LoadResult(run_id, "full", rows, [path], high)


def dedupe_staging(wh: Warehouse, source_id: str = DEFAULT_SOURCE) -> LoadResult | None:
    """Rewrite staging with one row per natural key when any key repeats; None when none does."""
    paths = wh.staging_paths(source_id)
    if not paths or not has_repeated_keys(read_stored_staging(wh.spark, paths)):
        return None
    run_id = wh.start_run(source_id, "full")
    try:
        out = wh.staging_dir(source_id, run_id)
        write_staging(dedupe_stored(with_stored_order(wh.spark, paths)), out)
        staging = read_stored_staging(wh.spark, out)
        write_marts(wh, source_id, run_id, staging)
        rows, high = _written(wh.spark, out)
    except Exception as exc:
        _fail(wh, run_id, source_id, "full", exc)
        raise
    wh.finish_run(run_id, source_id, "full", "success", rows, output_path=out, high_water=high)
    return LoadResult(run_id, "full", rows, [out], high)


def file_cutoffs(valid: DataFrame, start: dt.datetime | None, files: Sequence[str]) -> dict[str, dt.datetime | None]:
    """The cut-off each landed file meets when ``files`` are loaded one by one in that order.

    Loading a file raises the high water mark to the newest valid date in it
    when that is later, so the mark before file i is the running maximum of
    ``start`` and the newest valid dates of the files before it. Only one
    row per file reaches the driver.
    """
    newest = {r["src_file"]: r["d"] for r in valid.groupBy("src_file").agg(F.max("InvoiceDate").alias("d")).collect()}
    cutoffs, mark = {}, start
    for name in files:
        cutoffs[name] = mark
        mark = max([d for d in (mark, newest.get(name)) if d is not None], default=None)
    return cutoffs


def load_files(
    wh: Warehouse, raw: DataFrame, source_id: str = DEFAULT_SOURCE, anonymous: bool = False, use_cutoff: bool = True
) -> list[LoadResult]:
    """Load landed files as ``incremental_load`` would one at a time in ``src_file`` order, in one pass over all of them.

    Each file meets the high water mark left by the files before it
    (``file_cutoffs``) and has a run of its own, with its rows, its cut-off and
    what it changed in the marts. A key repeated in a later file is always at or
    before that file's cut-off, or without cut-offs already staged, so one pass
    gives the same staging. The runs become visible together; the last one names
    the folder that holds the lines of all.
    """
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    if not files:
        return [incremental_load(wh, raw, source_id, anonymous, use_cutoff, dedupe_first=False)]
    paths = wh.staging_paths(source_id)
    staging = read_stored_staging(wh.spark, paths)
    prior = (wh.high_water(source_id) or newest_date(staging)) if paths else None
    previous = wh.current_marts(source_id) if paths else None
    runs = dict(zip(files, wh.start_runs([(source_id, "incremental")] * len(files))))
    last = runs[files[-1]]
    first = first_valid_lines(raw, anonymous).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cutoffs = file_cutoffs(first, prior, files) if use_cutoff else dict.fromkeys(files)
        marks = wh.spark.createDataFrame([(f, runs[f], cutoffs[f]) for f in files], "src_file string, run long, cutoff timestamp_ntz")
        later = first.join(F.broadcast(marks), "src_file").where("cutoff is null or InvoiceDate > cutoff")
        candidates = later.select(*STAGING_COLUMNS, "run")
        if paths:
            invoices = stored_pairs(wh, source_id, STAGED_INVOICES)
            candidates = new_lines(candidates, staging, prior if use_cutoff else None, _date_range(candidates), invoices)
        out = wh.staging_dir(source_id, last, delta=bool(paths))
        write_staging(candidates, out)
        added = wh.spark.read.schema(f"{STAGING_SCHEMA.toDDL()}, run long").parquet(out)
        update_marts(wh, source_id, last, staging, added, previous)
        written = {r["run"]: r for r in added.groupBy("run").agg(F.count("*").alias("rows"), F.max("InvoiceDate").alias("high")).collect()}
    except Exception as exc:
        text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        failed = dict(source_id=source_id, mode="incremental", status="failed", rows_written=0, error=text)
        wh.finish_runs([dict(failed, run_id=run_id) for run_id in runs.values()])
        raise
    finally:
        first.unpersist()
    results, high = [], prior
    for name, run_id in runs.items():
        rows, newest = (written[run_id]["rows"], written[run_id]["high"]) if run_id in written else (0, None)
        high = max([d for d in (high, newest) if d is not None], default=None)
        results.append(LoadResult(run_id, "incremental", rows, paths + [out], high, cutoffs[name]))
    wh.finish_runs(
        [
            dict(
                run_id=r.run_id, source_id=source_id, mode=r.mode, status="success", rows_written=r.rows_written,
                output_path=out if r.run_id == last else None, high_water=r.high_water, cutoff=r.cutoff,
            )
            for r in results
        ]
    )
    return results


def marts_after(wh: Warehouse, run_id: int, source_id: str = DEFAULT_SOURCE) -> dict[str, DataFrame]:
    """The four marts as they stood after a successful run that loaded lines, one of several loaded in one pass or not."""
    runs = sorted(wh.successful_runs(source_id), key=lambda r: r["run_id"])
    holder = next(r for r in runs if r["run_id"] >= run_id and r["output_path"] is not None)
    marts = {name: wh.spark.read.parquet(path) for name, path in wh.mart_paths(holder).items()}
    if holder["run_id"] == run_id:
        return marts
    undone = {}
    for name, mart in marts.items():
        keys = list(MART_KEYS[name])
        change = wh.spark.read.parquet(f"{wh.marts_dir(source_id, holder['run_id'])}/{CHANGES}/{name}")
        # Every line has a group, so groups that only later runs have are those whose lines they all brought.
        later = change.where(F.col("run") > run_id)
        taken = later.select(*keys, *[(-F.coalesce(F.col(c), F.lit(0))).alias(c) for c in change.columns if c.startswith("d_")])
        undone[name] = _changed_mart(mart, _summed(taken, keys), keys).where("units > 0")
    return undone


def incremental_load(
    wh: Warehouse,
    raw: DataFrame,
    source_id: str = DEFAULT_SOURCE,
    anonymous: bool = False,
    use_cutoff: bool = True,
    dedupe_first: bool = True,
    run_id: int | None = None,
) -> LoadResult:
    """Append new, later lines to staging and rebuild the marts.

    Stored staging is first reduced to one row per natural key (first in
    stored order). The cut-off is the high water mark of the last committed
    load, or the newest staged date; with ``use_cutoff=False`` every landed
    line is a candidate and only the key check applies. Stored staging is
    checked for repeated keys only when part of it was adopted from outside
    the warehouse (loads keep keys unique), which spares a shuffle of all
    staging per load; ``dedupe_first=False`` skips the check altogether.
    """
    if dedupe_first and not wh.owns_staging(source_id):
        dedupe_staging(wh, source_id)
    paths = wh.staging_paths(source_id)
    staging = read_stored_staging(wh.spark, paths)
    prior = (wh.high_water(source_id) or newest_date(staging)) if paths else None
    cutoff = prior if use_cutoff else None
    previous = wh.current_marts(source_id) if paths else None
    run_id = run_id or wh.start_run(source_id, "incremental")
    first = None
    try:
        candidates = clean_sales(rows_after(raw, cutoff), anonymous)
        if paths:
            # Read twice: for its dates and for the key check, which a first load can do without.
            candidates = first = candidates.persist(StorageLevel.MEMORY_AND_DISK)
        out = wh.staging_dir(source_id, run_id, delta=bool(paths))
        if paths:
            invoices = stored_pairs(wh, source_id, STAGED_INVOICES)
            candidates = new_lines(candidates, staging, cutoff, _date_range(candidates), invoices)
        write_staging(candidates, out)
        added, new_high = _written(wh.spark, out)
        all_paths = paths + [out]
        if previous is None:
            write_marts(wh, source_id, run_id, read_stored_staging(wh.spark, all_paths))
        else:
            update_marts(wh, source_id, run_id, staging, read_stored_staging(wh.spark, out), previous)
        high = max([d for d in (prior, new_high) if d is not None], default=None)
    except Exception as exc:
        _fail(wh, run_id, source_id, "incremental", exc)
        raise
    finally:
        if first is not None:
            first.unpersist()
    wh.finish_run(run_id, source_id, "incremental", "success", added, output_path=out, high_water=high, cutoff=cutoff)
    return LoadResult(run_id, "incremental", added, all_paths, high, cutoff)


def append_new_lines(
    wh: Warehouse, cleaned: DataFrame, source_id: str = DEFAULT_SOURCE, mode: str = "incremental"
) -> LoadResult:
    """Append cleaned rows whose natural key is not staged yet; returns the count appended."""
    paths = wh.staging_paths(source_id)
    staging = read_stored_staging(wh.spark, paths)
    prior = (wh.high_water(source_id) or newest_date(staging)) if paths else None
    previous = wh.current_marts(source_id) if paths else None
    run_id = wh.start_run(source_id, mode)
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = wh.staging_dir(source_id, run_id, delta=bool(paths))
        span = _date_range(cleaned) if paths else None
        invoices = stored_pairs(wh, source_id, STAGED_INVOICES)
        write_staging(new_lines(cleaned, staging, date_range=span, invoices=invoices), out)
        added, new_high = _written(wh.spark, out)
        if previous is None:
            write_marts(wh, source_id, run_id, read_stored_staging(wh.spark, paths + [out]))
        else:
            update_marts(wh, source_id, run_id, staging, read_stored_staging(wh.spark, out), previous)
        high = max([d for d in (prior, new_high) if d is not None], default=None)
    except Exception as exc:
        _fail(wh, run_id, source_id, mode, exc)
        raise
    finally:
        cleaned.unpersist()
    wh.finish_run(run_id, source_id, mode, "success", added, output_path=out, high_water=high)
    return LoadResult(run_id, mode, added, paths + [out], high)


def rebuild_marts(wh: Warehouse, source_id: str = DEFAULT_SOURCE) -> dict[str, str]:
    """Recompute the four marts from the whole current staging and make them current together.

    The rebuild is logged as a successful run that loads nothing (mode noop);
    its success event switches readers to the new set of marts at once.
    """
    staging = read_stored_staging(wh.spark, wh.staging_paths(source_id))
    run_id = wh.start_run(source_id, "noop")
    try:
        paths = write_marts(wh, source_id, run_id, staging)
    except Exception as exc:
        _fail(wh, run_id, source_id, "noop", exc)
        raise
    wh.finish_run(run_id, source_id, "noop", "success", 0)
    return paths


def mart_summary(spark, marts: dict[str, str]) -> DataFrame:
    """One row per written mart: its row count and revenue total, read back from storage."""
    frames = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("rows"),
            F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        )
        for name, path in marts.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_export_request(marts: Sequence[str] | None, fmt: str) -> list[str]:
    chosen = list(MART_NAMES) if marts is None else list(marts)
    unknown = [m for m in chosen if m not in MART_NAMES]
    if unknown:
        raise ValueError(f"unknown marts {unknown}; choose from {list(MART_NAMES)}")
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; choose from {list(EXPORT_FORMATS)}")
    return chosen


def write_export(df: DataFrame, path: str, fmt: str) -> None:
    """Write one mart folder: CSV with a header and doubled quotes, JSON Lines with nulls, or Parquet."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        # Null is an empty field and '' a quoted empty field, so both survive a round trip.
        writer.options(
            header=True, escape='"', quote='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        writer.parquet(path)


def read_export(spark, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.schema(schema).options(header=True, escape='"', quote='"', multiLine=True)
        # Only an unquoted empty field is null; a quoted one is ''.
        return reader.options(nullValue="\u0000", emptyValue="").csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.parquet(path)


def export_marts(staging: DataFrame, out_dir: str, fmt: str, marts: Sequence[str] | None = None) -> DataFrame:
    """Compute the chosen marts over staging and write each to ``out_dir/<mart>``.

    Names and format are checked before anything is written. Returns one row
    per mart with its folder and the data rows read back from it.
    """
    chosen = check_export_request(marts, fmt)
    spark = staging.sparkSession
    rows = []
    for name in chosen:
        mart = MARTS[name](staging)
        path = f"{out_dir.rstrip('/')}/{name}"
        write_export(mart, path, fmt)
        rows.append((name, path, read_export(spark, path, fmt, mart.schema).count()))
    return spark.createDataFrame(rows, "mart string, path string, rows bigint")


def chart_data(marts: dict[str, str], spark, out_dir: str) -> dict[str, str]:
    """Data behind the run-all charts: the monthly mart and the top 10 products, customers, countries."""
    monthly = spark.read.parquet(marts["mart_sales_monthly"])
    tops = {
        "monthly": monthly,
        "top_products": top_by_revenue(spark.read.parquet(marts["mart_product_summary"]), ["StockCode", "Description"], 10),
        "top_customers": top_by_revenue(spark.read.parquet(marts["mart_customer_summary"]), ["CustomerID"], 10),
        "top_countries": top_by_revenue(spark.read.parquet(marts["mart_country_summary"]), ["Country"], 10),
    }
    paths = {}
    for name, df in tops.items():
        path = f"{out_dir}/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def run_all(wh: Warehouse, raw: DataFrame, source_id: str = DEFAULT_SOURCE) -> DataFrame:
    """Full load, then every mart in every export format, plus chart data; one row per mart and format."""
    result = full_load(wh, raw, source_id)
    marts = wh.current_marts(source_id)
    spark = wh.spark
    out_dir = wh.export_dir(result.run_id)
    rows = []
    for fmt in EXPORT_FORMATS:
        for name in MART_NAMES:
            mart = spark.read.parquet(marts[name])
            path = f"{out_dir}/{fmt}/{name}"
            write_export(mart, path, fmt)
            rows.append((name, fmt, read_export(spark, path, fmt, mart.schema).count()))
    chart_data(marts, spark, f"{out_dir}/charts")
    return spark.createDataFrame(rows, "mart string, format string, rows bigint")
