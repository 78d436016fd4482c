"""Watching landed files: fingerprints, header profiles, change and drift detection.

A landing is given as a listing DataFrame with ``path`` and ``content``
(binary) columns, the shape ``spark.read.format("binaryFile")`` produces, plus
``source_id`` where a registry names the source. Everything here runs on
Spark, and per-file results are aggregates keyed by path. Files too large for a
column value stay on storage: they are hashed as a stream and read in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_invoice_date
from salesmart.functions.numbers import NUMERIC_TEXT, WHOLE_NUMBER_TEXT
from salesmart.operators.history import active_alerts, last_successful_run, latest_source_state, run_history
from salesmart.schema import EXPECTED_COLUMNS, INDEX_COLUMN, MISSING_TOKENS
from salesmart.session import new_work_dir
from salesmart.sources.csvblocks import BLOCK_BYTES, csv_blocks, csv_file_records
from salesmart.sources.csvfiles import csv_records, header_names

HASH_BLOCK = 1 << 20  # bytes read at a time when hashing a file from storage


def _source_id(listing: DataFrame) -> Column:
    """The listing's source id, or null for a plain ``binaryFile`` listing without one."""
    return F.col("source_id") if "source_id" in listing.columns else F.lit(None).cast("string").alias("source_id")


def _expected() -> Column:
    return F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])


def _without_index(names: Column) -> Column:
    return F.filter(names, lambda n: n != F.lit(INDEX_COLUMN))


def fingerprint_files(listing: DataFrame, *more: Column) -> DataFrame:
    """path, ``more`` columns, byte size and lower-case hex SHA-256 of each file's content bytes."""
    return listing.select(
        "path",
        *more,
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def _hash_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for batch in batches:
        sizes, digests = [], []
        for path in batch["path"]:
            filesystem, inner = fs.FileSystem.from_uri(quote(path, safe="/:"))
            h = hashlib.sha256()
            size = 0
            with filesystem.open_input_stream(inner) as stream:
                while True:
                    block = stream.read(HASH_BLOCK)
                    if not block:
                        break
                    size += len(block)
                    h.update(block)
            sizes.append(size)
            digests.append(h.hexdigest())
        yield pd.DataFrame({"path": batch["path"], "size_bytes": sizes, "sha256": digests})


def fingerprint_stored_files(paths: DataFrame) -> DataFrame:
    """Fingerprints of files on storage of any size, hashed whole in 1 MiB blocks.

    ``paths`` has a ``path`` column (for instance the ``binaryFile`` listing
    with ``content`` pruned away). Each file streams through SHA-256 in the
    task that owns its row, so files larger than a single column value still
    hash whole; files spread over tasks by path.
    """
    return paths.select("path").repartition("path").mapInPandas(
        _hash_paths, "path string, size_bytes bigint, sha256 string"
    )


def header_columns(listing: DataFrame) -> DataFrame:
    """path and the ordered header names without an ``index`` column."""
    return listing.select("path", _source_id(listing), header_names(F.col("content")).alias("columns"))


def _dtype(missing_any: Column, whole_all: Column, numeric_all: Column) -> Column:
    return (
        F.when(~missing_any & whole_all, F.lit("bigint"))
        .when(numeric_all, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def profile_source(listing: DataFrame) -> DataFrame:
    """The profile (see ``profile_records``) of every file in the listing."""
    records = csv_records(listing)
    return profile_records(records, records.where(F.col("record") == 0).select("path", "names"))


def profile_stored_files(spark: SparkSession, paths: str | list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The profile (see ``profile_records``) of CSV files of any size, each read by many tasks."""
    blocks = csv_blocks(spark, paths, block_bytes)
    records = csv_file_records(spark, paths, blocks, block_bytes)
    headers = blocks.where("block = 0 and names is not null").select("path", "names")
    return profile_records(records, headers).withColumn("path", listed_path(F.col("path")))


def listed_path(uri: Column) -> Column:
    """A file's URI as a listing of its folder writes the path."""
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, "^file:/+", "file:/")


def profile_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: header columns, inferred types, record count and newest parsable InvoiceDate.

    A column is 'bigint' when no value is missing and all are whole numbers
    written without a point, 'double' when every present value is numeric
    (or none is present), else 'string'. Missing means empty or a missing-value
    token. Type statistics are aggregated per (file, column position) with
    map-side combining. ``records`` has path, record (0: the header), names and
    fields; ``headers`` path and names.
    """
    date_pos = F.array_position("names", F.lit("InvoiceDate")).alias("date_pos")
    cells = records.where(F.col("record") > 0).select("path", date_pos, F.posexplode("fields").alias("idx", "value"))
    missing = F.col("value").isNull() | F.col("value").isin(*MISSING_TOKENS)
    per_column = cells.groupBy("path", "idx").agg(
        F.count("*").alias("n"),
        F.bool_or(missing).alias("missing_any"),
        F.bool_and(missing | F.col("value").rlike(WHOLE_NUMBER_TEXT)).alias("whole_all"),
        F.bool_and(missing | F.col("value").rlike(NUMERIC_TEXT)).alias("numeric_all"),
        F.max(F.when(F.col("idx") + 1 == F.col("date_pos"), parse_invoice_date(F.col("value")))).alias("max_date"),
    )
    per_file = per_column.groupBy("path").agg(
        F.max(F.when(F.col("idx") == 0, F.col("n"))).alias("raw_rows"),
        F.max("max_date").alias("max_date"),
        F.map_from_entries(
            F.collect_list(F.struct("idx", _dtype(F.col("missing_any"), F.col("whole_all"), F.col("numeric_all"))))
        ).alias("types"),
    )
    joined = headers.join(per_file, "path", "left")
    positions = F.filter(
        F.sequence(F.lit(0), F.size("names") - 1), lambda i: F.get(F.col("names"), i) != F.lit(INDEX_COLUMN)
    )
    return joined.select(
        "path",
        _without_index(F.col("names")).alias("columns"),
        F.transform(positions, lambda i: F.coalesce(F.try_element_at(F.col("types"), i), F.lit("double"))).alias("dtypes"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.col("max_date").alias("max_date"),
    )


def _quoted_list(arr: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(arr, lambda n: F.concat(F.lit("'"), n, F.lit("'"))), ", "), F.lit("]"))


def drift_message(columns: Column) -> Column:
    return F.concat(F.lit("Schema changed. Expected "), _quoted_list(_expected()), F.lit(" but got "), _quoted_list(columns))


def detect_schema_drift(listing: DataFrame) -> DataFrame:
    """Header against the eight expected names in order; missing, extra and the alert text."""
    headers = header_columns(listing)
    cols = F.col("columns")
    drift = ~(cols == _expected())
    return headers.select(
        "path",
        "source_id",
        cols.alias("columns"),
        drift.alias("drift"),
        F.filter(_expected(), lambda e: ~F.array_contains(cols, e)).alias("missing"),
        F.filter(cols, lambda c: ~F.array_contains(_expected(), c)).alias("extra"),
        F.when(drift, drift_message(cols)).alias("message"),
    )


def latest_fingerprint(source_log: DataFrame, keys=("source_id", "path")) -> DataFrame:
    """The stored fingerprint with the highest seq per key (copies of a row share a seq)."""
    latest = source_log.groupBy(*keys).agg(
        F.max_by(F.struct("size_bytes", "sha256"), "seq").alias("s"), F.max("seq").alias("seq")
    )
    return latest.select(*keys, "seq", F.col("s.size_bytes").alias("stored_size_bytes"), F.col("s.sha256").alias("stored_sha256"))


def change_status(size: Column, sha: Column, stored_size: Column, stored_sha: Column) -> Column:
    return (
        F.when(stored_sha.isNull() & stored_size.isNull(), F.lit("new"))
        .when((size != stored_size) | (sha != stored_sha), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )


def detect_changes(listing: DataFrame, source_log: DataFrame) -> DataFrame:
    """Each landed file as new, changed or unchanged against its last stored fingerprint."""
    current = fingerprint_files(listing, _source_id(listing))
    stored = latest_fingerprint(source_log)
    joined = current.join(stored, ["source_id", "path"], "left")
    return joined.select(
        "path",
        "source_id",
        change_status(F.col("size_bytes"), F.col("sha256"), F.col("stored_size_bytes"), F.col("stored_sha256")).alias("status"),
        "size_bytes",
        "sha256",
        "stored_size_bytes",
        "stored_sha256",
    )


def source_status(
    sources: DataFrame, listing: DataFrame, source_log: DataFrame, run_log: DataFrame, alert_log: DataFrame
) -> DataFrame:
    """One row per registered source: its file's state, last check and load, failures since, and open alerts."""
    files = detect_changes(listing, source_log).select(F.col("path").alias("landing_path"), F.col("status").alias("file_status"))
    checks = latest_source_state(source_log).select("source_id", F.col("at").alias("last_check"))
    runs = run_history(run_log)
    succeeded = last_successful_run(runs).select(
        "source_id", F.col("run_id").alias("last_run"), F.col("finished_at").alias("last_refresh"), F.col("mode").alias("last_mode")
    )
    since = F.col("run_id") > F.coalesce("last_run", F.lit(-1))
    loaded = (F.col("status") == "success") & F.col("mode").isin("full", "incremental")
    per_source = runs.join(succeeded, "source_id", "left").groupBy("source_id").agg(
        F.any_value("last_refresh").alias("last_refresh"),
        F.any_value("last_mode").alias("last_mode"),
        F.max_by("finished_at", F.when(loaded, F.col("run_id"))).alias("last_load"),
        F.count_if(since & (F.col("status") == "failed")).alias("failed_since"),
        F.count_if(since & (F.col("status") == "running")).alias("unfinished_since"),
    )
    alerts = active_alerts(alert_log).groupBy("source_id").agg(F.count("*").alias("active_alerts"))
    joined = sources.select("source_id", "landing_path").join(files, "landing_path", "left")
    for part in (checks, per_source, alerts):
        joined = joined.join(part, "source_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("failed_since", "unfinished_since", "active_alerts")]
    return joined.select("source_id", "file_status", "last_check", "last_refresh", "last_mode", "last_load", *counts)


def landed_contents(listing: DataFrame) -> DataFrame:
    """path, size_bytes, sha256 and header of files whose content the listing holds."""
    return fingerprint_files(listing, header_names(F.col("content")).alias("header"))


def landed_files(listing: DataFrame, sources: DataFrame, source_log: DataFrame) -> DataFrame:
    """The same for files of any size on storage; headers are read only where a file has changed.

    One path per changed file comes to the driver.
    """
    spark = listing.sparkSession
    folder = new_work_dir(spark, "fingerprints")
    fingerprint_stored_files(listing).write.parquet(folder)
    prints = spark.read.parquet(folder)
    stored = latest_fingerprint(source_log, keys=("source_id",)).join(sources, "source_id").select(
        F.col("landing_path").alias("path"), F.col("stored_size_bytes").alias("size_bytes"), F.col("stored_sha256").alias("sha256")
    )
    changed = [r["path"] for r in prints.where("size_bytes > 0").join(stored, prints.columns, "left_anti").collect()]
    if not changed:
        return prints.withColumn("header", F.array().cast("array<string>"))
    headers = csv_blocks(spark, changed).where("block = 0").select(
        listed_path(F.col("path")).alias("path"), _without_index(F.col("names")).alias("header")
    )
    return prints.join(headers, "path", "left").withColumn("header", F.coalesce("header", F.array()))


def refresh_plan(sources: DataFrame, landed: DataFrame, source_log: DataFrame, run_log: DataFrame) -> DataFrame:
    """The action for each registered source, by the first rule that holds.

    noop when size and SHA-256 equal the source's latest stored fingerprint;
    schema_alert when the header (without an ``index`` column) is not the eight expected names in order; full_refresh when nothing is
    stored; an incremental refresh when allowed and the source has a
    successful finished run; otherwise a full refresh. ``landed`` comes from
    ``landed_contents`` or ``landed_files``. The result also carries what
    executing the plan needs (path, fingerprint, header).
    """
    files = landed.withColumnRenamed("path", "landing_path")
    stored = latest_fingerprint(source_log, keys=("source_id",))
    succeeded = (
        run_log.where((F.col("event") == "finish") & (F.col("status") == "success"))
        .select("source_id")
        .distinct()
        .withColumn("has_success", F.lit(True))
    )
    plan = (
        sources.select("source_id", "landing_path", "allow_incremental")
        .join(files, "landing_path", "left")
        .join(stored.drop("seq"), "source_id", "left")
        .join(succeeded, "source_id", "left")
    )
    same = (F.col("size_bytes") == F.col("stored_size_bytes")) & (F.col("sha256") == F.col("stored_sha256"))
    action = (
        F.when(F.coalesce(same, F.lit(False)), F.lit("noop"))
        .when(~(F.col("header") == _expected()), F.lit("schema_alert"))
        .when(F.col("stored_sha256").isNull(), F.lit("full_refresh"))
        .otherwise(F.lit("refresh"))
    )
    mode = (
        F.when(F.col("action") == "noop", F.lit("noop"))
        .when(F.col("action") == "schema_alert", F.lit(None).cast("string"))
        .when(F.col("action") == "full_refresh", F.lit("full"))
        .when(F.col("allow_incremental") & F.coalesce(F.col("has_success"), F.lit(False)), F.lit("incremental"))
        .otherwise(F.lit("full"))
    )
    return (
        plan.withColumn("action", action)
        .withColumn("mode", mode)
        .withColumn("changed", F.col("action") != "noop")
    )


def check_plan_files(plan: DataFrame) -> None:
    """Fail when a registered source has no landed file at its landing path."""
    missing = [r["source_id"] for r in plan.where(F.col("sha256").isNull()).select("source_id").collect()]
    if missing:
        raise FileNotFoundError(f"no landed file for sources {missing}")
