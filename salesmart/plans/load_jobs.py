"""Load, export and run-all jobs over a dataset folder, each in a fresh warehouse.

Every job gets its own uniquely named warehouse under the cluster's shared
folder and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.clean import clean_sales
from salesmart.plans import loads
from salesmart.plans.tables import raw_lines, stored_staging, table, table_path
from salesmart.plans.warehouse import Warehouse
from salesmart.session import new_work_dir
from salesmart.sources.staging import read_stored_staging


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose))


def _seeded(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    wh = _warehouse(spark, purpose)
    loads.adopt_staging(wh, table_path(tables_dir, "staged_lines"))
    return wh


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after a full load of all landed lines."""
    wh = _warehouse(spark, "full-load")
    result = loads.full_load(wh, raw_lines(spark, tables_dir))
    return read_stored_staging(spark, result.staging_paths)


def load_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after loading a folder of CSV exports whose headers differ."""
    wh = _warehouse(spark, "load-landed-csv")
    result = loads.load_csv_files(wh, table(spark, tables_dir, "landed_csv"))
    return read_stored_staging(spark, result.staging_paths)


def merge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole staging after newer CSV exports corrected and completed it."""
    wh = _seeded(spark, tables_dir, "merge-corrections")
    result = loads.merge_corrections(wh, table(spark, tables_dir, "landed_csv"))
    return read_stored_staging(spark, result.staging_paths)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole staging after loading the landing incrementally on top of the stored staging."""
    wh = _seeded(spark, tables_dir, "incremental-load")
    result = loads.incremental_load(wh, raw_lines(spark, tables_dir))
    return read_stored_staging(spark, result.staging_paths)


def rows_after_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines strictly later than the newest staged invoice date."""
    cutoff = loads.newest_date(stored_staging(spark, tables_dir))
    return loads.rows_after(raw_lines(spark, tables_dir), cutoff)


def insert_new_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned landed lines whose key is not staged yet, as appended to staging."""
    wh = _seeded(spark, tables_dir, "insert-new-lines")
    result = loads.append_new_lines(wh, clean_sales(raw_lines(spark, tables_dir)))
    return read_stored_staging(spark, result.staging_paths[-1])


def dedupe_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored staging rewritten with one row per natural key."""
    wh = _seeded(spark, tables_dir, "dedupe-staging")
    loads.dedupe_staging(wh)
    return read_stored_staging(spark, wh.staging_paths())


def rebuild_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four marts rebuilt from stored staging: rows and revenue of each."""
    wh = _seeded(spark, tables_dir, "rebuild-marts")
    return loads.mart_summary(spark, loads.rebuild_marts(wh))


def _export(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    out = new_work_dir(spark, f"export-{fmt}")
    return loads.export_marts(stored_staging(spark, tables_dir), out, fmt)


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "csv")


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "json")


def export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "parquet")


def run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then all four marts exported as CSV, JSON Lines and Parquet."""
    wh = _warehouse(spark, "run-all")
    return loads.run_all(wh, raw_lines(spark, tables_dir))
