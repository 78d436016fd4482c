"""Locating the input tables of a dataset folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.raw import read_raw_table
from salesmart.sources.staging import read_staging, read_stored_staging


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed invoice lines with missing-value tokens nulled."""
    return read_raw_table(spark, table_path(tables_dir, "invoice_lines_raw"))


def stored_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored_staging(spark, table_path(tables_dir, "staged_lines"))


def analysis_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staging(spark, table_path(tables_dir, "staged_lines"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
