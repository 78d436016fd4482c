"""Cleaning jobs over the landed lines table, one per cleaning step and the whole chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_invoice_date
from salesmart.operators import clean
from salesmart.plans.tables import raw_lines
from salesmart.schema import EXPECTED_COLUMNS, STAGING_COLUMNS

_TYPED = ("src_file", "src_line") + EXPECTED_COLUMNS


def read_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines as text with their source position; missing-value tokens become null."""
    return raw_lines(spark, tables_dir)


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw date text next to its day-first parse (null when it does not parse)."""
    raw = raw_lines(spark, tables_dir)
    text = F.col("InvoiceDate")
    return raw.select("src_file", "src_line", text.alias("raw_date"), parse_invoice_date(text).alias("InvoiceDate"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description and Country with nulls as '' and surrounding white space removed."""
    return clean.normalize_text(raw_lines(spark, tables_dir)).select("src_file", "src_line", "Description", "Country")


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, UnitPrice and CustomerID coerced from text."""
    return clean.coerce_numbers(raw_lines(spark, tables_dir)).select(
        "src_file", "src_line", "Quantity", "UnitPrice", "CustomerID"
    )


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_valid_lines(clean.parsed_lines(raw_lines(spark, tables_dir))).select(*_TYPED)


def filter_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines that have a customer, quantity ≥ 1, price > 0 and a date; repeats kept."""
    return _valid(spark, tables_dir)


def add_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with their exact total."""
    return clean.add_line_total(_valid(spark, tables_dir)).select(
        "src_file", "src_line", "InvoiceNo", "Quantity", "UnitPrice", "line_total"
    )


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first valid line per natural key, with its source position."""
    return clean.first_valid_lines(raw_lines(spark, tables_dir)).select("src_file", "src_line", *STAGING_COLUMNS)


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed lines to staging rows."""
    return clean.clean_sales(raw_lines(spark, tables_dir))
