"""Reading landed invoice lines as text, with their position in the landing.

Every business column stays text exactly as written; only the missing-value
tokens become null. Position columns ``src_file`` and ``src_line`` give the
source order that deduplication keeps the first line by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import null_missing_tokens
from salesmart.schema import EXPECTED_COLUMNS, RAW_SCHEMA
from salesmart.sources.csvblocks import BLOCK_BYTES, csv_blocks, csv_file_records
from salesmart.sources.csvfiles import csv_records


def null_tokens(df: DataFrame) -> DataFrame:
    """Null every business value that is exactly a missing-value token."""
    return df.select(
        *[F.col(c) for c in ("src_file", "src_line")],
        *[null_missing_tokens(F.col(c)).alias(c) for c in EXPECTED_COLUMNS],
    )


def require_columns(df: DataFrame, columns=EXPECTED_COLUMNS) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks expected columns {missing}; it has {df.columns}")


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines stored as a Parquet table with the all-text raw schema; a missing column is an error."""
    require_columns(spark.read.parquet(path), RAW_SCHEMA.fieldNames())
    return null_tokens(spark.read.schema(RAW_SCHEMA).parquet(path))


def read_raw_csv(spark: SparkSession, paths: str | list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Landed CSV files (a file, folder or glob) of any size: header record, any column order.

    Columns are matched by header name in every file, and others are ignored; a
    file that lacks an expected column is an error. Quoted fields may hold line
    breaks. Files are read in blocks of ``block_bytes``; ``src_line`` grows
    along a file.
    """
    blocks = csv_blocks(spark, paths, block_bytes)
    lacking = blocks.where("block = 0").select("path", missing_names(F.col("names")).alias("missing")).where("size(missing) > 0")
    for file in lacking.limit(1).collect():
        raise ValueError(f"{file.path} lacks expected columns {file.missing}")
    return lines_from_records(csv_file_records(spark, paths, blocks, block_bytes))


def lines_from_listing(listing: DataFrame, complete_only: bool = False) -> DataFrame:
    """Records of landed files given as (path, content) rows, as ``binaryFile`` lists them.

    Columns are matched by header name in every file; others are ignored.
    ``src_line`` is the record's number in the file, the header being 1. A file that
    lacks an expected column gives nulls for it, or with ``complete_only`` no rows.
    """
    records = csv_records(listing)
    if complete_only:
        records = records.where(F.size(missing_names(F.col("names"))) == 0)
    return lines_from_records(records)


def lines_from_records(records: DataFrame) -> DataFrame:
    """Raw lines of CSV records given as path, record (0: the header), names and fields."""
    place = {c: F.array_position("names", F.lit(c)).cast("int") for c in EXPECTED_COLUMNS}
    fields = [F.when(at > 0, F.get("fields", at - 1)).alias(c) for c, at in place.items()]
    lines = records.where(F.col("record") > 0)
    return null_tokens(lines.select(F.col("path").alias("src_file"), (F.col("record") + 1).alias("src_line"), *fields))


def missing_names(names: Column) -> Column:
    """The expected columns that a header lacks."""
    return F.array_except(F.array(*[F.lit(c) for c in EXPECTED_COLUMNS]), names)
