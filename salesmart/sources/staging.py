"""Reading stored staging: as stored, in stored row order, or prepared for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import normalize_label
from salesmart.schema import STAGING_COLUMNS, STAGING_SCHEMA


def read_stored_staging(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Staging exactly as stored, read with the fixed staging schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], STAGING_SCHEMA)
    return spark.read.schema(STAGING_SCHEMA).parquet(*paths)


def with_stored_order(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Stored staging plus its row order: (file, row index in file) as ``_file`` and ``_row``.

    Paths are listed in load order and part files sort by name within a
    load, so ascending (path rank, file, row) is the order rows were stored in.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = []
    for rank, p in enumerate(paths):
        df = spark.read.schema(STAGING_SCHEMA).parquet(p)
        frames.append(
            df.select(
                *STAGING_COLUMNS,
                F.lit(rank).alias("_load"),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.row_index").alias("_row"),
            )
        )
    if not frames:
        empty = spark.createDataFrame([], STAGING_SCHEMA)
        return empty.select("*", F.lit(0).alias("_load"), F.lit("").alias("_file"), F.lit(0).cast("bigint").alias("_row"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def prepare_for_analysis(staging: DataFrame) -> DataFrame:
    """Dated rows only; null Quantity and line_total become 0; Description and Country trimmed."""
    return staging.where(F.col("InvoiceDate").isNotNull()).select(
        "InvoiceNo",
        "StockCode",
        normalize_label(F.col("Description")).alias("Description"),
        F.coalesce(F.col("Quantity"), F.lit(0).cast("bigint")).alias("Quantity"),
        "InvoiceDate",
        "UnitPrice",
        "CustomerID",
        normalize_label(F.col("Country")).alias("Country"),
        F.coalesce(F.col("line_total"), F.lit(0).cast("decimal(18,4)")).alias("line_total"),
    )


def read_staging(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Staging prepared for slicing and dashboards (see ``prepare_for_analysis``)."""
    return prepare_for_analysis(read_stored_staging(spark, paths))
