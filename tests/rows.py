"""Building small input frames for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import EXPECTED_COLUMNS
from salesmart.sources.raw import null_tokens

RAW_DDL = "src_file string, src_line bigint, " + ", ".join(f"{c} string" for c in EXPECTED_COLUMNS)


def raw(spark: SparkSession, rows: list[tuple], tokens: bool = True) -> DataFrame:
    """Raw text lines made up by a test; each row is the 8 business values, numbered in order in one file."""
    data = [("f.csv", i + 2, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, RAW_DDL)
    return null_tokens(df) if tokens else df
