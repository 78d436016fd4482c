"""Loads, replays, exports and the warehouse commit rule."""

# Invoice lines, alerts and runs in these tests are made up for them.

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators.clean import clean_sales
from salesmart.plans import loads
from salesmart.schema import STAGING_SCHEMA

from .plans import physical_plan


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def parsed_date():
    from salesmart.functions.dates import parse_invoice_date

    return parse_invoice_date(F.col("InvoiceDate"))


def test_exports_round_trip_with_awkward_text(spark, scratch):
    from salesmart.schema import STAGING_SCHEMA
    import decimal

    ts = dt.datetime(2020, 1, 1, 10)
    data = [
        ("I1", "S1", 'MUG, "BIG"\nTWO LINES', 1, ts, decimal.Decimal(1), 1, "", decimal.Decimal("1.5")),
        ("I2", "S2", None, 1, ts, decimal.Decimal(1), None, None, decimal.Decimal("2.25")),
    ]
    st = spark.createDataFrame(data, STAGING_SCHEMA)
    for fmt in ("csv", "json", "parquet"):
        out = loads.export_marts(st, f"{scratch}/{fmt}", fmt).collect()
        assert sorted(r["mart"] for r in out) == sorted(loads.MART_NAMES)
        for r in out:
            mart = loads.MARTS[r["mart"]](st)
            back = loads.read_export(spark, r["path"], fmt, mart.schema)
            assert rows(back) == rows(mart), (fmt, r["mart"])
            assert r["rows"] == mart.count()


def test_csv_export_has_one_header_per_file(spark, scratch):
    from salesmart.plans.tables import stored_staging

    loads.export_marts(stored_staging(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), f"{scratch}/x", "csv", ["mart_sales_monthly"])
    folder = f"{scratch}/x/mart_sales_monthly"
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            with open(f"{folder}/{name}") as f:
                lines = f.read().splitlines()
            assert lines[0] == "year_month,revenue,units,invoices"
            assert all(not line.startswith("year_month") for line in lines[1:])


def test_unknown_names_fail_before_writing(spark, scratch):
    st = spark.createDataFrame([], "InvoiceNo string")
    with pytest.raises(ValueError):
        loads.export_marts(st, f"{scratch}/y", "csv", ["mart_sales_monthly", "users"])
    with pytest.raises(ValueError):
        loads.export_marts(st, f"{scratch}/y", "xlsx")
    assert not os.path.exists(f"{scratch}/y")


def test_new_lines_are_sorted_only_once_for_their_key_and_for_writing(spark):
    """Made-up lines, staged ones among them, each of which lacks another part of its key."""
    day, one = dt.datetime(2023, 1, 1), decimal.Decimal(1)
    keys = [(None, "A", 1), ("I1", None, 1), ("I1", "A", None), ("I1", "A", 1), ("I2", "A", 1)]
    lines = spark.createDataFrame([(no, code, "D", 1, day, one, who, "UK", one) for no, code, who in keys], STAGING_SCHEMA)
    staged = lines.where("InvoiceNo is null or InvoiceNo = 'I1'")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = loads.new_lines(lines, staged, date_range=(day, day)).sortWithinPartitions("InvoiceDate")
        plan = physical_plan(new)
        assert [r["InvoiceNo"] for r in new.collect()] == ["I2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and plan.count(" Sort [") == 2
