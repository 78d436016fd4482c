"""Slices, KPIs, the trend, top-k ties and invoice distributions on small built inputs."""

# Invoice lines, alerts and runs in these tests are made up for them.

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from salesmart.operators import marts, metrics, slicing
from salesmart.schema import STAGING_SCHEMA

from .plans import physical_plan

D = decimal.Decimal


def staging(spark, rows):
    """Rows of (InvoiceNo, StockCode, Description, InvoiceDate, CustomerID, Country, line_total)."""
    full = [(i, s, d, 1, ts, D(str(t)), c, co, D(str(t))) for i, s, d, ts, c, co, t in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_date_slice_keeps_the_last_second(spark):
    df = staging(
        spark,
        [
            ("I1", "S", "d", dt.datetime(2023, 5, 31, 23, 59, 59), 1, "UK", 1),
            ("I2", "S", "d", dt.datetime(2023, 6, 1, 0, 0, 0), 1, "UK", 1),
            ("I3", "S", "d", dt.datetime(2023, 3, 1, 0, 0, 0), 1, "UK", 1),
        ],
    )
    kept = sorted(r["InvoiceNo"] for r in slicing.slice_by_date(df, "2023-03-01", "2023-05-31").collect())
    assert kept == ["I1", "I3"]
    assert slicing.slice_by_date(df, "2023-06-02", "2023-06-01").count() == 0


def test_country_lists(spark):
    df = staging(spark, [("I1", "S", "d", dt.datetime(2023, 1, 1), 1, "UK", 1)])
    assert slicing.slice_by_country(df, []).count() == 0
    assert slicing.slice_by_country(df, None).count() == 1


def test_product_search(spark):
    df = staging(
        spark,
        [
            ("I1", "S", "RED HEART MUG", dt.datetime(2023, 1, 1), 1, "UK", 1),
            ("I2", "S", "STAR LIGHT", dt.datetime(2023, 1, 1), 1, "UK", 1),
            ("I3", "S", "a.b", dt.datetime(2023, 1, 1), 1, "UK", 1),
            ("I4", "S", "axb", dt.datetime(2023, 1, 1), 1, "UK", 1),
        ],
    )

    def found(search, rx=True):
        return sorted(r["InvoiceNo"] for r in slicing.slice_by_product(df, search, rx).collect())

    assert found(" Heart|STAR ") == ["I1", "I2"]
    assert found("a.b") == ["I3", "I4"]
    assert found("a.b", False) == ["I3"]
    assert found("   ") == ["I1", "I2", "I3", "I4"]


def test_invalid_pattern_raises(spark):
    df = staging(spark, [("I1", "S", "d", dt.datetime(2023, 1, 1), 1, "UK", 1)])
    with pytest.raises(Exception):
        slicing.slice_by_product(df, "(").collect()


def test_trend_skips_missing_months(spark):
    df = staging(
        spark,
        [
            ("I1", "S", "d", dt.datetime(2023, 1, 5), 1, "UK", 10),
            ("I2", "S", "d", dt.datetime(2023, 2, 5), 1, "UK", 20),
            ("I3", "S", "d", dt.datetime(2023, 4, 5), 1, "UK", 60),
        ],
    )
    out = marts.monthly_trend(df).orderBy("year_month").collect()
    assert [r["trend"] for r in out] == [10.0, 15.0, 30.0]


def test_two_kpi_definitions_of_home_share(spark):
    df = staging(spark, [("I1", "S", "d", dt.datetime(2023, 1, 1), 1, "United Kingdom", 0.5)])
    assert metrics.kpis(df).first()["uk_revenue_share"] == 1.0
    assert metrics.slice_kpis(df).first()["uk_revenue_share"] == 0.5


def test_kpis_of_nothing(spark):
    row = metrics.kpis(staging(spark, [])).first()
    assert row["revenue"] is None and row["invoices"] == 0 and row["avg_invoice_value"] == 0.0 and row["uk_revenue"] == 0


def test_top_k_breaks_ties_on_the_key(spark):
    df = staging(spark, [(f"I{i}", "S", f"P{9 - i}", dt.datetime(2023, 1, 1), i, "UK", 5) for i in range(8)])
    out = [r["Description"] for r in metrics.top_products(df, 5).collect()]
    assert out == ["P2", "P3", "P4", "P5", "P6"]
    with pytest.raises(ValueError):
        metrics.top_products(df, 31)


def test_histogram_bins_and_single_value(spark):
    rows = [(f"I{i}", "S", "d", dt.datetime(2023, 1, 1), 1, "UK", v) for i, v in enumerate([0, 1, 10, 39.99, 40])]
    out = {r["bin"]: r["invoices"] for r in metrics.invoice_histogram(staging(spark, rows)).collect()}
    assert out == {1: 1, 2: 1, 11: 1, 40: 2}
    same = [(f"I{i}", "S", "d", dt.datetime(2023, 1, 1), 1, "UK", 3) for i in range(3)]
    assert [tuple(r) for r in metrics.invoice_histogram(staging(spark, same)).select("bin", "invoices").collect()] == [(1, 3)]


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    rows = [(f"I{i}", "S", "d", dt.datetime(2023, 1, 1), 1, "UK", v) for i, v in enumerate(vals)]
    r = metrics.invoice_box_stats(staging(spark, rows)).first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"], r["invoices"]) == (1.0, 8.0, 1, 9)


def test_marts_reconcile_with_kpis(spark, sf001):
    from salesmart.plans.tables import stored_staging

    st = stored_staging(spark, sf001)
    total = metrics.kpis(st).first()["revenue"]
    for name, build in marts.MARTS.items():
        assert build(st).agg({"revenue": "sum"}).first()[0] == total, name


def test_date_slice_reaches_the_parquet_scan(spark, sf001):
    from salesmart.plans.tables import stored_staging

    plan = physical_plan(slicing.slice_by_date(stored_staging(spark, sf001), "2023-01-01", "2023-01-31"))
    assert "PushedFilters: [IsNotNull(InvoiceDate), GreaterThanOrEqual(InvoiceDate" in plan
