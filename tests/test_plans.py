"""Plan shape of the reports, and results when one customer holds a third of all lines."""

from __future__ import annotations

import datetime as dt
import decimal
import inspect
import itertools

import pandas as pd
import pytest

from salesmart.operators import marts, rfm
from salesmart.plans import reports
from salesmart.schema import STAGING_SCHEMA

from .plans import physical_plan

REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    plan = physical_plan(getattr(reports, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_only_window_without_partition_is_over_months(spark, sf0001):
    plan = physical_plan(reports.monthly_trend(spark, sf0001))
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:]


def test_marts_combine_map_side(spark, sf0001):
    plan = physical_plan(reports.mart_customer_summary(spark, sf0001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_product_mart_keeps_no_invoices_in_memory_where_lines_are_read(spark, sf0001):
    plan = physical_plan(reports.mart_product_summary(spark, sf0001))
    groups = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert groups and not any("InvoiceNo" in line.partition("functions=")[0] for line in groups)


def test_product_mart_counts_each_invoice_once(spark):
    """Made-up lines: repeated products on an invoice, and lines without a product, an invoice or a total."""
    day, one = dt.datetime(2023, 1, 1), decimal.Decimal(1)
    codes = [("I1", "A"), ("I1", "A"), ("I2", "A"), (None, "A"), (None, "A"), ("I1", None), ("I2", None), (None, "B")]
    rows = [(no, code, "D", 2, day, one, n, "UK", one if n else None) for n, (no, code) in enumerate(codes)]
    got = marts.mart_product_summary(spark.createDataFrame(rows, STAGING_SCHEMA).repartition(5))
    assert {r["StockCode"]: (r["revenue"], r["units"], r["invoices"]) for r in got.collect()} == {"A": (4, 10, 2), None: (2, 4, 2), "B": (1, 2, 0)}
    assert marts.mart_product_summary(spark.createDataFrame([], STAGING_SCHEMA)).count() == 0


def test_marts_from_lines_summed_per_invoice_are_the_same(spark):
    """Made-up lines: invoices of two customers, countries and months, and lines without a number, customer or total."""
    one, times = decimal.Decimal(1), [dt.datetime(2023, month, 1) for month in (1, 1, 2)]
    rows = [
        (no, code, "D", n + 1, times[n % 3], one, who, land, None if n % 5 == 0 else one * n)
        for n, (no, code, who, land) in enumerate(itertools.product(("I1", "I2", None), "AB", (1, 2, None), ("UK", "FR")))
    ]
    lines = spark.createDataFrame(rows, STAGING_SCHEMA)
    for name in ("mart_sales_monthly", "mart_country_summary", "mart_customer_summary"):
        whole, summed = (marts.MARTS[name](df).collect() for df in (lines, marts.invoice_sums(lines)))
        assert sorted(map(tuple, summed), key=repr) == sorted(map(tuple, whole), key=repr)


@pytest.fixture(scope="module")
def hot(spark):
    """Staging where customer 1 holds a third of the lines (made-up rows)."""
    rows = []
    for i in range(3000):
        customer = 1 if i % 3 == 0 else 100 + i % 97
        rows.append(
            (
                f"I{i // 4}",
                f"S{i % 50}",
                "D",
                1 + i % 5,
                dt.datetime(2023, 1, 1) + dt.timedelta(hours=i),
                decimal.Decimal("1.5"),
                customer,
                "UK" if i % 4 else "FR",
                decimal.Decimal("1.5") * (1 + i % 5),
            )
        )
    return spark.createDataFrame(rows, STAGING_SCHEMA).repartition(7), pd.DataFrame(rows, columns=STAGING_SCHEMA.names)


def test_customer_mart_under_skew(hot):
    df, pdf = hot
    got = {r["CustomerID"]: (float(r["revenue"]), r["units"], r["invoices"]) for r in marts.mart_customer_summary(df).collect()}
    pdf = pdf.assign(line_total=pdf["line_total"].astype(float))
    want = pdf.groupby("CustomerID").agg(revenue=("line_total", "sum"), units=("Quantity", "sum"), invoices=("InvoiceNo", "nunique"))
    assert got == {k: (pytest.approx(v.revenue), v.units, v.invoices) for k, v in want.iterrows()}


def test_rfm_under_skew_matches_qcut(hot):
    df, pdf = hot
    scored = {r["CustomerID"]: r["m_score"] for r in rfm.rfm_segments(df).collect()}
    monetary = pdf.assign(line_total=pdf["line_total"].astype(float)).groupby("CustomerID")["line_total"].sum()
    codes = pd.qcut(monetary, q=[0, 0.2, 0.4, 0.6, 0.8, 1], duplicates="drop").cat.codes
    assert scored == {k: int(c) + 1 for k, c in codes.items()}


def test_marts_and_scores_do_not_depend_on_partitioning(spark, sf0001):
    from salesmart.plans.tables import analysis_staging, stored_staging

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    stored = stored_staging(spark, sf0001)
    for build in marts.MARTS.values():
        assert rows(build(stored.repartition(1))) == rows(build(stored.repartition(13, "Country")))
    staged = analysis_staging(spark, sf0001)
    assert rows(rfm.rfm_segments(staged.repartition(1))) == rows(rfm.rfm_segments(staged.repartition(11, "InvoiceNo")))


def test_lines_are_sorted_only_where_their_invoice_lies_together(spark, sf0001):
    from salesmart.plans import cleaning

    for query in (cleaning.clean_sales, cleaning.dedupe_lines):
        plan = physical_plan(query(spark, sf0001))
        assert "Sort [" in plan and "Sort [" not in plan[plan.index("Exchange hashpartitioning(InvoiceNo"):]


def test_settled_returns_move_lines_once_after_cleaning(spark, sf0001):
    plan = physical_plan(reports.settle_returns(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(CustomerID") == 1 and "Join" not in plan


def test_settled_returns_share_the_move_and_the_order_of_cleaning(spark, sf0001):
    plan = physical_plan(reports.settle_returns(spark, sf0001))
    assert "Exchange hashpartitioning(InvoiceNo" not in plan and plan.count(" Sort [") == 2
