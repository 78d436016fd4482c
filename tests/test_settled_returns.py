"""Returns taken off the purchases they reverse, against settling them one by one."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from salesmart.operators.products import revenue_drivers, sales_and_returns, settle_returns
from salesmart.plans.tables import raw_lines
from salesmart.schema import STAGING_SCHEMA

from .rows import raw


def one_by_one(lines) -> dict[tuple, int]:
    """Units left of every sale, by its natural key."""
    left, sales = {}, defaultdict(list)
    order = sorted(lines, key=lambda r: (r["InvoiceDate"], r["returned"], r["InvoiceNo"] is not None, r["InvoiceNo"] or ""))
    for r in order:
        bought = sales[r["CustomerID"], r["StockCode"]]
        if not r["returned"]:
            key = (r["InvoiceNo"], r["StockCode"], r["CustomerID"], r["InvoiceDate"])
            bought.append(key)
            left[key] = r["Quantity"]
            continue
        units = r["Quantity"]
        for key in reversed(bought):
            taken = min(units, left[key])
            left[key] -= taken
            units -= taken
    return left


def check(df) -> int:
    expected = one_by_one(sales_and_returns(df).collect())
    got = settle_returns(df).collect()
    assert {(r["InvoiceNo"], r["StockCode"], r["CustomerID"], r["InvoiceDate"]): r["net_units"] for r in got} == expected
    assert len(got) == len(expected)
    for r in got:
        assert r["returned_units"] + r["net_units"] == r["Quantity"] and r["net_total"] == r["net_units"] * r["UnitPrice"]
    return sum(r["returned_units"] for r in got)


def test_random_returns(spark):
    """Made-up lines: few customers, products and times, so that most returns meet several purchases."""
    rng = random.Random(3)
    rows = []
    for n in range(1500):
        units = rng.choice([-7, -4, -2, -1, 1, 2, 3, 5])
        time = f"{rng.randint(1, 28):02d}/01/2023 0{rng.randint(8, 9)}:00"
        code = rng.choice(["A", "B", None])
        rows.append((f"{n % 900}", code, "MUG", str(units), time, "1.5", f"{rng.randint(1, 6)}.0", "France"))
    assert check(raw(spark, rows)) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_lines(spark, data_root, folder):
    assert check(raw_lines(spark, os.path.join(data_root, folder))) > 0


def test_the_latest_purchase_goes_first_and_no_lines_give_no_rows(spark):
    """Made-up lines: sales of 5, then 3, then a return of 4."""
    rows = [(f"{n}", "A", "MUG", q, f"0{n}/01/2023 08:00", "2", "7", "UK") for n, q in ((1, "5"), (2, "3"), (3, "-4"))]
    assert {r["InvoiceNo"]: r["net_units"] for r in settle_returns(raw(spark, rows)).collect()} == {"1": 4, "2": 0}
    assert settle_returns(raw(spark, rows).limit(0)).count() == 0
    assert revenue_drivers(spark.createDataFrame([], STAGING_SCHEMA)).count() == 0
