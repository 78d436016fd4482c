"""Demand forecasts: how far off they are, and what they may depend on."""

from __future__ import annotations

import os
from collections import defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from salesmart.operators.products import forecast_demand
from salesmart.plans.tables import analysis_staging


def error(actual: float, forecast: float) -> float:
    return (actual + 1) * log((actual + 1) / (forecast + 1)) - actual + forecast


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_are_about_as_good_as_last_years_mean_or_better(spark, data_root, folder):
    staging = analysis_staging(spark, os.path.join(data_root, folder))
    sold = defaultdict(int)
    for r in staging.groupBy("StockCode", F.date_format("InvoiceDate", "yyyy-MM").alias("m")).agg(F.sum("Quantity").alias("n")).collect():
        sold[r["StockCode"], r["m"]] = r["n"]
    rows = forecast_demand(staging).collect()
    assert len(rows) == 6 * len({code for code, _ in sold})
    tested = [r for r in rows if r["actual_units"] is not None]
    first = min(r["year_month"] for r in tested)
    year = defaultdict(int)
    for (code, m), n in sold.items():
        if f"{int(first[:4]) - 1}{first[4:]}" <= m < first:
            year[code] += n
    assert all(r["actual_units"] == sold[r["StockCode"], r["year_month"]] for r in tested)
    own = sum(error(r["actual_units"], r["forecast_units"]) for r in tested)
    flat = sum(error(r["actual_units"], year[r["StockCode"]] / 12) for r in tested)
    assert own <= 1.05 * flat


def test_tested_forecasts_ignore_the_tested_months(spark, sf0001):
    staging = analysis_staging(spark, sf0001)
    first = forecast_demand(staging).where("actual_units is not null").agg(F.min("year_month")).first()[0]
    later = F.date_format("InvoiceDate", "yyyy-MM") >= first
    changed = staging.withColumn("Quantity", F.when(later, F.col("Quantity") * 9).otherwise(F.col("Quantity")))
    tested = [
        {(r["StockCode"], r["year_month"]): r["forecast_units"] for r in forecast_demand(s).where("actual_units is not null").collect()}
        for s in (staging, changed)
    ]
    assert tested[0] == tested[1]
    assert forecast_demand(staging.limit(0)).count() == 0
