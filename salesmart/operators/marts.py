"""The four marts, the slice roll-up and the monthly trend.

revenue = sum(line_total), units = sum(Quantity) and invoices = distinct
non-null InvoiceNo. Sums are decimal, so totals do not depend on how the data
is partitioned. Every grouping is a hash aggregate with a map-side partial
step, so a hot group (one wholesale customer, one country) is combined before
its shuffle instead of landing whole in one task. Columns named in ``by``
split the lines into several marts, such as one per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schema import MART_NAMES


def _sums() -> list[Column]:
    return [F.sum("line_total").alias("revenue"), F.sum("Quantity").cast("bigint").alias("units")]


def _measures() -> list[Column]:
    return [*_sums(), F.count_distinct("InvoiceNo").alias("invoices")]


def year_month(ts: str = "InvoiceDate") -> Column:
    return F.date_format(F.col(ts), "yyyy-MM")


def mart_sales_monthly(staging: DataFrame, *by: str) -> DataFrame:
    """Revenue, units and invoices per 'yyyy-MM' month that has rows."""
    return staging.groupBy(*by, year_month().alias("year_month")).agg(*_measures())


def mart_product_summary(staging: DataFrame, *by: str) -> DataFrame:
    """Revenue, units and invoices per (StockCode, Description) as stored.

    A product is seldom on an invoice twice, so combining lines by both where they are
    read would keep nearly all of them in memory. They are dealt out by both instead,
    and an invoice counts at its first line; only sums per product are combined early.
    """
    keys = [*by, "StockCode", "Description"]
    pair = [*keys, "InvoiceNo"]
    lines = staging.select(*pair, "Quantity", "line_total").repartition(*pair)
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("InvoiceNo"))
    counted = lines.withColumn("counted", F.when(place == 1, F.col("InvoiceNo")))
    return counted.groupBy(*keys).agg(*_sums(), F.count("counted").alias("invoices"))


def mart_country_summary(staging: DataFrame, *by: str) -> DataFrame:
    """Revenue, units, invoices and distinct customers per Country as stored."""
    return staging.groupBy(*by, "Country").agg(*_measures(), F.count_distinct("CustomerID").alias("customers"))


def mart_customer_summary(staging: DataFrame, *by: str) -> DataFrame:
    """Revenue, units and invoices per CustomerID; null ids form one group."""
    return staging.groupBy(*by, "CustomerID").agg(*_measures())


MARTS = {
    "mart_sales_monthly": mart_sales_monthly,
    "mart_product_summary": mart_product_summary,
    "mart_country_summary": mart_country_summary,
    "mart_customer_summary": mart_customer_summary,
}
assert tuple(MARTS) == MART_NAMES


def invoice_sums(lines: DataFrame, *by: str) -> DataFrame:
    """Lines summed per invoice: every mart but that of products comes out the same from these far fewer rows."""
    return lines.groupBy(*by, "InvoiceNo", "InvoiceDate", "CustomerID", "Country").agg(
        F.sum("line_total").alias("line_total"), F.sum("Quantity").alias("Quantity")
    )


def slice_rollup(sliced: DataFrame) -> DataFrame:
    """Revenue, units and invoices of a slice by month, description, customer and country.

    One pass: each row is tagged with its four (dimension, value) pairs and a
    single aggregate groups by them.
    """
    dims = F.array(
        F.struct(F.lit("month").alias("dimension"), year_month().alias("value")),
        F.struct(F.lit("description").alias("dimension"), F.col("Description").alias("value")),
        F.struct(F.lit("customer").alias("dimension"), F.col("CustomerID").cast("string").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.col("Country").alias("value")),
    )
    tagged = sliced.select(F.inline(dims), "line_total", "Quantity", "InvoiceNo")
    return tagged.groupBy("dimension", "value").agg(*_measures())


def monthly_trend(staging: DataFrame) -> DataFrame:
    """Monthly revenue and the mean of this and up to two preceding months that have rows.

    The window runs over the monthly aggregate (one row per month), never over
    line-level data, so its single partition is bounded by the calendar.
    """
    monthly = staging.groupBy(year_month().alias("year_month")).agg(F.sum("line_total").alias("revenue"))
    w = Window.orderBy("year_month").rowsBetween(-2, 0)
    return monthly.withColumn("trend", F.avg("revenue").over(w).cast("double"))
