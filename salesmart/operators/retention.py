"""Customers over time: who buys again after the first month, and when each one's next order is due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def customer_retention(staging: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who bought, their share and revenue.

    Months without purchases are included, up to the newest month of all lines
    that name a customer.
    """
    month = (F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1).alias("month")
    known = staging.where(F.col("CustomerID").isNotNull())
    monthly = known.groupBy("CustomerID", month).agg(F.sum("line_total").alias("spent"))
    first = F.min("month").over(W.partitionBy("CustomerID")).alias("first")
    cells = monthly.select(first, "month", "spent").groupBy("first", "month").agg(
        F.count("*").alias("active"), F.sum("spent").alias("revenue")
    )
    # One row per cohort from here on.
    cohorts = cells.groupBy("first").agg(
        F.max(F.when(F.col("month") == F.col("first"), F.col("active"))).alias("cohort_size"), F.max("month").alias("last")
    )
    months = cohorts.withColumn("last", F.max("last").over(W.partitionBy())).select(
        "first", "cohort_size", F.explode(F.sequence("first", "last")).alias("month")
    )
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return months.join(cells, ["first", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("month_number"),
        "cohort_size",
        active.alias("active_customers"),
        (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue"),
    )


def next_order_due(staging: DataFrame) -> DataFrame:
    """When each customer's next order is due by the median gap between purchase days, and how overdue it is.

    A purchase day is a date with any line of the customer; customers with one
    such day have no rhythm and are left out. Overdue days count up to the date of
    the newest line that names a customer. Half days of the median round up.
    """
    known = staging.where(F.col("CustomerID").isNotNull())
    newest = known.agg(F.max(F.to_date("InvoiceDate")).alias("newest")).first()["newest"]
    # Combined before the shuffle, so a customer has at most one row per date from here on.
    days = known.groupBy("CustomerID", F.to_date("InvoiceDate").alias("day")).agg(F.sum("line_total").alias("spent"))
    gap = F.date_diff("day", F.lag("day").over(W.partitionBy("CustomerID").orderBy("day")))
    rhythm = days.withColumn("gap", gap).groupBy("CustomerID").agg(
        F.count("*").alias("purchase_days"),
        F.max("day").alias("last_purchase"),
        F.median("gap").alias("median_gap"),
        F.sum("spent").cast("double").alias("revenue"),
    )
    due = F.date_add("last_purchase", F.floor(F.col("median_gap") + 0.5).cast("int"))
    return rhythm.where("purchase_days > 1").withColumn("due_date", due).select(
        "CustomerID",
        "purchase_days",
        "last_purchase",
        "median_gap",
        "due_date",
        F.date_diff(F.lit(newest), "due_date").alias("days_overdue"),
        (F.col("revenue") / F.col("purchase_days")).alias("revenue_per_day"),
    )
