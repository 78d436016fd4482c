"""Headline figures, weekday revenue, invoice distributions and top-k reports.

Every ranking sorts explicitly and breaks ties on its key, so a top-k has one
right answer; Spark runs ``orderBy(...).limit(k)`` as a bounded per-partition
top-k (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.quantiles import exact_percentiles
from salesmart.session import ensure_checkpoint_dir
from salesmart.operators.marts import _measures

# English three-letter weekday names, Sunday first (weekday_num 0..6).
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

HISTOGRAM_BINS = 40


def weekday_num(ts: str = "InvoiceDate") -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(F.col(ts)) - 1).cast("int")


def weekday_name(num: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), num + 1)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is zero or missing."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def dataset_overview(staging: DataFrame) -> DataFrame:
    """Rows, distinct customers, distinct countries ('' counts) and the date span."""
    return staging.agg(
        F.count("*").alias("rows_count"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("Country").alias("countries"),
        F.min("InvoiceDate").alias("min_date"),
        F.max("InvoiceDate").alias("max_date"),
    )


def kpis(staging: DataFrame, home_country: str = "United Kingdom") -> DataFrame:
    """Whole-table KPIs; a ratio with a zero denominator is 0."""
    totals = staging.agg(
        F.sum("line_total").alias("revenue"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("StockCode").alias("products"),
        F.count("*").alias("line_items"),
        F.count_distinct("Country").alias("countries"),
        F.min("InvoiceDate").alias("min_date"),
        F.max("InvoiceDate").alias("max_date"),
        F.coalesce(
            F.sum(F.when(F.col("Country") == F.lit(home_country), F.col("line_total"))),
            F.lit(0).cast("decimal(28,4)"),
        ).alias("uk_revenue"),
    )
    return totals.select(
        "*",
        _ratio(F.col("revenue"), F.col("invoices")).alias("avg_invoice_value"),
        _ratio(F.col("line_items"), F.col("invoices")).alias("avg_lines_per_invoice"),
        _ratio(F.col("revenue"), F.col("customers")).alias("avg_spend_per_customer"),
        _ratio(F.col("uk_revenue"), F.col("revenue")).alias("uk_revenue_share"),
    )


def slice_kpis(sliced: DataFrame, home_country: str = "United Kingdom") -> DataFrame:
    """KPIs over a slice with denominators floored at 1 (revenue included).

    The mean invoice value is the mean of per-invoice totals over non-null
    invoice numbers, which equals their revenue over their distinct count.
    """
    agg = sliced.agg(
        F.count("*").alias("row_count"),
        F.sum("line_total").alias("revenue"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("StockCode").alias("products"),
        F.sum(F.when(F.col("InvoiceNo").isNotNull(), F.col("line_total"))).alias("_invoiced"),
        F.sum(F.when(F.col("Country") == F.lit(home_country), F.col("line_total"))).alias("_home"),
    )

    def floor1(c: str | Column) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return F.greatest(col.cast("double"), F.lit(1.0))

    revenue = F.coalesce(F.col("revenue"), F.lit(0))

    return agg.select(
        "row_count",
        "revenue",
        "units",
        "invoices",
        "customers",
        "products",
        _ratio(F.col("_invoiced"), F.col("invoices")).alias("avg_invoice_value"),
        _ratio(F.col("row_count"), floor1("invoices")).alias("avg_lines_per_invoice"),
        _ratio(revenue, floor1("customers")).alias("avg_spend_per_customer"),
        _ratio(F.coalesce(F.col("_home"), F.lit(0)), floor1(revenue)).alias("uk_revenue_share"),
    )


def revenue_by_weekday(staging: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per weekday that occurs, Sunday = 0."""
    num = weekday_num()
    return (
        staging.groupBy(num.alias("weekday_num"))
        .agg(F.sum("line_total").alias("revenue"), F.count_distinct("InvoiceNo").alias("invoices"))
        .select("weekday_num", weekday_name(F.col("weekday_num")).alias("weekday"), "revenue", "invoices")
    )


def slice_revenue_by_weekday(sliced: DataFrame) -> DataFrame:
    """The dashboard's weekday chart: revenue per weekday present in a slice, Sunday = 0."""
    return (
        sliced.groupBy(weekday_num().alias("weekday_num"))
        .agg(F.sum("line_total").alias("revenue"))
        .select("weekday_num", weekday_name(F.col("weekday_num")).alias("weekday"), "revenue")
    )


def slice_invoice_totals(sliced: DataFrame) -> DataFrame:
    """The dashboard's distribution input: revenue per numbered invoice of a slice."""
    return (
        sliced.where(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.sum("line_total").alias("invoice_revenue"))
    )


def top_weekday(staging: DataFrame) -> DataFrame:
    """The weekday with the most revenue; ties go to the lower weekday_num."""
    per_day = staging.groupBy(weekday_num().alias("weekday_num")).agg(F.sum("line_total").alias("revenue"))
    return (
        per_day.orderBy(F.col("revenue").desc(), F.col("weekday_num").asc())
        .limit(1)
        .select("weekday_num", weekday_name(F.col("weekday_num")).alias("weekday"), "revenue")
    )


def invoice_totals(staging: DataFrame) -> DataFrame:
    """Per InvoiceNo (nulls one group): revenue, units and distinct non-null stock codes."""
    return staging.groupBy("InvoiceNo").agg(
        F.sum("line_total").alias("invoice_revenue"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count_distinct("StockCode").alias("distinct_products"),
    )


def _numbered_invoices(staging: DataFrame) -> DataFrame:
    return invoice_totals(staging).where(F.col("InvoiceNo").isNotNull()).select("InvoiceNo", "invoice_revenue")


def _stored_revenues(staging: DataFrame) -> DataFrame:
    """Revenue of every numbered invoice, checkpointed because its percentiles take several passes."""
    ensure_checkpoint_dir(staging.sparkSession)
    return _numbered_invoices(staging).select("invoice_revenue").checkpoint()


def invoice_percentiles(staging: DataFrame) -> DataFrame:
    """Exact P50, P90 and P95 of per-invoice revenue over numbered invoices, and their count."""
    (p50, p90, p95), n = exact_percentiles(_stored_revenues(staging), {"invoice_revenue": [0.5, 0.9, 0.95]})["invoice_revenue"]
    schema = "p50 double, p90 double, p95 double, invoices bigint"
    return staging.sparkSession.createDataFrame([(p50, p90, p95, n)], schema)


def invoice_percentiles_approx(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """P50, P90 and P95 of per-invoice revenue from a mergeable sketch (rank error ≈ 1/accuracy).

    Suited to very many invoices: each task keeps a bounded sketch and the
    sketches merge, so no task holds the values themselves. The count is exact.
    """
    totals = _numbered_invoices(staging)
    q = F.percentile_approx(F.col("invoice_revenue").cast("double"), [0.5, 0.9, 0.95], accuracy)
    return totals.agg(q.alias("q"), F.count("*").alias("invoices")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p95"), "invoices"
    )


def invoice_histogram(staging: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Invoice counts in ``bins`` equal-width revenue bins between the least and greatest invoice.

    The bin index is computed with exact decimal integer division; the bin
    bounds are reported as doubles.
    """
    totals = _numbered_invoices(staging)
    bounds = totals.agg(F.min("invoice_revenue").alias("lo"), F.max("invoice_revenue").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        schema = T.StructType(
            [
                T.StructField("bin", T.IntegerType()),
                T.StructField("bin_start", T.DoubleType()),
                T.StructField("bin_end", T.DoubleType()),
                T.StructField("invoices", T.LongType()),
            ]
        )
        return staging.sparkSession.createDataFrame([], schema)
    if hi == lo:
        bin_expr = F.lit(1)
    else:
        lo_sql = f"CAST('{lo}' AS DECIMAL(28,4))"
        span_sql = f"CAST('{hi - lo}' AS DECIMAL(28,4))"
        step = F.expr(f"({bins} * (invoice_revenue - {lo_sql})) div {span_sql}")
        bin_expr = F.least(F.lit(bins), F.lit(1) + step)
    width = (float(hi) - float(lo)) / bins
    return (
        totals.groupBy(bin_expr.cast("int").alias("bin"))
        .agg(F.count("*").alias("invoices"))
        .select(
            "bin",
            (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
            (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("bin_end"),
            "invoices",
        )
    )


def invoice_box_stats(staging: DataFrame) -> DataFrame:
    """Quartiles, 1.5 × IQR fences, whiskers and outlier count of per-invoice revenue."""
    totals = _stored_revenues(staging)
    (q1, med, q3), n = exact_percentiles(totals, {"invoice_revenue": [0.25, 0.5, 0.75]})["invoice_revenue"]
    spark = staging.sparkSession
    schema = (
        "q1 double, median double, q3 double, iqr double, lower_fence double, upper_fence double, "
        "lower_whisker double, upper_whisker double, outliers bigint, invoices bigint"
    )
    if n == 0:
        return spark.createDataFrame([(None, None, None, None, None, None, None, None, 0, 0)], schema)
    iqr = q3 - q1
    lf, uf = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("invoice_revenue").cast("double")
    row = totals.agg(
        F.min(F.when(v >= F.lit(lf), v)).alias("lw"),
        F.max(F.when(v <= F.lit(uf), v)).alias("uw"),
        F.count_if((v < F.lit(lf)) | (v > F.lit(uf))).alias("out"),
    ).first()
    return spark.createDataFrame([(q1, med, q3, iqr, lf, uf, row["lw"], row["uw"], row["out"], n)], schema)


def _check_n(n: int) -> None:
    if not 5 <= n <= 30:
        raise ValueError(f"n must be between 5 and 30, got {n}")


def top_by_revenue(grouped: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` rows with the highest revenue, ties broken by ``keys`` ascending, nulls first."""
    order = [F.col("revenue").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    return grouped.orderBy(*order).limit(n)


def top_products(sliced: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` descriptions of a slice by revenue (codes sharing a description merge)."""
    _check_n(n)
    return top_by_revenue(sliced.groupBy("Description").agg(*_measures()), ["Description"], n)


def top_customers(sliced: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers of a slice by revenue; null ids form one group."""
    _check_n(n)
    return top_by_revenue(sliced.groupBy("CustomerID").agg(*_measures()), ["CustomerID"], n)


def top_countries(sliced: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` countries of a slice by revenue."""
    _check_n(n)
    return top_by_revenue(sliced.groupBy("Country").agg(*_measures()), ["Country"], n)


PREVIEW_ORDER = ("InvoiceDate", "InvoiceNo", "StockCode", "CustomerID", "Quantity", "UnitPrice", "Description", "Country")


def preview_lines(sliced: DataFrame, limit: int = 500) -> DataFrame:
    """The first ``limit`` rows of a slice in a fixed order (all ascending, nulls first)."""
    return sliced.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(limit)
