"""Mart, KPI, dashboard and RFM reports over the staging table of a dataset folder.

Marts, overview, KPIs, weekday revenue and invoice figures read staging as
stored; slices, top-k reports, trends and RFM read it prepared for analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import marts, metrics, products, reconcile, retention, rfm, rhythm, slicing
from salesmart.plans.tables import analysis_staging, raw_lines, stored_staging

# Dashboard defaults used by the named reports.
YEAR_2023 = ("2023-01-01", "2023-12-31")
EUROPE_TRIO = ["Germany", "France", "Netherlands"]


def mart_sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_sales_monthly(stored_staging(spark, tables_dir))


def mart_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_product_summary(stored_staging(spark, tables_dir))


def mart_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_country_summary(stored_staging(spark, tables_dir))


def mart_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_customer_summary(stored_staging(spark, tables_dir))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dataset_overview(stored_staging(spark, tables_dir))


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpis(stored_staging(spark, tables_dir), home_country="United Kingdom")


def revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.revenue_by_weekday(stored_staging(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.invoice_totals(stored_staging(spark, tables_dir))


def invoice_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.invoice_percentiles(stored_staging(spark, tables_dir))


def invoice_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.invoice_percentiles_approx(stored_staging(spark, tables_dir))


def invoice_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.invoice_histogram(stored_staging(spark, tables_dir))


def invoice_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.invoice_box_stats(stored_staging(spark, tables_dir))


def weekday_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rhythm.weekday_hour_revenue(stored_staging(spark, tables_dir))


def weekday_hour_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rhythm.weekday_hour_share(weekday_hour_revenue(spark, tables_dir))


def weekday_hour_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rhythm.weekday_hour_window(weekday_hour_share(spark, tables_dir), 8, 18)


def sliced_weekday_hour_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-hours weekday shares for three European markets."""
    sliced = slicing.slice_by_country(analysis_staging(spark, tables_dir), EUROPE_TRIO)
    return rhythm.weekday_hour_window(rhythm.weekday_hour_share(rhythm.weekday_hour_revenue(sliced)), 8, 18)


def read_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis_staging(spark, tables_dir)


def slice_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slicing.slice_by_date(analysis_staging(spark, tables_dir), "2023-03-01", "2023-05-31")


def slice_by_min_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slicing.slice_by_min_total(analysis_staging(spark, tables_dir), 100)


def slice_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slicing.slice_by_country(analysis_staging(spark, tables_dir), EUROPE_TRIO)


def slice_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slicing.slice_by_product(analysis_staging(spark, tables_dir), " Heart|STAR ", regex=True)


def dashboard_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = slicing.Slice(
        from_date="2022-06-01",
        to_date="2023-11-30",
        min_line_total=10,
        countries=["United Kingdom", "Germany"],
        product_search="mug",
    )
    return view.apply(analysis_staging(spark, tables_dir))


def slice_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slicing.slice_domain(analysis_staging(spark, tables_dir))


def _year_2023(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slicing.slice_by_date(analysis_staging(spark, tables_dir), *YEAR_2023)


def slice_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.slice_kpis(_year_2023(spark, tables_dir), home_country="United Kingdom")


def slice_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.slice_rollup(_year_2023(spark, tables_dir))


def slice_revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday revenue of the 2023 slice, as the dashboard charts it."""
    return metrics.slice_revenue_by_weekday(_year_2023(spark, tables_dir))


def slice_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-invoice revenue of the 2023 slice, the dashboard's distribution input."""
    return metrics.slice_invoice_totals(_year_2023(spark, tables_dir))


def slice_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers of the 2023 slice with the highest revenue, as the dashboard ranks them."""
    return metrics.top_customers(_year_2023(spark, tables_dir), 10)


def preview_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.preview_lines(_year_2023(spark, tables_dir), 500)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_trend(analysis_staging(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_products(analysis_staging(spark, tables_dir), 10)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_customers(analysis_staging(spark, tables_dir), 10)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_countries(analysis_staging(spark, tables_dir), 10)


def top_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_weekday(analysis_staging(spark, tables_dir))


def top_mart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_by_revenue(mart_product_summary(spark, tables_dir), ["StockCode", "Description"], 10)


def top_mart_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_by_revenue(mart_customer_summary(spark, tables_dir), ["CustomerID"], 10)


def top_mart_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_by_revenue(mart_country_summary(spark, tables_dir), ["Country"], 10)


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_metrics(analysis_staging(spark, tables_dir))


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.quantile_bins(rfm_metrics(spark, tables_dir), "monetary", 5)


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segments(analysis_staging(spark, tables_dir), 5)


def rfm_segments_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segments_approx(analysis_staging(spark, tables_dir), 5)


def rfm_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_domain(rfm_segments(spark, tables_dir))


def rfm_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_filter(rfm_segments(spark, tables_dir), rfm.RfmFilter(180, 2, 100, None))


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_filter(spark, tables_dir), 20)


def top_rfm_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.top_rfm_customer(rfm_filter(spark, tables_dir))


def sliced_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scored within UK sales of January to November 2024."""
    view = slicing.Slice(from_date="2024-01-01", to_date="2024-11-30", countries=["United Kingdom"])
    return rfm.rfm_segments(view.apply(analysis_staging(spark, tables_dir)), 5)


def rfm_segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of customers between segments over the last 90 days, to win back those who slip."""
    return rfm.rfm_segment_moves(analysis_staging(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first month buy again in each later month."""
    return retention.customer_retention(analysis_staging(spark, tables_dir))


def product_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by revenue, marking those that make up the first 80 %."""
    return products.product_pareto(analysis_staging(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share at least two invoices and a thousandth of all."""
    return products.bought_together(analysis_staging(spark, tables_dir))


def net_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales less returns of every product, from all landed lines."""
    return products.net_product_sales(raw_lines(spark, tables_dir))


def settle_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales less the units that their customers sent back, from all landed lines."""
    return products.settle_returns(raw_lines(spark, tables_dir))


def revenue_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product's price, volume, arrival or loss did to the last year's revenue."""
    return products.revenue_drivers(analysis_staging(spark, tables_dir))


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product to expect in the next three months, for purchasing."""
    return products.forecast_demand(analysis_staging(spark, tables_dir))


def next_order_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each customer should order again, to contact those who are overdue."""
    return retention.next_order_due(analysis_staging(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that cleaning drops, and why."""
    return reconcile.rejected_lines(raw_lines(spark, tables_dir))


def reconcile_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where stored staging and the landed lines disagree."""
    return reconcile.reconcile_staging(analysis_staging(spark, tables_dir), raw_lines(spark, tables_dir))
