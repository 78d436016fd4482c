"""Dashboard slices of staging: dates, minimum line total, countries, product search.

The filters combine with AND and commute. Each compares bare columns, so a
date range reaches the Parquet scan as pushed-down predicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import ntz_literal
from salesmart.functions.quantiles import exact_percentiles


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def slice_by_date(df: DataFrame, from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Rows whose InvoiceDate falls on a calendar day from ``from_date`` to ``to_date``, inclusive."""
    start = dt.datetime.combine(_as_date(from_date), dt.time())
    end = dt.datetime.combine(_as_date(to_date) + dt.timedelta(days=1), dt.time())
    ts = F.col("InvoiceDate")
    return df.where((ts >= ntz_literal(start)) & (ts < ntz_literal(end)))


def slice_by_min_total(df: DataFrame, min_line_total: float = 0) -> DataFrame:
    """Rows with line_total ≥ threshold (equality kept)."""
    return df.where(F.col("line_total") >= F.lit(min_line_total))


def slice_by_country(df: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Rows whose Country is exactly one of ``countries``; [] selects nothing, None everything."""
    if countries is None:
        return df
    if len(countries) == 0:
        return df.where(F.lit(False))
    return df.where(F.col("Country").isin(list(countries)))


def slice_by_product(df: DataFrame, product_search: str | None, regex: bool = True) -> DataFrame:
    """Rows whose lower-cased Description contains a match of the trimmed, lower-cased search.

    A blank search applies no filter. With ``regex`` the search is a Java
    regular expression; an invalid one raises when the query runs.
    """
    if product_search is None:
        return df
    term = product_search.strip().lower()
    if not term:
        return df
    desc = F.lower(F.col("Description"))
    if regex:
        return df.where(desc.rlike(term))
    return df.where(desc.contains(F.lit(term)))


@dataclass(frozen=True)
class Slice:
    """The four dashboard filters; ``None`` leaves a filter off."""

    from_date: str | dt.date | None = None
    to_date: str | dt.date | None = None
    min_line_total: float | None = None
    countries: Sequence[str] | None = None
    product_search: str | None = None
    regex: bool = True

    def apply(self, df: DataFrame) -> DataFrame:
        out = df
        if self.from_date is not None and self.to_date is not None:
            out = slice_by_date(out, self.from_date, self.to_date)
        if self.min_line_total is not None:
            out = slice_by_min_total(out, self.min_line_total)
        out = slice_by_country(out, self.countries)
        return slice_by_product(out, self.product_search, self.regex)


def slice_domain(df: DataFrame) -> DataFrame:
    """Legal filter values: first and last day, sorted non-empty countries, P99 line total floored at 1."""
    (p99,), _ = exact_percentiles(df, {"line_total": [0.99]})["line_total"]
    ceiling = 1.0 if p99 is None else max(p99, 1.0)
    countries = F.array_sort(F.collect_set(F.when(F.col("Country") != "", F.col("Country"))))
    return df.agg(
        F.to_date(F.min("InvoiceDate")).alias("min_date"),
        F.to_date(F.max("InvoiceDate")).alias("max_date"),
        countries.alias("countries"),
    ).withColumn("max_line_total", F.lit(ceiling).cast("double"))
