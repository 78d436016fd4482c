"""Recency / frequency / monetary scoring of customers.

Metrics are one aggregate per customer. Scores come from quantile bins whose
edges are the distinct linearly interpolated quantiles at 0, 1/q, …, 1
(duplicate edges merge, so heavy ties shrink the scale below q). Bins are
closed on the right and the minimum joins the first bin; equal values always
share a score. The recency anchor and the edges come from the input itself,
so a slice is scored against its own customers, never against the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import ntz_literal
from salesmart.functions.quantiles import (
    bin_code,
    bin_count,
    exact_percentiles,
    quantile_edges,
    quantile_probs,
)
from salesmart.session import ensure_checkpoint_dir

RFM_COLUMNS = ("CustomerID", "last_invoice", "frequency", "monetary", "recency_days")


def rfm_metrics(staging: DataFrame) -> DataFrame:
    """Per customer: last invoice, distinct invoices, revenue and fractional days since the anchor.

    The anchor is the newest InvoiceDate among rows with a customer. The
    metrics are checkpointed: the anchor and what follows read them, not the lines.
    """
    ensure_checkpoint_dir(staging.sparkSession)
    with_customer = staging.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    per_customer = with_customer.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_invoice"),
        F.count_distinct("InvoiceNo").alias("frequency"),
        F.sum("line_total").alias("monetary"),
    ).checkpoint()
    anchor = per_customer.agg(F.max("last_invoice").alias("a")).first()["a"]
    if anchor is None:
        return per_customer.select(*RFM_COLUMNS[:-1], F.lit(None).cast("double").alias("recency_days"))
    seconds = F.timestamp_diff("SECOND", F.col("last_invoice"), ntz_literal(anchor))
    return per_customer.select(*RFM_COLUMNS[:-1], (seconds / F.lit(86400.0)).alias("recency_days"))


def edges_of(df: DataFrame, columns: Sequence[str], q: int = 5, approx_accuracy: int | None = None) -> list[list[float]]:
    """Merged quantile edges of customer-level columns: exact, or from sketches when an accuracy is given."""
    probs = quantile_probs(q)
    if approx_accuracy is None:
        found = exact_percentiles(df, {c: probs for c in columns})
        return [quantile_edges(found[c][0]) for c in columns]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, approx_accuracy).alias(c) for c in columns]).first()
    return [quantile_edges(row[c] or []) for c in columns]


def quantile_bins(metrics: DataFrame, column: str = "monetary", q: int = 5) -> DataFrame:
    """CustomerID, value (as double), 0-based code and the bin count of one metric."""
    (edges,) = edges_of(metrics, [column], q)
    value = F.col(column).cast("double")
    return metrics.select(
        "CustomerID",
        value.alias("value"),
        bin_code(value, edges).alias("code"),
        F.lit(bin_count(edges)).cast("int").alias("n_bins"),
    )


def score(metrics: DataFrame, q: int = 5, approx_accuracy: int | None = None) -> DataFrame:
    """Add r_score, f_score, m_score (1..q) and the three-digit rfm_segment to what ``rfm_metrics`` returns."""
    r_edges, f_edges, m_edges = edges_of(metrics, ("recency_days", "frequency", "monetary"), q, approx_accuracy)
    r_code = bin_code(F.col("recency_days").cast("double"), r_edges)
    f_code = bin_code(F.col("frequency").cast("double"), f_edges)
    m_code = bin_code(F.col("monetary").cast("double"), m_edges)
    scored = metrics.select(
        *RFM_COLUMNS,
        F.greatest(F.lit(bin_count(r_edges)) - r_code, F.lit(1)).cast("int").alias("r_score"),
        (f_code + 1).cast("int").alias("f_score"),
        (m_code + 1).cast("int").alias("m_score"),
    )
    return scored.withColumn(
        "rfm_segment", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")])
    )


def rfm_segments(staging: DataFrame, q: int = 5) -> DataFrame:
    """Scores for every customer of the input, with exact quantile edges."""
    return score(rfm_metrics(staging), q)


def rfm_segments_approx(staging: DataFrame, q: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Scores from sketch-based quantile edges, for customer counts too large for exact ones."""
    return score(rfm_metrics(staging), q, approx_accuracy=accuracy)


def rfm_domain(scored: DataFrame, default_count: int = 15) -> DataFrame:
    """Filter ranges (each floored at 1), the sorted segment list and its first ``default_count``."""
    (p99,), _ = exact_percentiles(scored, {"monetary": [0.99]})["monetary"]
    max_monetary = max(p99, 1.0) if p99 is not None else 1.0
    segments = F.array_sort(F.collect_set("rfm_segment"))
    return (
        scored.agg(
            F.greatest(F.coalesce(F.max("recency_days"), F.lit(1.0)), F.lit(1.0)).alias("max_recency"),
            F.greatest(F.coalesce(F.max("frequency"), F.lit(1)), F.lit(1)).cast("bigint").alias("max_frequency"),
            segments.alias("segments"),
        )
        .select(
            "max_recency",
            "max_frequency",
            F.lit(max_monetary).cast("double").alias("max_monetary"),
            "segments",
            F.slice("segments", 1, default_count).alias("default_segments"),
        )
    )


@dataclass(frozen=True)
class RfmFilter:
    """Limits applied after scoring; an empty or missing segment list applies no segment filter."""

    recency_max: float = 180
    min_frequency: int = 2
    min_monetary: float = 100
    segments: Sequence[str] | None = None

    def apply(self, scored: DataFrame) -> DataFrame:
        cond = (
            (F.col("recency_days") <= F.lit(self.recency_max))
            & (F.col("frequency") >= F.lit(self.min_frequency))
            & (F.col("monetary") >= F.lit(self.min_monetary))
        )
        if self.segments:
            cond = cond & F.col("rfm_segment").isin(list(self.segments))
        return scored.where(cond)


def rfm_filter(scored: DataFrame, limits: RfmFilter = RfmFilter()) -> DataFrame:
    return limits.apply(scored)


def rfm_segment_summary(filtered: DataFrame, top: int = 20) -> DataFrame:
    """Per segment: customers, mean monetary and mean recency; the ``top`` largest, ties by segment."""
    per_segment = filtered.groupBy("rfm_segment").agg(
        F.count("*").alias("customers"),
        F.avg("monetary").cast("double").alias("avg_monetary"),
        F.avg("recency_days").alias("avg_recency"),
    )
    return per_segment.orderBy(F.col("customers").desc(), F.col("rfm_segment").asc()).limit(top)


def top_rfm_customer(filtered: DataFrame) -> DataFrame:
    """The customer with the greatest monetary (ties: smaller id), with frequency and recency."""
    return (
        filtered.orderBy(F.col("monetary").desc(), F.col("CustomerID").asc())
        .limit(1)
        .select("CustomerID", "monetary", "frequency", "recency_days")
    )


def rfm_segment_moves(staging: DataFrame, days: int = 90) -> DataFrame:
    """How many customers went from which segment to which over the last ``days`` days, and what they spent since.

    Customers are scored twice, each time against the lines known then: up to
    ``days`` before the newest invoice, and now. Customers who are new since then
    have no earlier segment.
    """
    known = staging.where(F.col("CustomerID").isNotNull())
    newest = known.agg(F.max("InvoiceDate").alias("newest")).first()["newest"]
    then = F.lit(None).cast("timestamp_ntz") if newest is None else ntz_literal(newest - dt.timedelta(days=days))
    before = rfm_segments(known.where(F.col("InvoiceDate") <= then))
    now = rfm_segments(known)
    since = known.where(F.col("InvoiceDate") > then).groupBy("CustomerID").agg(F.sum("line_total").alias("spent"))
    moves = (
        now.select("CustomerID", F.col("rfm_segment").alias("segment_now"))
        .join(before.select("CustomerID", F.col("rfm_segment").alias("segment_before")), "CustomerID", "left")
        .join(since, "CustomerID", "left")
    )
    return moves.groupBy("segment_before", "segment_now").agg(
        F.count("*").alias("customers"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,4)").alias("revenue_between"),
    )
