"""Weekday-by-hour revenue matrix, its row shares and an hour window.

The matrix is one aggregate keyed by weekday with 24 conditional sums, so the
shuffle carries at most seven partial rows per task whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.metrics import weekday_name, weekday_num

HOURS = tuple(range(24))


def hour_column(h: int) -> str:
    return f"h{h:02d}"


def weekday_hour_revenue(df: DataFrame) -> DataFrame:
    """One row per weekday present (Sunday = 0) with h00..h23 revenue, zero-filled; nulls count 0."""
    for c in ("InvoiceDate", "line_total"):
        if c not in df.columns:
            raise ValueError(f"weekday_hour_revenue needs column {c}")
    hour = F.hour("InvoiceDate")
    amount = F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(18,4)")
    zero = F.lit(0).cast("decimal(28,4)")
    cells = [
        F.coalesce(F.sum(F.when(hour == h, amount)), zero).alias(hour_column(h)) for h in HOURS
    ]
    return (
        df.where(F.col("InvoiceDate").isNotNull())
        .groupBy(weekday_num().alias("weekday_num"))
        .agg(*cells)
        .select("weekday_num", weekday_name(F.col("weekday_num")).alias("weekday"), *[hour_column(h) for h in HOURS])
    )


def weekday_hour_share(matrix: DataFrame) -> DataFrame:
    """Each cell as a percentage of its row's 24-hour total; a zero row stays all zeros."""
    total = sum((F.col(hour_column(h)) for h in HOURS), F.lit(0))
    shares = [
        F.coalesce(
            F.try_divide(F.col(hour_column(h)).cast("double") * 100.0, total.cast("double")), F.lit(0.0)
        ).alias(hour_column(h))
        for h in HOURS
    ]
    return matrix.select("weekday_num", "weekday", *shares)


def hour_window(hour_start: int, hour_end: int) -> tuple[int, int]:
    """Clamp both bounds to 0..23, then swap them if reversed."""
    a = min(max(int(hour_start), 0), 23)
    b = min(max(int(hour_end), 0), 23)
    return (a, b) if a <= b else (b, a)


def weekday_hour_window(matrix: DataFrame, hour_start: int = 8, hour_end: int = 18) -> DataFrame:
    """Keep weekday_num, weekday and the hour columns of an inclusive, clamped window."""
    a, b = hour_window(hour_start, hour_end)
    return matrix.select("weekday_num", "weekday", *[hour_column(h) for h in range(a, b + 1)])
