"""Checking the load: lines that cleaning drops, and staging against what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.dates import ntz_literal
from salesmart.operators.clean import clean_sales, coerce_numbers, normalize_text, parse_invoice_dates
from salesmart.schema import EXPECTED_COLUMNS, NATURAL_KEY, SOURCE_ORDER

_COMPARED = ("Description", "Quantity", "UnitPrice", "Country", "line_total")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Landed lines that ``clean_sales`` leaves out, as they landed, with the first reason that holds.

    Reasons in order: customer, quantity, price, date, duplicate (another line
    with the same natural key is kept).
    """
    landed = F.struct(*[F.col(c) for c in (*SOURCE_ORDER, *EXPECTED_COLUMNS)]).alias("landed")
    typed = raw.select("*", landed).transform(parse_invoice_dates).transform(normalize_text).transform(coerce_numbers)
    fault = (
        F.when(F.col("CustomerID").isNull(), "customer")
        .when(F.coalesce(F.col("Quantity") < 1, F.lit(True)), "quantity")
        .when(F.coalesce(F.col("UnitPrice") <= 0, F.lit(True)), "price")
        .when(F.col("InvoiceDate").isNull(), "date")
    )
    judged = typed.select("landed", *NATURAL_KEY, *SOURCE_ORDER, fault.alias("fault"))
    # Faulty lines take no part in the choice; their position spreads those with the same, mostly missing, key.
    apart = F.when(F.col("fault").isNotNull(), F.xxhash64(*SOURCE_ORDER))
    place = F.row_number().over(W.partitionBy(*NATURAL_KEY, apart).orderBy(*[F.col(c).asc_nulls_first() for c in SOURCE_ORDER]))
    placed = judged.withColumn("place", place).where(F.col("fault").isNotNull() | (F.col("place") > 1))
    return placed.select("landed.*", F.coalesce("fault", F.lit("duplicate")).alias("reason"))


def reconcile_staging(staging: DataFrame, raw: DataFrame) -> DataFrame:
    """Natural keys on which staging and the cleaned landing disagree, up to the newest staged date.

    ``status`` is missing (landed only), extra (staged only), repeated (staged more
    than once) or different, with the names of the differing columns. ``amount`` is
    landed minus staged revenue.
    """
    newest = staging.agg(F.max("InvoiceDate").alias("newest")).first()["newest"]
    until = F.lit(None).cast("timestamp_ntz") if newest is None else ntz_literal(newest)
    sides = [
        side.where(F.col("InvoiceDate") <= until).select(
            *NATURAL_KEY, F.lit(staged).alias("staged"), F.struct(*_COMPARED).alias("line")
        )
        for side, staged in ((staging, True), (clean_sales(raw), False))
    ]
    line, staged = F.col("line"), F.col("staged")
    keys = sides[0].union(sides[1]).groupBy(*NATURAL_KEY).agg(
        F.count_if(staged).alias("staged_rows"),
        F.count_if(~staged).alias("landed_rows"),
        F.max(F.when(staged, line)).alias("ours"),
        F.max(F.when(~staged, line)).alias("theirs"),
        F.sum(F.when(staged, -F.col("line.line_total")).otherwise(F.col("line.line_total"))).alias("amount"),
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), F.lit(c)) for c in _COMPARED])
    )
    status = (
        F.when(F.col("staged_rows") == 0, "missing")
        .when(F.col("landed_rows") == 0, "extra")
        .when(F.col("staged_rows") > 1, "repeated")
        .when(F.size(differing) > 0, "different")
    )
    return keys.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *NATURAL_KEY,
        "status",
        "staged_rows",
        "landed_rows",
        F.when(F.col("status") == "different", differing).alias("differences"),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,4)").alias("amount"),
    )
