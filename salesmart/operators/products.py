"""Product reports: returns and the sales they reverse, revenue's concentration and change, products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.dates import ntz_literal
from salesmart.operators.clean import add_line_total, filter_valid_lines, keep_first, parsed_lines
from salesmart.schema import INVOICE_KEY, NATURAL_KEY, STAGING_COLUMNS
from salesmart.session import ensure_checkpoint_dir


def sales_and_returns(raw: DataFrame, key=NATURAL_KEY, together=INVOICE_KEY) -> DataFrame:
    """Cleaned sales and returns, told apart by ``returned``; quantities and totals of returns are positive too.

    A return is a line with a negative quantity that is valid otherwise. Sales
    and returns are each reduced to the first line per natural key (see ``keep_first``).
    """
    quantity = F.col("Quantity")
    signed = parsed_lines(raw).withColumn("returned", F.coalesce(quantity < 0, F.lit(False)))
    # The least bigint has no positive counterpart and becomes null, which is not valid.
    lines = signed.withColumn("Quantity", F.when(F.col("returned"), F.try_subtract(F.lit(0), quantity)).otherwise(quantity))
    return add_line_total(keep_first(filter_valid_lines(lines), (*key, "returned"), together=together))


def net_product_sales(raw: DataFrame) -> DataFrame:
    """Per StockCode (nulls one group): sales, returns, what remains, and the share of units that came back."""
    first = sales_and_returns(raw)

    def total(column: str, returned: bool, kind: str) -> Column:
        chosen = F.when(F.col("returned") == F.lit(returned), F.col(column))
        return F.coalesce(F.sum(chosen), F.lit(0)).cast(kind)

    sums = first.groupBy("StockCode").agg(
        total("Quantity", False, "bigint").alias("sold_units"),
        total("line_total", False, "decimal(28,4)").alias("sold_revenue"),
        total("Quantity", True, "bigint").alias("returned_units"),
        total("line_total", True, "decimal(28,4)").alias("refunds"),
    )
    return sums.select(
        "*",
        (F.col("sold_revenue") - F.col("refunds")).cast("decimal(28,4)").alias("net_revenue"),
        F.try_divide(F.col("returned_units").cast("double"), F.col("sold_units").cast("double")).alias("return_rate"),
    )


def settle_returns(raw: DataFrame) -> DataFrame:
    """Every sale with the units that later returns took off it, and what remains.

    A customer's return of a product takes its units from the latest purchase of it
    that still has some, then from the one before; units without a purchase reverse
    nothing. So purchases form a stack: a sale lies between two heights, and it
    keeps the units below the lowest height that the stack falls to afterwards.
    Lines move only once, to where a customer's lines of one product lie together.
    There they are sorted by time to find repeated ones, and all that follows but
    the look at later heights uses that order.
    """
    pair = ["CustomerID", "StockCode"]
    lines = sales_and_returns(raw, (*pair, "InvoiceDate", "InvoiceNo"), pair).select(*STAGING_COLUMNS, "returned")
    at_once = W.partitionBy(*pair, "InvoiceDate")
    # Lines of one time are peers in these two, so each sees them all.
    forward, backward = (W.partitionBy(*pair).orderBy(o) for o in (F.col("InvoiceDate"), F.col("InvoiceDate").desc()))
    sold = F.when(F.col("returned"), 0).otherwise(F.col("Quantity"))
    change = F.when(F.col("returned"), -F.col("Quantity")).otherwise(F.col("Quantity"))
    up_to_invoice = at_once.orderBy(F.col("InvoiceNo").asc_nulls_first())
    balance = lines.withColumns(
        {"balance": F.sum(change).over(forward), "sold": F.sum(sold).over(at_once), "below": F.sum(sold).over(up_to_invoice) - sold}
    ).withColumn("earlier", F.col("balance") - F.sum(change).over(at_once))

    def height(of: str) -> Column:
        # Returns that find no purchase would take the balance below the empty stack.
        return F.col(of) - F.least(F.lit(0), F.min(of).over(forward))

    heights = balance.withColumns({"height": height("balance"), "base": height("earlier")})
    kept = F.min("height").over(backward) - F.col("base")
    sales = heights.withColumn("kept", kept).where(~F.col("returned"))
    left = F.greatest(F.lit(0), F.least(F.col("Quantity"), F.col("kept") - F.col("below")))
    settled = sales.withColumn(
        "net_units", F.when(F.col("kept") >= F.col("sold"), F.col("Quantity")).otherwise(left).cast("bigint")
    )
    return settled.select(
        *STAGING_COLUMNS,
        (F.col("Quantity") - F.col("net_units")).alias("returned_units"),
        "net_units",
        (F.col("net_units") * F.col("UnitPrice")).try_cast("decimal(18,4)").alias("net_total"),
    )


def revenue_drivers(staging: DataFrame, days: int = 365) -> DataFrame:
    """Each product's part in the change of revenue between the last ``days`` days and as many before.

    For products sold in both periods the change is split: ``volume_effect`` is what
    the change in units was worth at the earlier average price, ``price_effect`` the rest.
    """
    newest = staging.agg(F.max("InvoiceDate").alias("newest")).first()["newest"] or dt.datetime.min + dt.timedelta(2 * days)
    middle, start = (ntz_literal(newest - dt.timedelta(days=n * days)) for n in (1, 2))
    now = F.col("InvoiceDate") > middle

    def total(column: str, chosen: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col(column))), F.lit(0)).cast(kind)

    sums = staging.where(F.col("InvoiceDate") > start).groupBy("StockCode").agg(
        F.when(F.bool_and(now), "new").when(F.bool_or(now), "kept").otherwise("lost").alias("kind"),
        total("Quantity", ~now, "bigint").alias("units_before"),
        total("Quantity", now, "bigint").alias("units_now"),
        total("line_total", ~now, "decimal(28,4)").alias("revenue_before"),
        total("line_total", now, "decimal(28,4)").alias("revenue_now"),
    )
    change = (F.col("revenue_now") - F.col("revenue_before")).cast("decimal(28,4)")
    # Whole numbers of ten-thousandths, because dividing decimals would round twice.
    units = (F.col("units_now") - F.col("units_before")).cast("decimal(20,0)")
    worth = (F.abs(units) * (F.col("revenue_before") * 10000).cast("decimal(32,0)")).cast("decimal(38,0)")
    halves = F.col("units_before").cast("decimal(20,0)") * 2
    doubled = (worth * 2 + F.col("units_before")).cast("decimal(38,0)")
    effect = F.signum(units).cast("decimal(1,0)") * (F.try_divide(doubled - doubled % F.nullif(halves, F.lit(0)), halves) / 10000)
    volume = F.when(F.col("kind") == "kept", F.coalesce(effect.cast("decimal(28,4)"), F.lit(0)).cast("decimal(28,4)"))
    return sums.select("*", change.alias("change"), volume.alias("volume_effect")).withColumn(
        "price_effect", (F.col("change") - F.col("volume_effect")).cast("decimal(28,4)")
    )


def product_pareto(staging: DataFrame, core_percent: int = 80) -> DataFrame:
    """Products by revenue with running totals; ``core`` marks those that bring in the first ``core_percent`` percent.

    Products are sorted across partitions. Each partition ranks its own, starting
    from the count and revenue of the partitions before it.
    """
    ensure_checkpoint_dir(staging.sparkSession)
    order = [F.col("revenue").desc(), F.col("StockCode").asc_nulls_first()]
    revenue = staging.groupBy("StockCode").agg(F.sum("line_total").cast("decimal(28,4)").alias("revenue"))
    # Stored, so that the rows of a partition stay the same however often it is read.
    ranges = revenue.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    before, everything = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    starts = ranges.groupBy("range").agg(F.count("*").alias("n"), F.sum("revenue").alias("sum")).select(
        "range",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("products_before"),
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("revenue_before"),
        F.sum("n").over(everything).alias("products"),
        F.sum("sum").over(everything).alias("total"),
    )
    own = W.partitionBy("range").orderBy(*order)
    ranked = ranges.join(starts, "range").select(
        "StockCode",
        "revenue",
        (F.col("products_before") + F.row_number().over(own)).alias("position"),
        (F.col("revenue_before") + F.sum("revenue").over(own.rowsBetween(W.unboundedPreceding, 0)))
        .cast("decimal(28,4)").alias("cumulative_revenue"),
        "products",
        F.col("total").cast("decimal(28,4)").alias("total"),
    )
    earns = F.col("total") > 0
    earlier = F.col("cumulative_revenue") - F.col("revenue")
    return ranked.select(
        "StockCode",
        "revenue",
        "position",
        "cumulative_revenue",
        F.when(earns, F.col("cumulative_revenue").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        (F.col("position") / F.col("products")).alias("product_share"),
        (earns & (earlier * 100 < F.col("total") * core_percent)).alias("core"),
    )


def bought_together(staging: DataFrame, min_baskets: int = 2, per_thousand: int = 1) -> DataFrame:
    """Pairs of products on the same invoices, with confidence both ways and lift.

    A pair counts from ``min_baskets`` invoices and ``per_thousand`` thousandths of
    all invoices on. Both its products must reach that too, so only those are
    paired; how many there are is bounded by the average invoice's length, not
    by the number of invoices or products.
    """
    ensure_checkpoint_dir(staging.sparkSession)
    named = staging.where(F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull())
    items = named.select("InvoiceNo", "StockCode").distinct().checkpoint()
    invoices = items.select("InvoiceNo").distinct().count()

    def frequent(column: str) -> Column:
        return (F.col(column) >= min_baskets) & (F.col(column) * 1000 >= invoices * per_thousand)

    products = items.groupBy("StockCode").agg(F.count("*").alias("n")).where(frequent("n"))
    baskets = items.join(products.select("StockCode"), "StockCode", "left_semi").groupBy("InvoiceNo").agg(
        F.array_sort(F.collect_list("StockCode")).alias("codes")
    )
    firsts = baskets.select("codes", F.posexplode("codes").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")).where(frequent("baskets"))
    a, b = (products.select(F.col("StockCode").alias(f"product_{x}"), F.col("n").alias(f"baskets_{x}")) for x in "ab")
    lift = F.col("baskets") * F.lit(float(invoices)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.join(a, "product_a").join(b, "product_b").select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        (F.col("baskets") / F.col("baskets_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("baskets_b")).alias("confidence_ba"),
        lift.alias("lift"),
    )


def forecast_demand(staging: DataFrame, months: int = 3) -> DataFrame:
    """Each product's units in the next ``months`` months, and the same forecast made for the last known ones.

    A product is expected to sell as in the twelve months before the forecast,
    spread over the year half evenly and half like all products' sales were. Forecasts
    for known months use only earlier lines, so ``actual_units`` shows how good they are.
    """
    month = F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1
    units = F.greatest(F.sum("Quantity"), F.lit(0)).alias("units")
    monthly = staging.groupBy("StockCode", month.alias("month")).agg(units)
    newest = staging.agg(F.max(month)).first()[0] or 0
    # At most one row per month of the last years comes to the driver.
    recent = monthly.where(F.col("month") > newest - 12 - months).groupBy("month").agg(F.sum("units").alias("units"))
    totals = {r["month"]: float(r["units"]) for r in recent.collect()}

    def sold(first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month").between(first, last), F.col("units"))), F.lit(0)).cast("bigint")

    starts = (newest - months + 1, newest + 1)
    year_before = [sold(start - 12, start - 1).alias(f"year_{start}") for start in starts]
    actual = [sold(m, m).alias(f"month_{m}") for m in range(starts[0], starts[1])]
    products = monthly.groupBy("StockCode").agg(*year_before, *actual)
    rows = []
    for start in starts:
        total = sum(totals.get(m, 0.0) for m in range(start - 12, start))
        for target in range(start, start + months):
            season = totals.get(target - 12, 0.0) / total if total else 0.0
            rows.append(F.struct(
                F.lit(f"{target // 12:04d}-{target % 12 + 1:02d}").alias("year_month"),
                (F.col(f"year_{start}") * F.lit((season + 1 / 12) / 2)).alias("forecast_units"),
                (F.col(f"month_{target}") if target <= newest else F.lit(None).cast("bigint")).alias("actual_units"),
            ))
    return products.select("StockCode", F.inline(F.array(*rows)))
