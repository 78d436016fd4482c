"""Cleaning raw invoice lines into typed, valid, deduplicated staging rows.

The steps run in a fixed order: parse dates, normalise text, coerce numbers,
keep valid lines, add the line total, then keep the first line per natural
key in source order. Validity comes before deduplication, so an invalid
earlier line never hides a valid later one. Every step is a projection or a
filter except the last, which is the only shuffle (hash-partitioned on the
natural key without the product, so that an invoice's lines stay together).

Invalid lines are dropped before the shuffle, so blank ones, which all share
an empty key, never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import numbers
from salesmart.functions.dates import parse_invoice_date
from salesmart.functions.text import normalize_label
from salesmart.schema import EXPECTED_COLUMNS, INVOICE_KEY, NATURAL_KEY, STAGING_COLUMNS
from salesmart.sources.raw import require_columns


def parse_invoice_dates(df: DataFrame) -> DataFrame:
    """Replace InvoiceDate text by a zone-less timestamp; text that does not parse becomes null."""
    return df.withColumn("InvoiceDate", parse_invoice_date(F.col("InvoiceDate")))


def normalize_text(df: DataFrame) -> DataFrame:
    """Null Description and Country become ''; surrounding Unicode white space is stripped."""
    return df.withColumns({c: normalize_label(F.col(c)) for c in ("Description", "Country")})


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Quantity truncated (junk 0), UnitPrice to four places (junk null), CustomerID whole or null."""
    return df.withColumns(
        {
            "Quantity": numbers.quantity(F.col("Quantity")),
            "UnitPrice": numbers.unit_price(F.col("UnitPrice")),
            "CustomerID": numbers.customer_id(F.col("CustomerID")),
        }
    )


def valid_line(anonymous: bool = False) -> Column:
    """At least one unit, a price above 0, a date and, unless ``anonymous`` lines count too, a customer."""
    known = "" if anonymous else " and CustomerID is not null"
    return F.expr(f"coalesce(Quantity >= 1 and UnitPrice > 0, false) and InvoiceDate is not null{known}")


def filter_valid_lines(df: DataFrame, anonymous: bool = False) -> DataFrame:
    """Keep the lines that ``valid_line`` accepts.

    The selection is an ``inline`` of a one-element array for a valid line
    and of null otherwise. A plain filter would be pushed below the parsing
    projection that produced these columns, with the parsing expressions
    substituted into it, and every line would be parsed a second time.
    """
    keep = F.when(valid_line(anonymous), F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.inline(keep))


def add_line_total(df: DataFrame) -> DataFrame:
    """line_total = Quantity × UnitPrice, exact in decimal(18,4), not rounded to cents.

    A product beyond decimal(18,4) (an absurd quantity) becomes null instead of
    failing the whole load.
    """
    return df.withColumn("line_total", (F.col("Quantity") * F.col("UnitPrice")).try_cast("decimal(18,4)"))


def keep_first(df: DataFrame, key=NATURAL_KEY, order=("src_file", "src_line"), together=INVOICE_KEY) -> DataFrame:
    """One row per key (nulls equal), the first by ``order``; ``order`` columns are kept.

    ``key`` holds the natural key. Rows are dealt out by invoice before they are
    sorted: otherwise each task would first sort all that it reads, however much.
    Lines of one invoice are much alike, so they also take less room together.
    A later step that needs lines together by other columns of the key, and sorted
    by the key, is spared moving and sorting them again if ``together`` names those.
    """
    df = df.repartition(*together)
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep the first valid line per natural key in ascending (src_file, src_line)."""
    return keep_first(df)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input is read by fewer tasks than that.

    A single Parquet row group or an unsplittable file is scanned by one task;
    parsing is the expensive per-row work, so it pays to redistribute first.
    Inputs that already arrive in enough partitions are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        # Hash on the source position: deterministic on retry without the
        # sort a round-robin repartition needs.
        return df.repartition(cores, "src_file", "src_line")
    return df


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with dates parsed, text normalised and numbers coerced (no filtering)."""
    require_columns(raw, EXPECTED_COLUMNS)
    # Typed input (numbers already parsed) is read as its text form.
    df = spread(raw).select("src_file", "src_line", *[F.col(c).cast("string").alias(c) for c in EXPECTED_COLUMNS])
    return df.transform(parse_invoice_dates).transform(normalize_text).transform(coerce_numbers)


def first_valid_lines(raw: DataFrame, anonymous: bool = False) -> DataFrame:
    """The first valid line per natural key in source order, with its position and total."""
    return add_line_total(keep_first(filter_valid_lines(parsed_lines(raw), anonymous)))


def clean_sales(raw: DataFrame, anonymous: bool = False) -> DataFrame:
    """Raw text lines to staging rows: the 9 staging columns, one row per natural key.

    With ``anonymous``, lines without a customer are kept.
    """
    return first_valid_lines(raw, anonymous).select(*STAGING_COLUMNS)
