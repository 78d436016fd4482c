"""Column names, types and keys shared by every job.

Invoice lines arrive as text (``RAW_SCHEMA``), are cleaned into typed staging
rows (``STAGING_SCHEMA``) and summarised into marts. The natural key of a line
is ``NATURAL_KEY``; nulls in it compare equal everywhere in this library.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business columns of a landed invoice file, in their expected order.
EXPECTED_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Position columns carried from the landing: the file and the 1-based line in it.
SOURCE_ORDER = ("src_file", "src_line")

# A leading column some exporters add; it never reaches staging.
INDEX_COLUMN = "index"

NATURAL_KEY = ("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate")

# What the lines of one invoice share of it.
INVOICE_KEY = ("InvoiceNo", "CustomerID", "InvoiceDate")

STAGING_COLUMNS = EXPECTED_COLUMNS + ("line_total",)

MONEY = T.DecimalType(18, 4)

RAW_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXPECTED_COLUMNS]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("line_total", MONEY),
    ]
)

# Values that mean "missing" in a landed CSV field. Matching is exact and
# case-sensitive; these are the default missing-value tokens of the pandas
# CSV reader, which the landing files were written against.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MART_NAMES = (
    "mart_sales_monthly",
    "mart_product_summary",
    "mart_country_summary",
    "mart_customer_summary",
)

EXPORT_FORMATS = ("csv", "json", "parquet")

SOURCE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)

SCHEMA_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("dtypes_json", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("high_water", T.TimestampNTZType()),
        # An incremental load takes only lines later than this.
        T.StructField("cutoff", T.TimestampNTZType()),
    ]
)

ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

LOG_SCHEMAS = {
    "source_log": SOURCE_LOG_SCHEMA,
    "schema_log": SCHEMA_LOG_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "alert_log": ALERT_LOG_SCHEMA,
}
