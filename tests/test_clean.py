"""Cleaning raw invoice lines: parsing, coercion, validity, totals and keep-first."""

from __future__ import annotations

import datetime as dt
import decimal

from salesmart.operators import clean
from salesmart.plans import cleaning
from salesmart.schema import STAGING_COLUMNS
from salesmart.sources.raw import read_raw_csv

from .plans import physical_plan
from .rows import raw


def staged(spark, rows):
    return [r.asDict() for r in clean.clean_sales(raw(spark, rows)).orderBy("InvoiceNo").collect()]


def test_staged_columns_are_typed_and_trimmed(spark):
    bowl = ("70001", "21034", "  BOWL\u00a0", "12.0", "9/3/2023 7:45:30", "0.0815", "4711.0", "Norway ")
    (row,) = staged(spark, [bowl])
    assert tuple(row.values()) == (
        "70001", "21034", "BOWL", 12, dt.datetime(2023, 3, 9, 7, 45, 30), decimal.Decimal("0.0815"), 4711, "Norway",
        decimal.Decimal("0.9780"),
    )


def test_typed_input_cleans_the_same(spark):
    typed = spark.createDataFrame(
        [("f", 2, "A1", "S1", "x", 2, "01/12/2010 08:26", 2.5, 1.0, "UK")],
        "src_file string, src_line bigint, InvoiceNo string, StockCode string, Description string, Quantity bigint, "
        "InvoiceDate string, UnitPrice double, CustomerID double, Country string",
    )
    row = clean.clean_sales(typed).first()
    assert (row["Quantity"], row["UnitPrice"], row["CustomerID"]) == (2, decimal.Decimal("2.5000"), 1)


def test_each_fault_drops_its_line(spark):
    good = dict(InvoiceNo="70002", StockCode="21034", Description=None, Quantity="3", InvoiceDate="09/03/2023 07:45",
                UnitPrice="4", CustomerID="4711", Country="Norway")
    faults = dict(Quantity="-3", InvoiceDate="30/02/2023 07:45", UnitPrice="0.0", CustomerID="unknown")
    lines = [{**good, "StockCode": column, column: value} for column, value in faults.items()]
    assert [r["StockCode"] for r in staged(spark, [tuple(line.values()) for line in (*lines, good)])] == ["21034"]


def test_blank_lines_are_dropped_before_the_shuffle(spark, scratch):
    rows = [(None,) * 8] * 50 + [("70003", "21034", "BOWL", "1", "09/03/2023 07:45", "4", "4711", "Norway")]
    raw(spark, rows).write.parquet(scratch, mode="append")
    plan = physical_plan(clean.clean_sales(spark.read.parquet(scratch)))
    # Plans are read from the bottom up: lines are selected below the exchange of the keep-first window.
    assert plan.index("Window") < plan.index("hashpartitioning(InvoiceNo") < plan.index("Generate inline")


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "InvoiceDate string")
    return [r[0] for r in clean.parse_invoice_dates(df).collect()]


def test_day_first_dates(spark):
    got = parse(
        spark,
        [
            "1/2/2010 8:26",
            "12/13/2010 8:26",
            "31/02/2023 10:00",
            "00/00/0000 00:00",
            "2023",
            "16/01/2023 11:31:07",
            "2021-12-02 11:09:00",
            "2021-12-02T11:09:00",
            "05/03/2023",
            "1/1/2023 24:00",
            None,
            "",
        ],
    )
    assert got == [
        dt.datetime(2010, 2, 1, 8, 26),
        None,
        None,
        None,
        None,
        dt.datetime(2023, 1, 16, 11, 31, 7),
        dt.datetime(2021, 12, 2, 11, 9),
        dt.datetime(2021, 12, 2, 11, 9),
        dt.datetime(2023, 3, 5),
        None,
        None,
        None,
    ]


def test_dates_ignore_the_session_time_zone(spark):
    # 26 March 2023 01:30 does not exist in London; a zone-less parse keeps it.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        assert parse(spark, ["26/03/2023 01:30"]) == [dt.datetime(2023, 3, 26, 1, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unicode_white_space_is_stripped_and_idempotent(spark):
    df = spark.createDataFrame([("\t MUG  CUP　 ", None)], "Description string, Country string")
    once = clean.normalize_text(df)
    row = once.first()
    assert (row["Description"], row["Country"]) == ("MUG  CUP", "")
    assert clean.normalize_text(once).first() == row


def test_numbers(spark):
    df = spark.createDataFrame(
        [
            ("2.7", "0", "17850.0"),
            ("0.5", "NaN", None),
            ("x", "0.001", "17850.5"),
            ("-3", "1,25", "unknown"),
            ("1O", "0.00004", " 12 "),
            (None, "0.00005", "1e3"),
        ],
        "Quantity string, UnitPrice string, CustomerID string",
    )
    rows = [tuple(r) for r in clean.coerce_numbers(df).collect()]
    assert rows == [
        (2, decimal.Decimal("0.0000"), 17850),
        (0, None, None),
        (0, decimal.Decimal("0.0010"), None),
        (-3, None, None),
        (0, decimal.Decimal("0.0000"), 12),
        (0, decimal.Decimal("0.0001"), 1000),
    ]


def test_price_and_customer_rules(spark):
    base = ("I1", "S", "d", "1", "01/01/2020 10:00")
    rows = [
        base + ("0", "1.0", "UK"),
        base[:1] + ("S2",) + base[2:] + ("NaN", "1.0", "UK"),
        base[:1] + ("S3",) + base[2:] + ("0.001", "1.0", "UK"),
        base[:1] + ("S4",) + base[2:] + ("1.0", None, "UK"),
    ]
    kept = clean.clean_sales(raw(spark, rows))
    assert sorted(r["StockCode"] for r in kept.collect()) == ["S3"]
    keep_missing = clean.clean_sales(raw(spark, rows), anonymous=True)
    assert sorted((r["StockCode"], r["CustomerID"]) for r in keep_missing.collect()) == [("S3", 1), ("S4", None)]


def test_first_valid_line_wins(spark):
    line = ("I1", "S1", "d", None, "01/01/2020 10:00", "1.0", "7.0", "UK")
    rows = [line[:3] + (q,) + line[4:] for q in ("0", "2", "5")]
    out = clean.clean_sales(raw(spark, rows)).collect()
    assert [r["Quantity"] for r in out] == [2]


def test_null_keys_are_equal_when_deduplicating(spark):
    rows = [(None, "S1", "d", q, "01/01/2020 10:00", "1.0", "7.0", "UK") for q in ("3", "4")]
    out = clean.clean_sales(raw(spark, rows)).collect()
    assert [r["Quantity"] for r in out] == [3]


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from salesmart.plans.tables import raw_lines

    lines = raw_lines(spark, sf0001)
    a = sorted(map(tuple, clean.clean_sales(lines.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, clean.clean_sales(lines.repartition(13, "Country")).collect()), key=repr)
    assert a == b


def test_missing_column_is_rejected(spark):
    import pytest

    df = raw(spark, [("A", "S", "d", "1", "01/01/2020 10:00", "1", "1", "UK")]).drop("Country")
    with pytest.raises(ValueError):
        clean.clean_sales(df)


def test_csv_landing_with_index_quotes_and_order(spark, scratch):
    path = f"{scratch}/lines.csv"
    lines = ["index,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"]
    lines.append('0,I1,S1,"MUG, ""BIG""",1,01/01/2020 10:00,1.0,7.0,UK')
    lines.append("1,I2,S2,NA,1,01/01/2020 10:00,1.0,7.0,UK")
    # Many repeats of one key with rising quantities: the first in the file must win.
    for i in range(2000):
        lines.append(f"{i + 2},I3,S3,d,{i + 1},01/01/2020 10:00,1.0,7.0,UK")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    df = read_raw_csv(spark, path, block_bytes=4096)
    assert "index" not in df.columns
    assert df.rdd.getNumPartitions() > 1
    out = {r["InvoiceNo"]: r for r in clean.clean_sales(df).collect()}
    assert out["I1"]["Description"] == 'MUG, "BIG"'
    assert out["I2"]["Description"] == ""
    assert out["I3"]["Quantity"] == 1
    assert list(clean.clean_sales(df).columns) == list(STAGING_COLUMNS)


def test_clean_plan_has_no_python_and_one_exchange(spark, sf0001, scratch):
    from salesmart.plans.tables import raw_lines
    from salesmart.sources.raw import read_raw_table

    # A landing spread over several files, as at scale: the only shuffle is the keep-first one.
    raw_lines(spark, sf0001).repartition(8).write.parquet(f"{scratch}/raw")
    lines = read_raw_table(spark, f"{scratch}/raw")
    plan = physical_plan(clean.clean_sales(lines))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(InvoiceNo" in plan


def test_single_task_input_is_spread_before_parsing(spark, sf0001):
    from salesmart.plans.tables import raw_lines

    lines = raw_lines(spark, sf0001).coalesce(1)
    plan = physical_plan(clean.clean_sales(lines))
    assert "Exchange hashpartitioning(src_file" in plan


def test_csv_landing_matches_columns_by_name_and_rejects_renamed_ones(spark, scratch):
    import pytest

    reordered = f"{scratch}/reordered.csv"
    with open(reordered, "w") as f:
        f.write("StockCode,InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        f.write("S1,I1,MUG,2,01/01/2020 10:00,1.5,7.0,UK\n")
    row = clean.clean_sales(read_raw_csv(spark, reordered)).first()
    assert (row["InvoiceNo"], row["StockCode"], row["Quantity"]) == ("I1", "S1", 2)

    renamed = f"{scratch}/renamed.csv"
    with open(renamed, "w") as f:
        f.write("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n")
        f.write("I1,S1,MUG,2,01/01/2020 10:00,1.5,7.0,UK\n")
    with pytest.raises(ValueError):
        read_raw_csv(spark, renamed)


def test_absurd_quantity_does_not_fail_the_load(spark):
    rows = [("I1", "S1", "d", "1e15", "01/01/2020 10:00", "99999.5", "7.0", "UK"), ("I2", "S1", "d", "2", "01/01/2020 10:00", "1", "7.0", "UK")]
    out = {r["InvoiceNo"]: r["line_total"] for r in clean.clean_sales(raw(spark, rows)).collect()}
    assert out["I2"] == decimal.Decimal("2.0000") and out["I1"] is None


def landed(spark, folder):
    """A table of made-up lines: one valid and repeated, one without a customer."""
    good = ("70004", "21034", "BOWL", "3", "09/03/2023 07:45", "1.25", "4711", "Norway")
    lines = [good, good, (*good[:6], None, "Norway")]
    raw(spark, lines, tokens=False).write.parquet(f"{folder}/invoice_lines_raw.parquet")
    return folder


def test_valid_lines_of_a_table_keep_repeats(spark, scratch):
    lines = cleaning.filter_valid_lines(spark, landed(spark, scratch)).orderBy("src_line").collect()
    assert [(r["src_line"], r["Quantity"], r["UnitPrice"]) for r in lines] == [(n, 3, decimal.Decimal("1.2500")) for n in (2, 3)]


def test_totals_of_a_table_are_exact(spark, scratch):
    totals = cleaning.add_line_total(spark, landed(spark, scratch)).collect()
    assert [r["line_total"] for r in totals] == [decimal.Decimal("3.7500")] * 2
