"""CSV folders whose files differ in header, and tables that lack a column."""

from __future__ import annotations

import os

import pytest

from salesmart.operators.monitor import profile_source
from salesmart.plans.loads import load_csv_files, read_export, write_export
from salesmart.schema import RAW_SCHEMA
from salesmart.sources.raw import read_raw_csv, read_raw_table

PLAIN = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
# Made-up invoice lines.
FIELDS = {"InvoiceNo": "10000001", "StockCode": "20001", "Description": "MUG", "Quantity": "2",
          "InvoiceDate": "01/02/2023 08:05", "UnitPrice": "1.5", "CustomerID": "7.0", "Country": "France"}


def _write(folder: str, name: str, header: list[str], fields: dict[str, str]) -> None:
    with open(os.path.join(folder, name), "w") as file:
        file.write(",".join(header) + "\n" + ",".join(fields[c] for c in header) + "\n")


def test_columns_match_by_name_in_every_file(spark, scratch):
    names = PLAIN.split(",")
    _write(scratch, "a.csv", names, FIELDS)
    _write(scratch, "b c.csv", ["index", *names], FIELDS | {"index": "0", "InvoiceNo": "10000002"})
    _write(scratch, "d.csv", names[::-1], FIELDS | {"InvoiceNo": "10000003"})
    rows = {r["InvoiceNo"]: r for r in read_raw_csv(spark, scratch).collect()}
    assert sorted(rows) == ["10000001", "10000002", "10000003"]
    assert all(r["StockCode"] == "20001" and r["Country"] == "France" for r in rows.values())


def test_a_table_without_an_expected_column_is_rejected(spark, scratch):
    path = f"{scratch}/raw"
    spark.createDataFrame([], RAW_SCHEMA).drop("CustomerID").write.parquet(path)
    with pytest.raises(ValueError, match="CustomerID"):
        read_raw_table(spark, path)


def test_csv_export_keeps_outer_spaces(spark, scratch):
    df = spark.createDataFrame([("  MUG  ", 1), ("MUG", 2), ("", 3), (None, 4)], "name string, n long")
    write_export(df, f"{scratch}/csv", "csv")
    assert sorted(read_export(spark, f"{scratch}/csv", "csv", df.schema).collect(), key=lambda r: r["n"]) == df.collect()
