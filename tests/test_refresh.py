"""Refresh decisions and their logged effects, check after check, on built landing contents."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from salesmart.operators import history, monitor
from salesmart.plans.refresh import refresh
from salesmart.sources.staging import read_stored_staging

# Landed file contents below are made up for the tests.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
LINE = "{inv},S{n},MUG,1,0{d}/01/2020 10:00,1.5,7.0,UK"


def content(n_lines: int, header: str = HEADER) -> bytes:
    lines = [header] + [LINE.format(inv=100 + i, n=i, d=1 + i % 9) for i in range(n_lines)]
    return ("\n".join(lines) + "\n").encode()


class Landing:
    def __init__(self, spark, allow_incremental=True):
        self.spark = spark
        self.files = {}
        self.allow = allow_incremental

    def sources(self):
        rows = [("s1", "ds", "f.csv", "landing/s1/f.csv", self.allow, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))]
        return self.spark.createDataFrame(
            rows, "source_id string, dataset string, filename string, landing_path string, allow_incremental boolean, registered_at timestamp"
        )

    def listing(self):
        rows = [(p, "s1", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), c) for p, c in self.files.items()]
        return self.spark.createDataFrame(rows, "path string, source_id string, modification_time timestamp, content binary")


def check(wh, landing, **kw):
    return [tuple(r) for r in refresh(wh, landing.sources(), landing.listing(), **kw).collect()]


def active_kinds(wh):
    return sorted(r["kind"] for r in history.active_alerts(wh.log("alert_log")).collect())


def staged_count(wh):
    return read_stored_staging(wh.spark, wh.staging_paths("s1")).count()


def test_profile_and_fingerprint_of_built_contents(spark):
    import hashlib

    text = "index,a,b,c,InvoiceDate\n0,1,1.5,x,01/02/2020 10:00\n1,2,NA,y,bad\n"
    listing = spark.createDataFrame([("p", "s", text.encode())], "path string, source_id string, content binary")
    prof = monitor.profile_source(listing).first()
    assert list(prof["columns"]) == ["a", "b", "c", "InvoiceDate"]
    assert list(prof["dtypes"]) == ["bigint", "double", "string", "string"]
    assert prof["raw_rows"] == 2 and prof["max_date"] == dt.datetime(2020, 2, 1, 10, 0)
    fp = monitor.fingerprint_files(listing).first()
    assert fp["sha256"] == hashlib.sha256(text.encode()).hexdigest() and fp["size_bytes"] == len(text.encode())


def test_stored_files_hash_whole(spark, scratch):
    import hashlib

    path = f"{scratch}/big.bin"
    data = bytes(range(256)) * 20_000
    with open(path, "wb") as f:
        f.write(data)
    out = monitor.fingerprint_stored_files(spark.createDataFrame([(f"file://{path}",)], "path string")).first()
    assert out["sha256"] == hashlib.sha256(data).hexdigest() and out["size_bytes"] == len(data)


def test_schema_drift_lists_missing_and_extra(spark):
    files = [
        ("a", HEADER + "\n"),
        ("b", HEADER.replace("InvoiceNo,StockCode", "StockCode,InvoiceNo") + "\n"),
        ("c", "index," + HEADER.replace("UnitPrice", "Price") + ",Channel\n"),
        ("d", '"InvoiceNo","StockCode","Description","Quantity","InvoiceDate","UnitPrice","CustomerID","Country"\n'),
    ]
    listing = spark.createDataFrame([(p, "s", t.encode()) for p, t in files], "path string, source_id string, content binary")
    out = {r["path"]: r for r in monitor.detect_schema_drift(listing).collect()}
    assert not out["a"]["drift"] and out["a"]["message"] is None
    assert out["b"]["drift"] and list(out["b"]["missing"]) == [] and list(out["b"]["extra"]) == []
    assert out["b"]["message"].startswith("Schema changed. Expected ['InvoiceNo', 'StockCode', 'Description'")
    assert out["b"]["message"].endswith("but got ['StockCode', 'InvoiceNo', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country']")
    assert list(out["c"]["missing"]) == ["UnitPrice"] and list(out["c"]["extra"]) == ["Price", "Channel"]
    assert "index" not in list(out["c"]["columns"])
    assert not out["d"]["drift"]


def test_short_records_and_missing_columns_read_as_missing(spark):
    from salesmart.sources.raw import lines_from_listing

    text = "InvoiceNo,StockCode,Description\nI1,S1\nI2,S2,MUG\n"
    listing = spark.createDataFrame([("p", "s", text.encode())], "path string, source_id string, content binary")
    prof = monitor.profile_source(listing).first()
    assert list(prof["dtypes"]) == ["string", "string", "string"] and prof["raw_rows"] == 2
    lines = {r["InvoiceNo"]: r for r in lines_from_listing(listing).collect()}
    assert lines["I1"]["Description"] is None and lines["I2"]["Description"] == "MUG"
    assert lines["I1"]["Quantity"] is None and lines["I1"]["src_line"] == 2
