"""Queries without a SQL statement, checked against brute force or their stated accuracy."""

from __future__ import annotations

import csv
import io
import math

import duckdb
import pytest

from salesmart.plans import monitoring, reports
from salesmart.plans.tables import table_path
from salesmart.schema import EXPECTED_COLUMNS, MISSING_TOKENS

NUMERIC = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def landed(tables_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT path, source_id, content FROM '{table_path(tables_dir, 'landed_files')}'").fetchall()


def python_profile(text: str):
    import re

    records = list(csv.reader(io.StringIO(text, newline="")))
    header, body = records[0], [r for r in records[1:] if r]
    keep = [i for i, n in enumerate(header) if n != "index"]
    dtypes = []
    for i in keep:
        values = [r[i] if i < len(r) else "" for r in body]
        missing = [v in MISSING_TOKENS for v in values]
        present = [v for v, m in zip(values, missing) if not m]
        if not any(missing) and all(re.match(r"^\s*[+-]?[0-9]+\s*$", v) for v in values):
            dtypes.append("bigint")
        elif all(re.match(NUMERIC, v) for v in present):
            dtypes.append("double")
        else:
            dtypes.append("string")
    return [header[i] for i in keep], dtypes, len(body)


def test_profile_matches_a_python_csv_reading(spark, sf001):
    got = {r["path"]: r for r in monitoring.profile_source(spark, sf001).collect()}
    files = landed(sf001)
    assert len(got) == len(files)
    for path, _, content in files:
        columns, dtypes, n = python_profile(bytes(content).decode("utf-8"))
        assert list(got[path]["columns"]) == columns
        assert list(got[path]["dtypes"]) == dtypes
        assert got[path]["raw_rows"] == n


def test_drift_matches_a_python_csv_reading(spark, sf001):
    got = {r["path"]: r for r in monitoring.detect_schema_drift(spark, sf001).collect()}
    for path, _, content in landed(sf001):
        header = [n for n in next(csv.reader(io.StringIO(bytes(content).decode("utf-8")))) if n != "index"]
        assert list(got[path]["columns"]) == header
        assert got[path]["drift"] == (header != list(EXPECTED_COLUMNS))
        assert list(got[path]["missing"]) == [c for c in EXPECTED_COLUMNS if c not in header]
        assert list(got[path]["extra"]) == [c for c in header if c not in EXPECTED_COLUMNS]


def test_sketch_percentiles_stay_within_one_percent_of_rank(spark, sf001):
    row = reports.invoice_percentiles_approx(spark, sf001).first()
    con = duckdb.connect()
    values = sorted(
        float(v)
        for (v,) in con.execute(
            f"SELECT sum(line_total) FROM '{table_path(sf001, 'staged_lines')}' WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo"
        ).fetchall()
    )
    n = len(values)
    assert row["invoices"] == n
    for p, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.95, row["p95"])):
        lo = values[max(1, math.floor((p - 0.01) * n)) - 1]
        hi = values[min(n, math.ceil((p + 0.01) * n)) - 1]
        assert lo <= got <= hi, (p, lo, got, hi)


def test_sketch_scores_agree_with_exact_scores(spark, sf001):
    exact = {r["CustomerID"]: r["rfm_segment"] for r in reports.rfm_segments(spark, sf001).collect()}
    approx = {r["CustomerID"]: r["rfm_segment"] for r in reports.rfm_segments_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    agree = sum(exact[k] == approx[k] for k in exact) / len(exact)
    assert agree >= 0.9


@pytest.mark.parametrize("checks", [2])
def test_second_watch_check_finds_nothing_to_load(spark, sf0001, checks):
    out = monitoring.watch_refresh(spark, sf0001, checks=checks).collect()
    second = [r for r in out if r["check"] == 2]
    first = {r["source_id"]: r["action"] for r in out if r["check"] == 1}
    for r in second:
        if first[r["source_id"]] == "schema_alert":
            assert r["action"] == "schema_alert"
        else:
            assert (r["action"], r["mode"], r["changed"]) == ("noop", "noop", False)
