"""Weekday-by-hour matrix, shares and windows; local-time display of ISO texts."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.functions.localtime import local_compact, local_long, parse_utc_iso
from salesmart.operators import rhythm

TIMED = "InvoiceDate timestamp_ntz, line_total double"


def timed(spark, rows):
    return spark.createDataFrame(rows, TIMED)


def test_empty_in_empty_out(spark):
    assert rhythm.weekday_hour_revenue(timed(spark, [])).count() == 0


def test_weekday_order_cells_and_24_columns(spark):
    df = timed(
        spark,
        [
            (dt.datetime(2024, 1, 1, 10), 100.0),
            (dt.datetime(2024, 1, 1, 11), 50.0),
            (dt.datetime(2024, 1, 2, 10), 25.0),
        ],
    )
    out = rhythm.weekday_hour_revenue(df).orderBy("weekday_num").collect()
    assert [r["weekday"] for r in out] == ["Mon", "Tue"]
    assert [r["weekday_num"] for r in out] == [1, 2]
    assert len(out[0]) == 26
    assert float(out[0]["h10"]) == 100 and float(out[0]["h11"]) == 50 and float(out[1]["h10"]) == 25
    assert float(out[0]["h09"]) == 0


def test_missing_column_raises(spark):
    with pytest.raises(ValueError):
        rhythm.weekday_hour_revenue(spark.createDataFrame([(1.0,)], "line_total double"))


def test_shares_total_100(spark):
    df = timed(spark, [(dt.datetime(2024, 1, 1, 10), 100.0), (dt.datetime(2024, 1, 1, 11), 50.0)])
    share = rhythm.weekday_hour_share(rhythm.weekday_hour_revenue(df)).collect()
    assert len(share) == 1
    cells = [share[0][f"h{h:02d}"] for h in range(24)]
    assert sum(cells) == pytest.approx(100.0)
    assert share[0]["h10"] == pytest.approx(66.6666667) and share[0]["h11"] == pytest.approx(33.3333333)


def test_zero_row_stays_zero(spark):
    df = timed(spark, [(dt.datetime(2024, 1, 1, 10), 0.0)])
    row = rhythm.weekday_hour_share(rhythm.weekday_hour_revenue(df)).first()
    assert all(row[f"h{h:02d}"] == 0 for h in range(24))


def test_hour_window(spark):
    df = timed(spark, [(dt.datetime(2024, 1, 1, 10), 1.0), (dt.datetime(2024, 1, 1, 11), 2.0)])
    m = rhythm.weekday_hour_revenue(df)
    assert rhythm.weekday_hour_window(m, 10, 11).columns == ["weekday_num", "weekday", "h10", "h11"]
    assert rhythm.hour_window(18, 8) == (8, 18)
    assert rhythm.hour_window(-5, 99) == (0, 23)


def show(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(fn(df["v"])).collect()]


def test_iso_parsing(spark):
    got = show(spark, ["2024-10-26T22:15:00+00:00", "2024-10-26T22:15:00Z", "2024-10-27 00:15:00+02:00", "2024"], parse_utc_iso)
    assert got[:3] == [dt.datetime(2024, 10, 26, 22, 15)] * 3
    assert got[3] is None


def test_times_without_seconds_or_time(spark):
    assert show(spark, ["2026-06-15T12:00+00:00", "2026-06-15"], local_compact) == ["2026-06-15 15:00", "2026-06-15 03:00"]


def test_local_forms(spark):
    # The last minute of summer time, and the first of winter time, when the clock shows the same hour again.
    around = ["2024-10-26T22:59:00", "2024-10-26T23:00:00"]
    assert show(spark, around, local_long) == ["27/10/2024 01:59 IDT", "27/10/2024 01:00 IST"]
    assert show(spark, around, local_compact) == ["2024-10-27 01:59", "2024-10-27 01:00"]
    assert show(spark, ["", "soon", None, "2024"], local_long) == ["—"] * 4


def test_local_forms_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert show(spark, ["2024-07-01T21:30:00Z"], local_long) == ["02/07/2024 00:30 IDT"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
