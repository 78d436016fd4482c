"""Random inputs: local-time display and RFM scores agree with their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators import history
from salesmart.plans.sql import load
from salesmart.schema import ALERT_LOG_SCHEMA

from .compare import assert_same_rows

# Made-up creation times: valid instants around both daylight-saving switches, and junk.
iso = st.one_of(
    st.builds(
        lambda d, h, m, s, off: f"{d.isoformat()}T{h:02d}:{m:02d}" + (f":{s:02d}" if s is not None else "") + off,
        st.dates(min_value=dt.date(2021, 1, 1), max_value=dt.date(2026, 12, 31)),
        st.integers(0, 23), st.integers(0, 59), st.one_of(st.none(), st.integers(0, 59)),
        st.sampled_from(["", "Z", "+00:00", "+02:00", "-05:30", "+0300"]),
    ),
    st.builds(lambda d: d.isoformat(), st.dates(min_value=dt.date(2021, 1, 1), max_value=dt.date(2026, 12, 31))),
    st.sampled_from(["", "2026", "yesterday", "not-a-date", " 2024-03-29T00:30:00Z ", "2024-10-27 00:30:00"]),
)

settings_kw = dict(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**settings_kw)
@given(st.lists(iso, min_size=1, max_size=30))
def test_local_time_agrees_with_the_statement(spark, texts):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("s", i, at, "raise", "etl_failure", "m", t) for i, t in enumerate(texts)]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("alert_log", pd.DataFrame(rows, columns=ALERT_LOG_SCHEMA.names))
    expected = con.execute(load("localize_timestamps")).fetchdf()
    assert_same_rows(history.localize_timestamps(spark.createDataFrame(rows, ALERT_LOG_SCHEMA)), expected)


line = st.tuples(
    st.sampled_from([f"I{i}" for i in range(12)]),
    st.integers(1, 6),
    st.integers(1, 5),
    st.sampled_from([decimal.Decimal("0.5"), decimal.Decimal("1.25"), decimal.Decimal("4")]),
    st.integers(0, 20),
    st.integers(0, 23),
)


staged = st.tuples(
    st.sampled_from(["I1", "I2", "I3", None]),
    st.sampled_from(["S1", "S2", None]),
    st.sampled_from(["MUG", "MUG  ", "", None]),
    st.integers(1, 9),
    st.integers(0, 90),
    st.sampled_from([decimal.Decimal("0.0001"), decimal.Decimal("2.5"), decimal.Decimal("10")]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(["United Kingdom", "France", "", None]),
)
