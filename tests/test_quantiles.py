"""Quantile edges, bin codes, exact percentiles and RFM scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.functions.quantiles import bin_code, bin_count, exact_percentiles, quantile_edges, quantile_probs
from salesmart.operators import rfm


def codes(spark, values, q=5):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "CustomerID long, v double")
    pcts, _ = exact_percentiles(df, {"v": quantile_probs(q)})["v"]
    edges = quantile_edges(pcts)
    out = df.select("CustomerID", bin_code(df["v"], edges).alias("c")).orderBy("CustomerID").collect()
    return [r["c"] for r in out], edges


@pytest.mark.parametrize(
    "values, edges, expected",
    [
        ([10, 20, 30, 40, 50, 60], [10, 20, 30, 40, 50, 60], [0, 0, 1, 2, 3, 4]),
        ([1, 1, 1, 1, 1, 1, 2, 2, 3, 10], [1, 1.4, 2.2, 10], [0, 0, 0, 0, 0, 0, 1, 1, 2, 2]),
        ([7, 7, 7], [7], [0, 0, 0]),
        ([1, 2], [1, 1.2, 1.4, 1.6, 1.8, 2], [0, 4]),
    ],
)
def test_documented_bins(spark, values, edges, expected):
    got, got_edges = codes(spark, values)
    assert got == expected
    assert got_edges == pytest.approx(edges)
    assert bin_count(got_edges) == max(len(edges) - 1, 1)


def pandas_codes(values, q=5):
    # Quantiles at exactly k/q; an integer q would go through numpy.linspace,
    # whose 0.6000000000000001 can add a spurious edge next to a tied value.
    probs = [k / q for k in range(q + 1)]
    cats = pd.qcut(pd.Series(values, dtype=float), q=probs, duplicates="drop")
    return list(cats.cat.codes)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=2, max_size=40))
def test_bins_match_pandas_qcut_on_tie_heavy_data(spark, values):
    if len(set(values)) == 1:
        return
    got, _ = codes(spark, values)
    assert got == pandas_codes(values)


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 3000), np.full(2000, 25)]).astype(float)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "k long, v double")
    got, n = exact_percentiles(df, {"v": [0.5, 0.9, 0.95, 0.99]})["v"]
    assert n == len(vals)
    assert got == pytest.approx(list(np.quantile(vals, [0.5, 0.9, 0.95, 0.99])))


def test_empty_percentiles(spark):
    df = spark.createDataFrame([], "k long, v double")
    assert exact_percentiles(df, {"v": [0.5]}) == {"v": ([None], 0)}


def test_rfm_scores_constant_column_scores_one(spark):
    import datetime as dt
    import decimal

    rows = [
        ("I1", "S", "d", 1, dt.datetime(2024, 1, 1), decimal.Decimal("1"), 1, "UK", decimal.Decimal("10")),
        ("I2", "S", "d", 1, dt.datetime(2024, 1, 1), decimal.Decimal("1"), 2, "UK", decimal.Decimal("10")),
    ]
    from salesmart.schema import STAGING_SCHEMA

    scored = rfm.rfm_segments(spark.createDataFrame(rows, STAGING_SCHEMA)).orderBy("CustomerID").collect()
    assert [r["rfm_segment"] for r in scored] == ["111", "111"]
    assert [r["recency_days"] for r in scored] == [0.0, 0.0]


def test_rfm_empty_in_empty_out(spark):
    from salesmart.schema import STAGING_SCHEMA

    assert rfm.rfm_metrics(spark.createDataFrame([], STAGING_SCHEMA)).count() == 0


@pytest.mark.parametrize("parts, sketch_size, margin", [(2, 8, 0.0), (16, 8, 0.2), (1024, 4096, 0.001)])
def test_narrowing_passes_are_exact(spark, monkeypatch, parts, sketch_size, margin):
    import salesmart.functions.quantiles as q

    # Coarse parts and a sketch that is far off only cost passes.
    for name, value in (("PARTS", parts), ("SKETCH_SIZE", sketch_size), ("MARGIN", margin)):
        monkeypatch.setattr(q, name, value)
    rng = np.random.default_rng(11)
    # A third of the values are one hot value; the rest spread over several magnitudes.
    vals = np.concatenate([np.full(1500, 42.0), rng.lognormal(3, 2, 3000), -rng.random(100)])
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "k long, v double")
    probs = [0, 0.2, 0.33, 0.5, 0.9, 0.95, 0.99, 1]
    both = exact_percentiles(df, {"v": probs, "k": [0.5]})
    assert both["k"] == ([(len(vals) - 1) / 2], len(vals))
    got, n = both["v"]
    assert n == len(vals)
    assert got == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12)
