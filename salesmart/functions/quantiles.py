"""Exact percentiles of any number of values, and quantile binning with merged edges.

Percentile ``p`` of ``n`` values is the value at position ``p·(n−1)`` of the
ascending list, interpolating linearly between its two neighbours.

A first pass sketches each column, which brackets every wanted rank by two
values close to it. The second cuts the brackets into equal widths and takes the
count, least and greatest value of each part and of the gaps between brackets,
combined map-side, so values are never shuffled or brought together. Adding up
the counts shows which part really holds a rank, and a rank at either end of its
part is found. Where one lies deeper inside, or the sketch was off, another pass
looks only into that part.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Equal widths that a pass cuts a bracket into.
PARTS = 1024
#: Size of the sketch, and how far off its ranks are allowed for, as a share of all values.
SKETCH_SIZE, MARGIN = 4096, 0.001

Brackets = list[tuple[float, float]]


def exact_percentiles(df: DataFrame, wanted: Mapping[str, Sequence[float]]) -> dict[str, tuple[list[float | None], int]]:
    """Exact linearly interpolated percentiles of columns: for each, its percentiles and how many values it has.

    Null and NaN values are left out. Without values every percentile is None.
    ``df`` is read once a pass, twice as a rule, so give a stored table or the
    checkpoint of a derived one.
    """
    columns = list(wanted)
    numbers = [F.col(c).cast("double") for c in columns]
    values = df.select(*[F.when(~F.isnan(v), v).alias(f"v{k}") for k, v in enumerate(numbers)])
    sizes, brackets = _sketched(values, [wanted[c] for c in columns])
    places = [[_neighbours(n, p) for p in wanted[c]] if n else [] for c, n in zip(columns, sizes)]
    open_ranks = {(k, r) for k, of_column in enumerate(places) for a, b, _ in of_column for r in (a, b)}
    found: dict[tuple[int, int], float] = {}
    while open_ranks:
        narrower: dict[int, Brackets] = {}
        for k, start, end, lo, hi in _counted(values, brackets):
            for rank in [r for j, r in open_ranks if j == k and start <= r < end]:
                if rank in (start, end - 1) or lo == hi:
                    found[k, rank] = lo if rank == start else hi
                else:
                    narrower.setdefault(k, []).append((lo, hi))
        open_ranks -= found.keys()
        brackets = {k: sorted(set(parts)) for k, parts in narrower.items()}
    out = {}
    for k, column in enumerate(columns):
        between = [found[k, a] + (found[k, b] - found[k, a]) * float(part) for a, b, part in places[k]]
        out[column] = between or [None] * len(wanted[column]), sizes[k]
    return out


def _neighbours(n: int, p: float) -> tuple[int, int, Fraction]:
    """The ranks around position ``p·(n−1)`` and how far it lies between them."""
    position = Fraction(str(p)) * (n - 1)
    return math.floor(position), math.ceil(position), position - math.floor(position)


def _sketched(values: DataFrame, wanted: list[Sequence[float]]) -> tuple[list[int], dict[int, Brackets]]:
    """One pass: how many values each column has, and disjoint brackets around the wanted percentiles."""
    measures = []
    for k, probabilities in enumerate(wanted):
        v = F.col(f"v{k}")
        ends = [F.lit(min(max(p + side, 0.0), 1.0)) for p in probabilities for side in (-MARGIN, MARGIN)]
        quantiles = F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(v, SKETCH_SIZE), F.array(*ends))
        measures += [F.count(v).alias(f"n{k}"), F.when(F.count(v) > 0, quantiles).alias(f"q{k}")]
    row = values.agg(*measures).first()
    brackets: dict[int, Brackets] = {}
    for k in range(len(wanted)):
        merged: Brackets = []
        for lo, hi in sorted(zip(row[f"q{k}"][::2], row[f"q{k}"][1::2])) if row[f"n{k}"] else []:
            if merged and lo <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(hi, merged[-1][1])
            else:
                merged.append((lo, hi))
        if merged:
            brackets[k] = merged
    return [row[f"n{k}"] for k in range(len(wanted))], brackets


def _counted(values: DataFrame, brackets: dict[int, Brackets]) -> list[tuple[int, int, int, float, float]]:
    """One pass: column, first rank, rank after the last, least and greatest value of every part and gap."""
    cells = []
    for k, of_column in brackets.items():
        v = F.col(f"v{k}")
        cell = F.when(v.isNull(), None)
        for number, (lo, hi) in enumerate(of_column):
            part = F.floor((v - F.lit(lo)) / F.lit((hi - lo) or 1.0) * F.lit(float(PARTS)))
            place = F.least(part, F.lit(PARTS - 1)) + F.lit(number * (PARTS + 1) + 1)
            cell = cell.when(v < F.lit(lo), F.lit(number * (PARTS + 1)).cast("long")).when(v <= F.lit(hi), place)
        cell = cell.otherwise(F.lit(len(of_column) * (PARTS + 1)).cast("long"))
        cells.append(F.struct(F.lit(k).alias("k"), cell.alias("cell"), v.alias("v")))
    each = values.select(F.inline(F.array(*cells))).where("v is not null")
    counts = each.groupBy("k", "cell").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    out, start, column = [], 0, None
    for row in sorted(counts.collect(), key=lambda row: (row["k"], row["cell"])):
        start = start if row["k"] == column else 0
        column = row["k"]
        out.append((column, start, start + row["n"], row["lo"], row["hi"]))
        start += row["n"]
    return out


def quantile_edges(percentiles: Sequence[float | None]) -> list[float]:
    """Distinct quantile values in ascending order: the merged bin edges."""
    return sorted({float(x) for x in percentiles if x is not None})


def bin_code(value: Column, edges: Sequence[float]) -> Column:
    """0-based bin of a value: edges strictly below it, less one, floored at 0.

    Bins are closed on the right and the minimum joins the first bin.
    """
    below = sum((F.when(value > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return F.greatest(below - 1, F.lit(0)).cast("int")


def bin_count(edges: Sequence[float]) -> int:
    return max(len(edges) - 1, 1)


def quantile_probs(q: int) -> list[float]:
    return [k / q for k in range(q + 1)]
