"""CSV files read in blocks give the records of Python's csv module."""

from __future__ import annotations

import csv
import io
import random
from urllib.parse import unquote
from salesmart.sources.raw import read_raw_csv

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def written(folder: str, contents: dict[str, str]) -> list[str]:
    for name, content in contents.items():
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(content)
    return [f"{folder}/{name}" for name in contents]


def plain_records(content: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if r]


def records_by_file(df) -> dict[str, list[list[str]]]:
    found: dict[str, list] = {}
    for r in df.collect():
        found.setdefault(unquote(r.path).rsplit("/", 1)[1], []).append((r.record, r.fields))
    return {name: [fields for _, fields in sorted(rows)] for name, rows in found.items()}


def made_up_file(rng: random.Random, records: int) -> str:
    """A made-up file whose quoted fields hold commas, quotes and line breaks."""
    pieces = ["a", "7", " ", ",", "\n", "\r\n", '"', "é", "long text " * 5, "\n\n\n"]
    rows = [["x", "y", "z"]]
    rows += [["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(rng.randint(1, 4))] for _ in range(records)]
    out = io.StringIO()
    csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerows(rows)
    return out.getvalue()


def test_raw_lines_keep_line_breaks_and_their_order(spark, scratch):
    lines = [f'{k},S{k % 7},"MUG, ""{k}""\nBLUE",{k},01/01/2020 10:00,1.5,7.0,UK' for k in range(200)]
    reordered = "Country,Channel," + HEADER.removesuffix(",Country") + '\nUK,web,900,S,CUP,1,01/01/2020 10:00,1,7,\n'
    written(scratch, {"a.csv": "\n".join([HEADER, *lines]), "b.csv": reordered})
    rows = read_raw_csv(spark, scratch, block_bytes=500).orderBy("src_file", "src_line").collect()
    assert [r.InvoiceNo for r in rows] == [*map(str, range(200)), "900"]
    assert rows[5].Description == 'MUG, "5"\nBLUE' and rows[-1].Country == "UK"
