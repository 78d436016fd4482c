"""Records of CSV files whose whole content is a column value, as ``binaryFile`` lists them.

Fields may be quoted and then hold commas, doubled quotes and line breaks. A
leading byte-order mark is dropped, and so are empty lines.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched, chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schema import INDEX_COLUMN

_ROWS = 10_000


def _records(content: bytes) -> Iterator[list[str]]:
    """The header, empty if there is none, and the records after it."""
    csv.field_size_limit((1 << 31) - 1)
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="")
    records = filter(None, csv.reader(text))
    return chain([next(records, [])], records)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _first_record(content: pd.Series) -> pd.Series:
    return content.map(lambda c: next(_records(c or b"")))


def header_names(content: Column) -> Column:
    """The names in a file's first record, in order, without an ``index`` column; none for an empty file."""
    return F.filter(_first_record(content), lambda name: name != F.lit(INDEX_COLUMN))


def csv_records(listing: DataFrame) -> DataFrame:
    """Every record of the files in ``listing`` (path, content): path, record (0 is the header), names, fields."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                names: list[str] = []
                for rows in batched(enumerate(_records(content.as_py() or b"")), _ROWS):
                    numbers, fields = zip(*rows)
                    names = names or fields[0]
                    yield pa.record_batch(
                        [pa.array([path] * len(rows), pa.string()), pa.array(numbers, pa.int64()),
                         pa.array([names] * len(rows), pa.list_(pa.string())), pa.array(fields, pa.list_(pa.string()))],
                        names=["path", "record", "names", "fields"],
                    )

    return listing.select("path", "content").mapInArrow(read, "path string, record long, names array<string>, fields array<string>")
