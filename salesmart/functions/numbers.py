"""Lenient numeric coercion of landed text.

Numeric text is an optional sign, digits with at most one decimal point and an
optional exponent, with surrounding white space allowed. Anything else
(``1,25``, ``1O``, ``x``, ``-``, ``NaN``, ``inf``) is not numeric. Conversions
go through exact decimals, never binary floating point, so ``2.7`` truncates
to 2 and ``0.00005`` rounds half-up to ``0.0001``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import MONEY

NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
WHOLE_NUMBER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Wide enough for any bigint plus a fractional tail.
_EXACT = "decimal(38,18)"


def _exact(col: Column) -> Column:
    # The cast itself ignores the surrounding white space the pattern allows.
    return F.when(col.rlike(NUMERIC_TEXT), col.try_cast(_EXACT))


def quantity(col: Column) -> Column:
    """Truncate numeric text toward zero; null or non-numeric text becomes 0."""
    return F.coalesce(_exact(col).try_cast("bigint"), F.lit(0).cast("bigint"))


def unit_price(col: Column) -> Column:
    """Round numeric text half-up to four places; anything else becomes null."""
    return F.when(col.rlike(NUMERIC_TEXT), col.try_cast(MONEY))


def customer_id(col: Column) -> Column:
    """Whole-valued numeric text ('17850.0') as bigint; anything else null."""
    exact = _exact(col)
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))
