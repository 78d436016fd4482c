"""Day-first invoice date parsing, independent of the session time zone.

Accepted forms, tried in this order, each covering the whole text:
``d/M/yyyy H:mm:ss``, ``d/M/yyyy H:mm``, ``d/M/yyyy`` and
``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` between date and time. Day,
month and hour may have one or two digits. Impossible calendar values
(31/02, month 13, day 00, hour 24) give null, as does anything else.
Regular expressions rewrite each form to one canonical text, its parts are
split out and ``try_make_timestamp_ntz`` validates the calendar, so no
time-zone rule (such as a daylight-saving gap) can shift a wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each accepted form, rewritten to '#year#month#day#hour#minute#second'
# (time parts may be empty). Anything else is left unchanged.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?\z"
ISO_LOCAL = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_DAY_FIRST_PARTS = "#$3#$2#$1#$4#$5#$6"
_ISO_PARTS = "#$1#$2#$3#$4#$5#$6"


def parse_invoice_date(col: Column) -> Column:
    """Parse invoice date text into a zone-less timestamp in whole seconds, or null.

    Two regular-expression rewrites bring both forms to one canonical text
    and a single split yields the parts; the split is referenced only outside
    conditional branches, so Spark evaluates it once per row.
    """
    canonical = F.regexp_replace(F.regexp_replace(col, DAY_FIRST, _DAY_FIRST_PARTS), ISO_LOCAL, _ISO_PARTS)
    parts = F.split(canonical, "#")

    def num(i: int, default: str | None = None) -> Column:
        p = F.get(parts, i)
        if default is not None:
            p = F.when(p == "", F.lit(default)).otherwise(p)
        return p.try_cast("int")

    year, second = num(1), num(6, "0")
    # A canonical text starts with '#'; text that already did is not one of the forms.
    # make_timestamp would roll second 60 into the next minute and accept year 0.
    rewritten = (F.get(parts, 0) == "") & (F.size(parts) == 7) & ~col.startswith("#")
    ok = rewritten & (second < 60) & (year >= 1)
    return F.try_make_timestamp_ntz(
        F.when(ok, year), num(2), num(3), num(4, "0"), num(5, "0"), second.cast("decimal(16,6)")
    )


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal of a Python date or datetime, whatever the session zone.

    ``F.lit`` of a naive ``datetime`` makes a zoned timestamp in the local
    zone; going through ISO text keeps the wall-clock value exactly.
    """
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()).cast("timestamp_ntz")
