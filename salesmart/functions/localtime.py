"""Showing stored UTC ISO time texts as wall-clock time in a named zone.

Parsing: the text is trimmed and must be an ISO-8601 date, optionally followed
by a time (``T`` or a space), a fraction of a second and an offset (``Z``,
``+HH:MM``, ``+HHMM`` or ``+HH``). Text without an offset is UTC. A bare year,
words and empty text do not parse. The zone conversion uses
``convert_timezone`` on zone-less timestamps, so the session time zone never
enters the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import strip_white_space

DEFAULT_ZONE = "Asia/Jerusalem"

# Zone labels by UTC offset in hours for the default zone: standard and summer time.
ZONE_LABELS = {2: "IST", 3: "IDT"}

UNPARSABLE = "—"

_ISO = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)


def parse_utc_iso(col: Column) -> Column:
    """Zone-less timestamp holding the UTC instant of an ISO text, or null.

    One rewrite brings a matching text to '#year#month#day#hour#minute#second#fraction#offset'
    (absent parts empty) and one split yields the parts, which keeps the
    generated code small wherever the expression is used.
    """
    text = strip_white_space(col)
    parts = F.split(F.regexp_replace(text, _ISO, "#$1#$2#$3#$4#$5#$6#$7#$8"), "#")

    def part(i: int) -> Column:
        return F.get(parts, i)

    def number(i: int) -> Column:
        return F.when(part(i) == "", F.lit(0)).otherwise(part(i).try_cast("int"))

    matched = (part(0) == "") & (F.size(parts) == 9) & ~text.startswith("#")
    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(F.when(part(6) == "", F.lit("00")).otherwise(part(6)), F.lit("."), frac).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"), number(4), number(5), seconds)
    offset = part(8)
    digits = F.regexp_replace(offset, "[^0-9]", "")
    off_hours = F.substring(digits, 1, 2).try_cast("int")
    off_minutes = F.coalesce(F.substring(digits, 3, 2).try_cast("int"), F.lit(0))
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when((offset == "") | (offset == "Z"), F.lit(0)).otherwise(
        sign * (off_hours * 3600 + off_minutes * 60)
    )
    valid = matched & (number(6) < 60)
    return F.when(valid, F.timestamp_add("SECOND", -offset_seconds, local))


def to_zone(utc: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a zone-less UTC timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def zone_label(utc: Column, local: Column) -> Column:
    """Abbreviation of the zone's offset at that instant (IST or IDT); else +HH:MM."""
    minutes = F.timestamp_diff("MINUTE", utc, local)
    expr = None
    for hours, label in ZONE_LABELS.items():
        cond = minutes == hours * 60
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    whole_hours = F.floor(F.abs(minutes) / 60).cast("int")
    rest = (F.abs(minutes) % 60).cast("int")
    fallback = F.format_string("%s%02d:%02d", sign, whole_hours, rest)
    return expr.otherwise(fallback)


def local_long(col: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``dd/MM/yyyy HH:mm`` and the zone label, or an em dash when the text does not parse."""
    utc = parse_utc_iso(col)
    local = to_zone(utc, zone)
    shown = F.concat(F.date_format(local, "dd/MM/yyyy HH:mm"), F.lit(" "), zone_label(utc, local))
    return F.coalesce(shown, F.lit(UNPARSABLE))


def local_compact(col: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm`` in the zone, or an em dash when the text does not parse."""
    local = to_zone(parse_utc_iso(col), zone)
    return F.coalesce(F.date_format(local, "yyyy-MM-dd HH:mm"), F.lit(UNPARSABLE))


def with_local_forms(
    df: DataFrame, column: str, zone: str = DEFAULT_ZONE, long_name: str = "local_long", compact_name: str = "local_compact"
) -> DataFrame:
    """Add the long and compact local forms of an ISO text column.

    The UTC instant and the local time are computed once each, as columns of
    their own, and both forms are derived from them; composing ``local_long``
    and ``local_compact`` inside other expressions would repeat the parsing.
    """
    staged = df.withColumn("_utc", parse_utc_iso(F.col(column)))
    staged = staged.withColumn("_local", to_zone(F.col("_utc"), zone))
    shown = F.concat(F.date_format("_local", "dd/MM/yyyy HH:mm"), F.lit(" "), zone_label(F.col("_utc"), F.col("_local")))
    return (
        staged.withColumn(long_name, F.coalesce(shown, F.lit(UNPARSABLE)))
        .withColumn(compact_name, F.coalesce(F.date_format("_local", "yyyy-MM-dd HH:mm"), F.lit(UNPARSABLE)))
        .drop("_utc", "_local")
    )
