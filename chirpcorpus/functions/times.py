"""Parsing of message times such as ``Fri Mar 01 10:02:03 +0330 2019``.

Two readings are offered: the wall-clock time as written, with the UTC offset
dropped (``TIMESTAMP_NTZ``), and the instant it denotes, with the offset
applied (``TIMESTAMP``).  A value that does not have the exact shape
``Day Mon dd HH:mm:ss +hhmm yyyy`` or names an impossible calendar date
(such as Feb 30) gives NULL.  The weekday name is not checked against the date.

Everything is a built-in expression, so parsing stays inside generated code and
does not depend on the session time zone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weekday, month, day, hour, minute, second, offset sign, offset hours,
#: offset minutes, year.
TIME_PATTERN = (
    r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d) "
    r"([+-])(\d{2})([0-5]\d) (\d{4})\z"
)

#: English month abbreviations in calendar order, three letters each.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


# Once the shape is checked, every field sits at a fixed 1-based position.
_POS = {"mon": (5, 3), "day": (9, 2), "hour": (12, 2), "min": (15, 2), "sec": (18, 2),
        "sign": (21, 1), "off_h": (22, 2), "off_m": (24, 2), "year": (27, 4)}


def _part(c: Column, name: str) -> Column:
    start, length = _POS[name]
    return F.substring(c, start, length)


def _written(c: Column, make: Callable[..., Column], *zone: Column) -> Column:
    """What ``make`` builds from the date and time fields of ``c``, or NULL if it has another shape.

    The shape is matched once, and only the fields of a match are read.
    """
    number = {name: _part(c, name).try_cast("int") for name in ("year", "day", "hour", "min", "sec")}
    pos = F.instr(F.lit(MONTHS), _part(c, "mon"))
    month = F.when(pos % 3 == 1, ((pos + 2) / 3).cast("int"))
    time = make(number["year"], month, number["day"], number["hour"], number["min"], number["sec"], *zone)
    return F.when(c.rlike(TIME_PATTERN), time)


def wall_clock(c: Column) -> Column:
    """The written time with its UTC offset discarded, or NULL if unparseable."""
    return _written(c, F.try_make_timestamp_ntz)


def instant(c: Column) -> Column:
    """The instant the written time denotes, its UTC offset applied, or NULL."""
    written = _written(c, F.try_make_timestamp, F.lit("UTC"))
    # Subtracted as seconds, because time zones end at 18 hours and written offsets need not.
    size = _part(c, "off_h").try_cast("int") * 3600 + _part(c, "off_m").try_cast("int") * 60
    offset = F.when(_part(c, "sign") == "-", -size).otherwise(size)
    return F.timestamp_seconds(F.unix_seconds(written) - offset)
