"""Calendar arithmetic on instants that does not depend on the session time zone.

A ``timestamp`` column holds an instant.  Turning it into a date or month needs
a zone; these helpers always use UTC (or a named zone) explicitly, so results do
not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(ts))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def local_wallclock(ts: Column | str, zone: Column | str) -> Column:
    """The wall-clock time of an instant in an IANA zone, as ``timestamp_ntz``."""
    zone_col = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), zone_col, utc_wallclock(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with the microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / MICROS_PER_SECOND


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in days, with the fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / MICROS_PER_DAY
