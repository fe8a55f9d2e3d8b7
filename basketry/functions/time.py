"""UTC calendar arithmetic on timestamps, independent of the session time
zone: days, hours and ISO weeks are computed from epoch microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unix_day(ts) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def day_of(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_unix_day(ts))


def week_start(ts) -> Column:
    """Monday (UTC date) of the ISO week holding a timestamp.  Day 0 of the
    epoch, 1970-01-01, was a Thursday."""
    d = _unix_day(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def whole_seconds(delta_micros) -> Column:
    """Whole seconds of a microsecond difference, rounded down."""
    return F.floor(_col(delta_micros) / F.lit(1_000_000)).cast("bigint")
