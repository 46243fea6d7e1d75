"""Time column expressions. Every bucket is a UTC calendar period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# created_utc counts as a time only when it is ASCII digits from start to end
# (\z rather than $, which would also accept a trailing newline).
_DIGITS = r"^[0-9]+\z"
# The last second of the year 9999.
LAST_SECOND = 253_402_300_799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(raw) -> Column:
    """created_utc as a bigint when it is only ASCII digits, else null.

    Numbers beyond the year 9999 are no times either; they would overflow a timestamp.
    """
    raw = _col(raw)
    seconds = raw.try_cast("bigint")
    return F.when(raw.rlike(_DIGITS) & (seconds <= LAST_SECOND), seconds)


def post_time(raw) -> Column:
    """created_utc as a UTC timestamp, null when it is not a plain number."""
    return F.timestamp_seconds(epoch_seconds(raw))


def utc_year(ts) -> Column:
    return F.year(_col(ts))


def utc_day(ts) -> Column:
    return F.to_date(_col(ts))


def utc_hour(ts) -> Column:
    """Start of the whole UTC hour holding ts."""
    return F.date_trunc("hour", _col(ts))


def utc_month(ts) -> Column:
    """First day of the UTC month holding ts, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_label(hour) -> Column:
    """Label an hour by its day, the previous hour and itself on a 12-hour clock.

    For the hour 16:00 of 14 April this gives 'Apr 14 3pm-4pm'; midnight
    reads 12am and noon 12pm, so 0:00 of 15 April is 'Apr 15 11pm-12am'.
    """
    this = _col(hour)
    prev = this - F.expr("INTERVAL 1 HOUR")

    def clock(ts: Column) -> Column:
        h = F.hour(ts)
        h12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
        return F.concat(h12.cast("string"), F.when(h < 12, F.lit("am")).otherwise(F.lit("pm")))

    return F.concat(F.date_format(this, "MMM dd"), F.lit(" "), clock(prev), F.lit("-"), clock(this))
