"""Event-time parsing and period labels.

Producers send event times as ``y-M-d H:m:s`` text with no zone: a four-digit
year and one or two digits for every other field, nothing before or after.
Such text is read as a UTC instant. Anything else (padding spaces, junk,
epoch digits, impossible dates such as February 30 or second 60) gives NULL.

The parser is one regular-expression test plus a cast with an explicit UTC
zone, so it runs inside whole-stage code generation and does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: four-digit year, then 1-2 digit fields.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Hour label format used by the hourly report, zero-padded.
HOUR_LABEL_FORMAT = "yyyy-MM-dd HH:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Parse event-time text into a UTC ``timestamp``; NULL when it is not valid.

    The pattern guard enforces the exact shape; the text is then cast with an
    explicit UTC zone suffix, which rejects impossible dates and times (month
    13, February 30, hour 24, second 60) and ignores the session zone.
    """
    t = _col(text)
    return F.when(t.rlike(TIME_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.floor(F.pmod(us, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_hour_label(ts) -> Column:
    """``yyyy-MM-dd HH:00`` label of a timestamp's UTC hour."""
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "),
                    F.lpad(utc_hour(ts).cast("string"), 2, "0"), F.lit(":00"))


def utc_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp in UTC."""
    secs = F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000))
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), hh, F.lit(":"), mm,
                    F.lit(":"), ss)


def hour_from_parts(year, month, day, hour) -> Column:
    """UTC timestamp of the hour named by separate fields; NULL unless they
    form a real date and an hour 0-23. Uses the calendar year, never the
    week-based year."""
    h = _col(hour)
    ts = F.try_make_timestamp(_col(year), _col(month), _col(day), h, F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when((h >= 0) & (h < 24), ts)


def day_from_parts(year, month, day) -> Column:
    """Date named by separate fields; NULL unless they form a real date."""
    return utc_date(F.try_make_timestamp(_col(year), _col(month), _col(day),
                                         F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))


def day_start_utc(date) -> Column:
    """Midnight UTC at the start of a date."""
    d = _col(date)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0),
                            F.lit("UTC"))


def ntz_to_utc(ts) -> Column:
    """Read a zone-less timestamp (as the metric tables store it) as a UTC instant.

    Built field by field, so no session zone (and no daylight-saving gap)
    is involved.
    """
    c = _col(ts)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


# DuckDB text of the same rule, for reference queries in tests.
DUCK_TIME_PATTERN = TIME_PATTERN[1:-2]


def duck_time(expr: str) -> str:
    """DuckDB SQL for :func:`parse_event_time` applied to SQL expression ``expr``."""
    return (f"(CASE WHEN regexp_full_match({expr}, '{DUCK_TIME_PATTERN}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END)")
