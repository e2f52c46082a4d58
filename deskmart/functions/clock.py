"""Date and time arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column

BUSINESS_START_HOUR = 9
BUSINESS_END_HOUR = 18
WORKDAYS_PER_WEEK = 5

# Always in English, regardless of locale.
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTHS = "January February March April May June July August September October November December".split()

_SECONDS_PER_HOUR = 3600
_EPOCH = date(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)
_UTC_OFFSET_PATTERN = r"\AUTC([+-])([0-9]{1,2}):([0-9]{1,2})\z"


def to_calendar_date(moment: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return column(moment).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight at the start of a date."""
    return column(day).cast("timestamp_ntz")


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's week."""
    return F.trunc(to_calendar_date(moment), "week")


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full weekday name of a date."""
    return F.get(F.lit(WEEKDAYS), F.weekday(day))


def month_name(day: ColumnOrName) -> Column:
    """Return the full month name of a date."""
    return F.get(F.lit(MONTHS), F.month(day) - 1)


def is_weekend(moment: ColumnOrName) -> Column:
    """Return whether a timestamp or date falls on a Saturday or Sunday."""
    return F.weekday(to_calendar_date(moment)) >= WORKDAYS_PER_WEEK


def hours(num_hours: Column | int) -> Column:
    """Build an interval of whole hours."""
    return F.make_dt_interval(F.lit(0), F.lit(num_hours))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`, negative if `end` is earlier."""
    return seconds_between(start, end).cast("double") / _SECONDS_PER_HOUR


def latest_first_sort_key(moment: ColumnOrName) -> Column:
    """Build an ascending sort key that orders timestamps from latest to earliest, nulls first."""
    return start_of_day(F.lit(_EPOCH)) - column(moment)


def as_instant(moment: ColumnOrName) -> Column:
    """Convert a timezone-naive UTC timestamp to TimestampType, the only type that supports watermarks."""
    return F.timestamp_seconds(seconds_between(start_of_day(F.lit(_EPOCH)), moment))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant to a timezone-naive UTC timestamp, truncated to whole seconds."""
    return start_of_day(F.lit(_EPOCH)) + F.make_dt_interval(
        secs=F.unix_seconds(instant)
    )


def utc_offset_hours(zone: ColumnOrName) -> Column:
    """Parse an offset such as `UTC`, `UTC+05:30` or `UTC-3:00` into hours. Other formats return null."""
    zone = column(zone)
    sign, hour_part, minute_part = (
        F.regexp_extract(zone, _UTC_OFFSET_PATTERN, group) for group in (1, 2, 3)
    )
    total_minutes = hour_part.try_cast("int") * 60 + minute_part.try_cast("int")
    signed_minutes = (
        F.when(zone == "UTC", 0)
        .when(sign == "-", -total_minutes)
        .otherwise(total_minutes)
    )
    return signed_minutes / 60


def local_hour(moment: ColumnOrName, offset_hours: ColumnOrName) -> Column:
    """Return the local hour of day, rounding the offset to whole hours (half away from zero)."""
    return F.pmod(F.hour(moment) + F.round(offset_hours).cast("int"), F.lit(24))


def local_time(moment: ColumnOrName, offset_hours: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time using the exact offset, including minutes."""
    offset_minutes = F.round(column(offset_hours) * 60).cast("int")
    return column(moment) + F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)


def in_business_hours(moment: ColumnOrName) -> Column:
    """Return whether a local timestamp falls within business hours on a workday."""
    return ~is_weekend(moment) & F.hour(moment).between(
        BUSINESS_START_HOUR, BUSINESS_END_HOUR - 1
    )


def business_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the business hours between two local timestamps, in constant time regardless of the range."""
    return (
        _cumulative_business_seconds(end) - _cumulative_business_seconds(start)
    ).cast("double") / _SECONDS_PER_HOUR


def _cumulative_business_seconds(moment: ColumnOrName) -> Column:
    """Return the business seconds elapsed between the reference Monday and a timestamp."""
    day = to_calendar_date(moment)
    weekday = F.weekday(day)
    whole_weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
    elapsed_workdays = whole_weeks * WORKDAYS_PER_WEEK + F.least(
        weekday, F.lit(WORKDAYS_PER_WEEK)
    )
    workday_seconds = (BUSINESS_END_HOUR - BUSINESS_START_HOUR) * _SECONDS_PER_HOUR
    seconds_since_open = seconds_between(
        start_of_day(day) + hours(BUSINESS_START_HOUR), moment
    )
    seconds_today = F.least(
        F.greatest(seconds_since_open, F.lit(0)), F.lit(workday_seconds)
    )
    return elapsed_workdays * workday_seconds + F.when(
        weekday < WORKDAYS_PER_WEEK, seconds_today
    ).otherwise(0)
