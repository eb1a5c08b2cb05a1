"""Date and time expressions: strict parsing, calendar keys and elapsed days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default reference time of every run and report (UTC wall clock).
DEFAULT_AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)
# Inclusive bounds of the calendar dimension.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

PUBLISHED_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)Z\z"
_MICROS_PER_DAY = 86_400_000_000


def as_of_ntz(as_of: dt.datetime) -> Column:
    """The reference time as a zoneless timestamp literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_utc(as_of: dt.datetime) -> Column:
    """The reference time, read as UTC, as a zoned timestamp literal."""
    return F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def parse_published(col: str | Column) -> Column:
    """Strict 'yyyy-MM-ddTHH:mm:ssZ' text to a zoneless timestamp; NULL otherwise.

    The layout is checked by a regular expression and the fields assembled with
    ``try_make_timestamp_ntz``, so impossible dates give NULL and the session
    time zone plays no part.
    """
    text = F.col(col) if isinstance(col, str) else col
    part = [F.regexp_extract(text, PUBLISHED_PATTERN, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])
    return F.when(text.rlike(PUBLISHED_PATTERN), made)


def days_since(col: str | Column, as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """Floored whole days from a zoneless timestamp to ``as_of``, exact to the
    microsecond; a result of exactly 0 becomes 1, negatives stay."""
    ts = F.col(col) if isinstance(col, str) else col
    micros = F.timestamp_diff("MICROSECOND", ts, as_of_ntz(as_of))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("bigint")
    return F.when(days == 0, F.lit(1).cast("bigint")).otherwise(days)


def date_id(col: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of a timestamp's own day: days since ``start`` plus 1.

    Equal to looking the day up in :func:`date_dim`, without a join; NULL when
    the day lies outside the calendar.
    """
    ts = F.col(col) if isinstance(col, str) else col
    day = F.to_date(ts)
    key = F.datediff(day, F.lit(start)) + 1
    return F.when((day >= F.lit(start)) & (day <= F.lit(end)), key.cast("int"))


def day_of_date_id(col: str | Column, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> Column:
    """The calendar day of a date key, NULL when the key is outside the calendar."""
    key = F.col(col) if isinstance(col, str) else col
    size = (end - start).days + 1
    return F.when((key >= 1) & (key <= size), F.date_add(F.lit(start), key - 1))


def date_dim(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Inclusive daily calendar with serial keys from 1 in date order."""
    n = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(n).select(
        (F.col("id") + 1).cast("int").alias("date_id"),
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
        day.alias("calendar_day"),
    )
