"""Duration text to seconds, as JVM-side regular-expression expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'PT' then optional whole hours, minutes, seconds in that order, at least one part.
CLOCK_PATTERN = r"^PT(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?\z"

_NUM = r"(\d+(?:\.\d+)?)"
# ISO 8601 duration without years or months: weeks, days, then a time part of
# hours, minutes, seconds; every component a number, the last may be fractional.
ISO_PATTERN = rf"^P(?=\d|T)(?:{_NUM}W)?(?:{_NUM}D)?(?:T(?=\d)(?:{_NUM}H)?(?:{_NUM}M)?(?:{_NUM}S)?)?\z"
_ISO_UNITS = (604800, 86400, 3600, 60, 1)


def _whole(text: Column, pattern: str, group: int) -> Column:
    part = F.regexp_extract(text, pattern, group)
    return F.when(part == "", F.lit(0).cast("bigint")).otherwise(part.try_cast("bigint"))


def clock_seconds(col: str | Column) -> Column:
    """'PT#H#M#S' to whole seconds; NULL or '' gives 0, anything else and what no bigint can hold NULL."""
    text = F.col(col) if isinstance(col, str) else col
    hours, minutes = (F.try_multiply(_whole(text, CLOCK_PATTERN, group), F.lit(unit).cast("bigint"))
                      for group, unit in ((1, 3600), (2, 60)))
    total = F.try_add(F.try_add(hours, minutes), _whole(text, CLOCK_PATTERN, 3))
    return (F.when(text.isNull() | (text == ""), F.lit(0).cast("bigint"))
            .when(text.rlike(CLOCK_PATTERN), total))


def iso_seconds(col: str | Column) -> Column:
    """ISO 8601 duration (weeks, days, hours, minutes, seconds) to seconds as a double.

    Years and months have no fixed length, so they, malformed text, NULL and ''
    give NULL.  Only the last component present may carry a fraction.
    """
    text = F.col(col) if isinstance(col, str) else col
    parts = [F.regexp_extract(text, ISO_PATTERN, i + 1) for i in range(len(_ISO_UNITS))]
    fraction_ok = F.lit(True)
    for i, part in enumerate(parts):
        later_empty = F.lit(True)
        for later in parts[i + 1:]:
            later_empty = later_empty & (later == "")
        fraction_ok = fraction_ok & (~part.contains(".") | later_empty)
    total = F.lit(0.0)
    for part, unit in zip(parts, _ISO_UNITS):
        total = total + F.coalesce(part.try_cast("double"), F.lit(0.0)) * unit
    return F.when(text.rlike(ISO_PATTERN) & fraction_ok, total)
