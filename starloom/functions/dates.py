"""Helpers for dates, date keys and TIMESTAMP_NTZ, all independent of the session time zone."""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for a version or link that is still active.
OPEN_END_DATE = date(9999, 12, 31)
# Default business date for single-date jobs.
DEFAULT_LOAD_DATE = date(2022, 9, 30)
ISO_DATE_FORMAT = "yyyy-MM-dd"
# Links and versions are replicated for each load date, so a long backlog is loaded in batches.
DATES_PER_STEP = 32

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_DATE_FIELDS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: Column, layout: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date strictly, returning null unless it is valid and matches ``layout`` exactly.

    ``layout`` must contain ``yyyy``, ``MM`` and ``dd`` once each; other characters are matched
    literally. A plain cast would also accept padding, one-digit months and trailing times.
    """
    tokens = re.split("(yyyy|MM|dd)", layout)
    if sorted(tokens[1::2]) != sorted(_DATE_FIELDS):
        raise ValueError(f"date layout {layout!r} must hold yyyy, MM and dd once each")
    pattern = (
        r"\A"
        + "".join(_DATE_FIELDS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    iso_text = text
    if layout != ISO_DATE_FORMAT:
        iso_text = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    return F.when(text.rlike(pattern), iso_text.try_cast("date"))


def date_key(day: Column) -> Column:
    """Convert a date to the yyyyMMdd integer key used in fact tables."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_key_of(day: date) -> int:
    """Return the ``date_key`` of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def is_late_arriving(since: date | None = None) -> Column:
    """Check whether a row arrived (``ld_ts``) after its business date and on or after ``since``."""
    is_late = F.col("ld_ts").cast("date") > F.col("snap_dt")
    return (
        is_late & (F.col("ld_ts") >= F.lit(since).cast("timestamp_ntz"))
        if since
        else is_late
    )


def batch_dates(dates: Iterable[date]) -> list[tuple[date, ...]]:
    """Sort dates and split them into batches of at most ``DATES_PER_STEP``."""
    return list(batched(sorted(dates), DATES_PER_STEP))


def date_array(dates: Sequence[date]) -> Column:
    """Build an array literal from the load dates."""
    return F.expr(f"CAST(array({_date_literals(dates)}) AS array<date>)")


def is_on_dates(dates: Sequence[date]) -> Column:
    """Check whether ``snap_dt`` is in ``dates``, in a form that supports predicate pushdown."""
    return F.expr(f"snap_dt IN ({_date_literals(dates)})") if dates else F.lit(False)


def _date_literals(dates: Sequence[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)


def date_position(day: Column, dates: Sequence[date]) -> Column:
    """Return the 1-based index of ``day`` in the ascending load ``dates``."""
    return F.array_position(date_array(dates), day).cast("int")


def next_load_date(day: Column, dates: Sequence[date]) -> Column:
    """Return the load date after ``day`` (e.g. Monday after Friday), or null for the last date."""
    return F.get(date_array(dates), date_position(day, dates))


def previous_load_date(day: Column, dates: Sequence[date]) -> Column:
    """Return the load date before ``day``, or null for the first date."""
    return F.get(date_array(dates), date_position(day, dates) - 2)


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, dropping fractional seconds.

    ``date_format`` is avoided because it shifts TIMESTAMP_NTZ values that fall in a
    daylight-saving gap of the session time zone.
    """
    return F.substring_index(moment.cast("string"), ".", 1)


def to_micros(moment: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = (moment - F.expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    seconds = micros.cast("decimal(19,0)") / MICROS_PER_SECOND
    return F.expr(_EPOCH) + seconds.cast("interval day to second")


def floor_to(micros: Column, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    return micros - F.pmod(micros, F.lit(step))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
