"""Conversions between instants, KST wall-clock time (fixed UTC+9, ``TIMESTAMP_NTZ``) and strings.

Conversions use arithmetic on epoch microseconds so that no result depends on the session time zone.
Casts between ``TIMESTAMP`` and ``TIMESTAMP_NTZ``, ``date_trunc``, ``date_format`` and
``timestamp_diff`` all use that setting, so they are avoided.
"""

from datetime import UTC, date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from takerflow.functions import ColumnOrName, as_column
from takerflow.functions.numbers import floor_div

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MINUTES_PER_DAY = DAY // MINUTE
KST_OFFSET = 9 * HOUR
KST = timezone(timedelta(microseconds=KST_OFFSET))

# The first and last epoch second whose KST date lies in the years 1 to 9999.
FIRST_SECOND = -62_135_629_200
LAST_SECOND = 253_402_268_399

ISO_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"
MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:00\z"


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _micros_to_ntz(micros: Column) -> Column:
    return _ntz_epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def _ntz_to_micros(wall: ColumnOrName) -> Column:
    seconds = (as_column(wall) - _ntz_epoch()).cast("decimal(18, 6)")
    return (seconds * SECOND).cast("bigint")


def _floor(micros: Column, interval: int | Column) -> Column:
    return micros - F.pmod(micros, F.lit(interval))


def to_kst(instant: ColumnOrName) -> Column:
    """Convert an instant to KST wall-clock time."""
    return _micros_to_ntz(F.unix_micros(instant) + KST_OFFSET)


def from_kst(wall: ColumnOrName) -> Column:
    """Convert a KST wall-clock time to an instant."""
    return F.timestamp_micros(_ntz_to_micros(wall) - KST_OFFSET)


def kst_period(instant: ColumnOrName, interval: int) -> Column:
    """Convert an instant to KST and truncate it to the second, minute or hour (``interval``)."""
    return _micros_to_ntz(_floor(F.unix_micros(instant) + KST_OFFSET, interval))


def kst_day(instant: ColumnOrName) -> Column:
    """Return the KST date of an instant."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(instant) + KST_OFFSET, DAY).cast("int")
    )


def kst_midnight(day: date) -> datetime:
    """Return the start of a KST day as a UTC datetime."""
    return datetime.combine(day, time(), KST).astimezone(UTC)


def period_start(wall: ColumnOrName, interval: int | Column) -> Column:
    """Truncate a wall-clock time to a multiple of ``interval`` microseconds."""
    return _micros_to_ntz(_floor(_ntz_to_micros(wall), interval))


def shift_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Add ``minutes``, which may be negative, to a wall-clock time."""
    return as_column(timestamp) + F.expr(f"INTERVAL '{minutes:d}' MINUTE")


def day_of(wall: ColumnOrName) -> Column:
    """Return the date of a wall-clock time."""
    return as_column(wall).cast("date")


def minute_number(minute: ColumnOrName) -> Column:
    """Convert a minute-aligned wall-clock time to an index; consecutive minutes differ by 1."""
    return (as_column(minute) - _ntz_epoch()).cast("interval minute").cast("bigint")


def minute_start(minute_index: ColumnOrName) -> Column:
    """Convert a minute index to a wall-clock time. The inverse of ``minute_number``."""
    return _micros_to_ntz(as_column(minute_index) * MINUTE)


def minute_bounds(start: ColumnOrName, end: ColumnOrName) -> tuple[Column, Column]:
    """Return the indexes of the first and last KST minutes that begin within ``[start, end]``."""
    first = floor_div(F.unix_micros(start) + (KST_OFFSET + MINUTE - 1), MINUTE)
    return first, floor_div(F.unix_micros(end) + KST_OFFSET, MINUTE)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to an instant, clamped to the supported date range."""
    clamped = F.greatest(F.lit(FIRST_SECOND), F.least(seconds, F.lit(LAST_SECOND)))
    return F.when(as_column(seconds).isNotNull(), F.timestamp_seconds(clamped))


def parse_epoch_millis(text: ColumnOrName, resolution: int = SECOND) -> Column:
    """Parse integer epoch millis to an instant truncated to ``resolution``; null if invalid."""
    millis = as_column(text).try_cast("bigint")
    in_range = millis.between(FIRST_SECOND * 1000, LAST_SECOND * 1000)
    return F.when(
        in_range, F.timestamp_millis(_floor(millis, resolution // MILLISECOND))
    )


def parse_iso_instant(text: ColumnOrName, resolution: int = SECOND) -> Column:
    """Parse an ISO 8601 string to an instant truncated to ``resolution``; null if invalid.

    The string must have 0 to 6 fractional digits and end in ``Z``.
    """
    text = as_column(text)
    instant = F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
    return F.timestamp_micros(_floor(F.unix_micros(instant), resolution))


def parse_minute(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:00`` string to a wall-clock time; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def format_seconds(wall: ColumnOrName) -> Column:
    """Format a wall-clock time as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(wall).cast("string"), ".", 1)


def format_micros(wall: ColumnOrName) -> Column:
    """Format a wall-clock time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    # Casting to string drops trailing zeros, so overlay the result on a zero-filled template.
    return F.overlay(
        F.lit("0000-00-00 00:00:00.000000"), as_column(wall).cast("string"), 1
    )
