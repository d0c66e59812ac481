"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted event-time form: padded fields, a dot, 1 to 6 fraction
# digits and a literal Z.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Strict ISO event time to a UTC timestamp, null for any other text.

    Impossible dates (2026-02-30), unpadded fields, offsets, missing or
    overlong fractions, empty text and null all give null.  Text that passes
    the pattern is converted by Spark's ISO timestamp cast, which reads the
    trailing Z as UTC (the session zone plays no part) and is much cheaper
    than a pattern-based parser; an impossible date makes the cast null.
    """
    text = _col(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_text(ts) -> Column:
    """A timestamp as UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / MICROS_PER_DAY)
    millis = F.floor((micros - day * MICROS_PER_DAY) / 1000)

    def pad(x, n):
        return F.lpad(x.cast("string"), n, "0")

    return F.when(micros.isNotNull(), F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        pad(F.floor(millis / 3_600_000), 2), F.lit(":"),
        pad(F.floor(millis / 60_000) % 60, 2), F.lit(":"),
        pad(F.floor(millis / 1000) % 60, 2), F.lit("."),
        pad(millis % 1000, 3), F.lit("Z")))


def window_start(ts, width_seconds) -> Column:
    """Start of the tumbling window of ``width_seconds`` that holds ``ts``.

    Windows are aligned to 1970-01-01T00:00:00Z and half-open, the same
    assignment as Spark's ``window`` function.  ``width_seconds`` is an int or
    an integer column; the arithmetic is exact integer arithmetic on microseconds.
    """
    micros = F.unix_micros(_col(ts))
    seconds = F.lit(width_seconds) if isinstance(width_seconds, int) else width_seconds
    width = seconds.cast("long") * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, width))


def is_finite(value) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    value = _col(value)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


# Seconds per unit of a duration text such as '30 seconds' or '1 hour'.
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(width) -> int:
    """Seconds of a window width given as an int or as text like '5 minutes'."""
    if isinstance(width, int):
        return width
    count, unit = str(width).strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unsupported width {width!r}")
    return int(count) * _UNIT_SECONDS[unit]
