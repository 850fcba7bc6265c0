"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `date_format` and `unix_seconds` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers use only interval arithmetic, so
their results do not depend on the time zone. Time grids use 0001-01-01 00:00:00 as their origin,
which keeps all offsets non-negative.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, to_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Sensor message timestamp format: 'YYYY-MM-DD hh:mm:ss', with optional zero padding.
_MESSAGE_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def duration(seconds: int) -> Column:
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def microsecond() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")


def to_seconds(ts: ColumnOrName) -> Column:
    """Return the number of whole seconds since the grid origin."""
    return (to_column(ts) - F.expr(_ORIGIN)).cast("long")


def to_micros(ts: ColumnOrName) -> Column:
    """Return the number of microseconds since the grid origin."""
    whole_seconds = to_seconds(ts)
    fraction = to_column(ts) - F.expr(_ORIGIN) - whole_seconds.cast("interval second")
    return whole_seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast(
        "long"
    )


def from_micros(micros: ColumnOrName) -> Column:
    return F.expr(_ORIGIN) + microsecond() * to_column(micros)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return interval_to_seconds(to_column(end) - to_column(start))


def step_at_or_before(ts: ColumnOrName, step_seconds: int) -> Column:
    """Return the index of the last grid point at or before `ts`."""
    return F.call_function("div", to_seconds(ts), F.lit(step_seconds))


def step_at_or_after(ts: ColumnOrName, step_seconds: int) -> Column:
    """Return the index of the first grid point at or after `ts`."""
    ceil_offset = duration(step_seconds) - microsecond()
    return step_at_or_before(to_column(ts) + ceil_offset, step_seconds)


def steps_between(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return grid indices from `first` to `last` inclusive. An empty range gives null, which explodes to no rows."""
    return F.when(to_column(first) <= to_column(last), F.sequence(first, last))


def step_to_timestamp(step: ColumnOrName, step_seconds: int) -> Column:
    """Convert a grid index to its timestamp."""
    return F.expr(_ORIGIN) + (to_column(step) * step_seconds).cast("interval second")


def floor_to(ts: ColumnOrName, step_seconds: int) -> Column:
    return step_to_timestamp(step_at_or_before(ts, step_seconds), step_seconds)


def parse_message_time(text: ColumnOrName) -> Column:
    """Parse a message timestamp, returning null for other formats and invalid dates."""
    return F.when(
        to_column(text).rlike(_MESSAGE_TIME_PATTERN),
        to_column(text).try_cast("timestamp_ntz"),
    )


def format_message_time(ts: ColumnOrName) -> Column:
    return floor_to(ts, 1).cast("string")
