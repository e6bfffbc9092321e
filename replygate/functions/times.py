"""Arithmetic on UTC ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and shift timestamps that
fall in a daylight-saving gap. Interval arithmetic relative to the epoch avoids this.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    floor,
    lit,
    pmod,
    unix_micros,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the epoch as an exact decimal."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return (timestamp - expr(_EPOCH)).cast("decimal(19,6)")


def epoch_millis(timestamp: Column | str) -> Column:
    """Return whole milliseconds since the epoch, rounded down."""
    return floor(epoch_seconds(timestamp) * 1_000).cast("bigint")


def epoch_micros(timestamp: Column | str) -> Column:
    return (epoch_seconds(timestamp) * SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its fixed-length interval."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - pmod(micros, lit(interval_micros)))


def utc_literal(timestamp: datetime) -> Column:
    """Return a literal for a UTC datetime. ``F.lit`` alone would interpret it in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    return from_epoch_micros(unix_micros(current_timestamp()))
