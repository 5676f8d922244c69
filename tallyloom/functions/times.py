"""Date and time helpers that work in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to ``timestamp``, rounded down. Negative before the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros(period_number(timestamp, period) * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the time of day as ``HHmmss.SSSSSS``."""
    micros_of_day = F.pmod(
        F.unix_micros(timestamp), F.lit(to_micros(timedelta(days=1)))
    )
    seconds = F.floor(micros_of_day / 1_000_000)
    hhmmss = (
        F.floor(seconds / 3600) * 10_000
        + F.floor(seconds / 60) % 60 * 100
        + seconds % 60
    )
    return F.concat_ws(
        ".",
        *(
            F.lpad(part.cast("string"), 6, "0")
            for part in (hhmmss, micros_of_day % 1_000_000)
        ),
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if they are non-zero."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")
