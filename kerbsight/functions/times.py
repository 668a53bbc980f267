"""Event-time and UTC calendar expressions, computed from epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Reports use one-minute windows that slide every 30 seconds.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 30

_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+HH:MM]`` as a timestamp, defaulting to UTC. Invalid input gives null."""
    with_zone = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    )
    return with_zone.when(
        text.rlike(_LOCAL_TIME_PATTERN + _ZONE_OFFSET_PATTERN + r"\z"), text
    ).try_cast("timestamp_ltz")


def time_text(time: Column) -> Column:
    """Format a timestamp in the camera format: ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.when(time.isNotNull(), F.to_csv(F.struct(time), options))


def period(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period(time, seconds) * seconds)


def tracking_minute(time: Column | str) -> Column:
    """Return the epoch minute, within which track ids are unique."""
    return period(time, MINUTE)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(period(time, DAY).cast("int"))


def date_and_hour_columns(time: Column | str) -> dict[str, Column]:
    """Return the ``date`` and ``hour`` (epoch hour) columns used as lookup keys for history tables."""
    return {"date": utc_date(time), "hour": period(time, HOUR)}


def utc_hour(time: Column | str) -> Column:
    """Return the hour of the day in UTC, 0-23."""
    return F.pmod(period(time, HOUR), 24).cast("int")


def fractional_hour(time: Column | str) -> Column:
    """Return the hours since UTC midnight, ignoring fractional seconds: 17:30:00.9 gives 17.5."""
    return F.pmod(F.unix_seconds(time), DAY) / HOUR


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def window_starts(time: Column | str) -> Column:
    """Return an array of the start times of all sliding report windows that contain a timestamp."""
    last_start = period(time, SLIDE_SECONDS) * SLIDE_SECONDS
    return F.array(
        *[
            F.timestamp_seconds(last_start - offset)
            for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
        ]
    )


def window_end(start: Column | str) -> Column:
    """Return the exclusive end of the report window with the given start."""
    return F.timestamp_seconds(F.unix_seconds(start) + WINDOW_SECONDS)
