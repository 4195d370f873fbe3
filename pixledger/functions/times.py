"""Format, parse and compare timestamps independently of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixledger.conventions import LOCAL_ZONE

MICROS_PER_SECOND = 1_000_000

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_SECOND_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return the timestamp literal for a job's output: ``run_time`` if given, otherwise the current time."""
    return F.lit(run_time or datetime.now(UTC))


def _to_utc_ntz(instant: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_local_second(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in ``zone``, truncating fractional seconds."""
    # Use a cast, because date_format would convert through the session time zone and hit its DST gaps.
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(zone), _to_utc_ntz(instant))
    return F.substring_index(local_time.cast("string"), ".", 1)


def format_local_minute(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format a timestamp as ``YYYY-MM-DD-HH:MM`` in ``zone``, truncating seconds."""
    return F.replace(
        F.substring_index(format_local_second(instant, zone), ":", 2),
        F.lit(" "),
        F.lit("-"),
    )


def _make_local_timestamp(text: Column, second: Column, zone: str) -> Column:
    year = F.substring(text, 1, 4).cast("int")
    month, day, hour, minute = (
        F.substring(text, start, 2).cast("int") for start in (6, 9, 12, 15)
    )
    return F.try_make_timestamp(year, month, day, hour, minute, second, F.lit(zone))


def parse_local_minute(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse ``format_local_minute`` output into a timestamp; null for invalid input."""
    well_formed = text.rlike(rf"^{_DATE}-[0-9]{{2}}:[0-9]{{2}}\z")
    return F.when(well_formed, _make_local_timestamp(text, F.lit(0), zone))


def parse_local_second(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse ``format_local_second`` output into a timestamp; null for invalid input."""
    well_formed = text.rlike(rf"^{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]\z")
    return F.when(
        well_formed,
        _make_local_timestamp(text, F.right(text, F.lit(2)).cast("int"), zone),
    )


def sent_time(message: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse an announcement's send time from the local timestamp at the end of its message."""
    return parse_local_second(F.right(message, F.lit(_LOCAL_SECOND_LENGTH)), zone)
