"""UTC time arithmetic on epoch microseconds, so that no result depends on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The two accepted source timestamp formats: second or millisecond precision, always UTC.
QUOTE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z\z"


def quote_time(text: Column) -> Column:
    """Parse a source timestamp, returning null for unsupported formats and invalid dates."""
    return when(text.rlike(QUOTE_TIME_PATTERN), text.try_cast("timestamp"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period(instant: Column | str, width_micros: int) -> Column:
    """Return the index of the ``width_micros`` time bucket containing ``instant``, counted from the Unix epoch."""
    return floor_div(unix_micros(instant), width_micros)


def period_start(instant: Column | str, width_micros: int) -> Column:
    """Return the start of the ``width_micros`` time bucket containing ``instant``."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(width_micros)))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(period(instant, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(micros_between(start, end), MILLISECOND)


def format_utc(instant: Column | str, template: str) -> Column:
    """Fill a printf ``template`` with the UTC date, hour, minute, second and microsecond."""
    time_parts = [
        floor_div(pmod(unix_micros(instant), lit(modulus)), unit)
        for modulus, unit in (
            (DAY, HOUR),
            (HOUR, MINUTE),
            (MINUTE, SECOND),
            (SECOND, 1),
        )
    ]
    date = utc_day(instant).cast("string")
    return when(date.isNotNull(), format_string(template, date, *time_parts))


def iso_stamp(instant: Column | str) -> Column:
    """Format ``instant`` as ISO-8601 in UTC, always with six fractional digits so strings sort chronologically."""
    return format_utc(instant, "%sT%02d:%02d:%02d.%06dZ")


def utc_time(run_ts: datetime | None = None) -> datetime:
    """Return ``run_ts`` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    ts = run_ts or datetime.now(UTC)
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def format_run_timestamp(run_ts: datetime | None = None) -> Column:
    """Return ``utc_time(run_ts)`` as an ISO-8601 string literal."""
    return lit(
        utc_time(run_ts).replace(tzinfo=None).isoformat(timespec="microseconds") + "Z"
    )
