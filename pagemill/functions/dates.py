"""Parse HTTP dates and format the 14-digit date stamps used in page keys.

Everything is computed from epoch seconds, so results are independent of the session time zone and locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    dayofmonth,
    expr,
    find_in_set,
    lit,
    lower,
    lpad,
    make_date,
    nullifzero,
    pmod,
    sequence,
    shiftright,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    transform,
    try_element_at,
    try_make_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from pagemill.functions.base import expression, extract_leading_groups

WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTHS = "January February March April May June July August September October November December".split()

# UTC offsets in hours for the time zone abbreviations that servers send. Each offset is fixed year-round.
ZONE_OFFSET_HOURS = {
    "GMT": 0,
    "UTC": 0,
    "WET": 0,
    "CET": 1,
    "WEST": 1,
    "BST": 1,
    "CEST": 2,
    "EET": 2,
    "EEST": 3,
    "EDT": -4,
    "EST": -5,
    "CDT": -5,
    "CST": -6,
    "MDT": -6,
    "MST": -7,
    "PDT": -7,
    "PST": -8,
}

# The fields after the year in each stamp format: yyyymmddhhmmss (legacy) and yyyyMMddHHmmss (sortable).
# Existing consumers expect the legacy format, which has the minute in place of the month and doesn't
# distinguish AM from PM. `date_format` isn't used because it depends on the session time zone.
LEGACY_STAMP_FIELDS = ("minute", "day", "clock_hour", "minute", "second")
SORTABLE_STAMP_FIELDS = ("month", "day", "hour", "minute", "second")

SECONDS_PER_DAY = 86_400


def _short_name_pattern(names: list[str]) -> str:
    return "|".join(name[:3] for name in names)


def _short_or_full_name_pattern(names: list[str]) -> str:
    return "|".join([_short_name_pattern(names), *names])


_HTTP_DATE_PATTERN = (
    rf"(?i)(?:{_short_or_full_name_pattern(WEEKDAYS)}), +(\d\d?) +({_short_or_full_name_pattern(MONTHS)}) +(\d{{4}})"
    r" +(\d\d?):(\d\d?):(\d\d?) +"
    rf"(?:({'|'.join(ZONE_OFFSET_HOURS)})|(?:(?=.\d{{4}})|GMT(?=.\d\d:))([+-])([01]\d|2[0-3]):?([0-5]\d))(?![^ ])"
)

_TIME_PATTERN = r"\d\d:\d\d:[0-5]\d"
_RFC850_PATTERN = rf"\A(?:{'|'.join(WEEKDAYS)}), \d\d-(?:{_short_name_pattern(MONTHS)})-\d\d {_TIME_PATTERN} GMT\z"
_ASCTIME_PATTERN = rf"\A(?:{_short_name_pattern(WEEKDAYS)}) (?:{_short_name_pattern(MONTHS)}) [ 1-3]\d {_TIME_PATTERN} (?!0000)\d{{4}}\z"
_ISO8601_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_TIME_PATTERN}Z\z"

_LEGACY_STAMP_PATTERN = (
    r"\A\d{4}([0-5]\d)(?:0[1-9]|[12]\d|3[01])(?:0[1-9]|1[0-2])\1[0-5]\d\z"
)


def _month_number(month_name: Column) -> Column:
    short_names = ",".join(month[:3].lower() for month in MONTHS)
    return nullifzero(find_in_set(lower(substring(month_name, 1, 3)), lit(short_names)))


def _parse_int_at(text: Column, position: int, num_digits: int = 2) -> Column:
    return substring(text, position, num_digits).try_cast("int")


def _make_utc_timestamp(
    year: Column, month: Column, day: Column, time_str: Column
) -> Column:
    """Build a UTC timestamp from date parts and an `HH:MM:SS` string, or return null if they are invalid."""
    hour, minute, second = (_parse_int_at(time_str, position) for position in (1, 4, 7))
    return try_make_timestamp(year, month, day, hour, minute, second, lit("UTC"))


@expression
def http_date_fields(header: Column) -> Column:
    """Extract the raw fields of a Date header, to be stored in a column and passed to `http_instant`."""
    return extract_leading_groups(header, _HTTP_DATE_PATTERN, 10, "#")


@expression
def http_instant(fields: Column) -> Column:
    """The instant in a header like `Tue, 15 Nov 2016 20:12:31 GMT`, or null.

    The weekday isn't checked, and numbers out of range roll over: 31 November is 1 December.
    """
    day, year, hour, minute, second, offset_hours, offset_minutes = (
        fields[position].try_cast("long") for position in (0, 2, 3, 4, 5, 8, 9)
    )
    zone_offsets = expr(
        "map({})".format(
            ", ".join(f"'{name}', {hours}" for name, hours in ZONE_OFFSET_HOURS.items())
        )
    )
    total_offset_minutes = coalesce(
        try_element_at(zone_offsets, upper(fields[6])) * 60,
        when(fields[7] == "-", -1).otherwise(1) * (offset_hours * 60 + offset_minutes),
    )
    month_start = make_date(year.cast("int"), _month_number(fields[1]), lit(1))
    epoch_days = unix_date(month_start) + day - 1
    return timestamp_seconds(
        ((epoch_days * 24 + hour) * 60 + minute - total_offset_minutes) * 60 + second
    )


@expression
def rfc850_instant(header: Column) -> Column:
    """Parse an RFC 850 date like `Tuesday, 05-Jul-16 20:12:31 GMT`. Years 70-99 map to 19xx."""
    datetime_str = substring_index(header, ", ", -1)
    year = _parse_int_at(datetime_str, 8)
    full_year = year + when(year >= 70, 1900).otherwise(2000)
    month = _month_number(substring(datetime_str, 4, 3))
    instant = _make_utc_timestamp(
        full_year, month, _parse_int_at(datetime_str, 1), substring(datetime_str, 11, 8)
    )
    return when(header.rlike(_RFC850_PATTERN), instant)


@expression
def asctime_instant(header: Column) -> Column:
    """Parse an asctime date like `Tue Nov 15 20:12:31 2016`, assuming UTC."""
    year = _parse_int_at(header, 21, 4)
    month = _month_number(substring(header, 5, 3))
    instant = _make_utc_timestamp(
        year, month, _parse_int_at(header, 9), substring(header, 12, 8)
    )
    return when(header.rlike(_ASCTIME_PATTERN), instant)


@expression
def iso_instant(header: Column) -> Column:
    """Parse an ISO 8601 timestamp like `2016-11-15T20:12:31Z`."""
    year = _parse_int_at(header, 1, 4)
    month = _parse_int_at(header, 6)
    day = _parse_int_at(header, 9)
    return when(
        header.rlike(_ISO8601_PATTERN),
        _make_utc_timestamp(year, month, day, substring(header, 12, 8)),
    )


@expression
def period_start(instant: Column, *, seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window of `seconds` seconds."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "SECOND", unix_seconds(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


@expression
def utc_day(instant: Column) -> Column:
    return _to_utc_timestamp_ntz(instant).cast("date")


@expression
def micros_between(earlier: Column, later: Column) -> Column:
    return unix_micros(later) - unix_micros(earlier)


@expression
def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the difference between two timestamps, floored to whole seconds."""
    return unix_seconds(timestamp_micros(micros_between(earlier, later)))


@expression
def date_stamp(instant: Column, *, legacy: bool = True) -> Column:
    """Format a timestamp as 14 digits in UTC, using LEGACY_STAMP_FIELDS or SORTABLE_STAMP_FIELDS."""
    utc_timestamp = _to_utc_timestamp_ntz(instant)
    fields = {
        "month": F.month(utc_timestamp),
        "day": dayofmonth(utc_timestamp),
        "hour": F.hour(utc_timestamp),
        "clock_hour": (F.hour(utc_timestamp) + 11) % 12 + 1,
        "minute": F.minute(utc_timestamp),
        "second": F.second(utc_timestamp),
    }
    numeric_stamp = F.year(utc_timestamp).cast("long")
    for name in LEGACY_STAMP_FIELDS if legacy else SORTABLE_STAMP_FIELDS:
        numeric_stamp = numeric_stamp * 100 + fields[name]
    return lpad(numeric_stamp.cast("string"), 14, "0")


@expression
def legacy_stamp_instants(stamp: Column) -> Column:
    """Return all candidate timestamps since 1970 for a legacy stamp: at most 24 (12 months, AM or PM)."""
    year = _parse_int_at(stamp, 1, 4)
    minute, day, hour_12, second = (
        _parse_int_at(stamp, position) for position in (5, 7, 9, 13)
    )

    def build_candidate(index: Column) -> Column:
        month = shiftright(index, 1) + 1
        hour = hour_12 % 12 + index % 2 * 12
        return try_make_timestamp(year, month, day, hour, minute, second, lit("UTC"))

    candidates = array_compact(transform(sequence(lit(0), lit(23)), build_candidate))
    return when(
        stamp.rlike(_LEGACY_STAMP_PATTERN) & (year >= 1970), candidates
    ).otherwise(array())
