"""Parse senders' timestamp strings to epoch milliseconds. Unparseable input returns null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    right,
    try_reflect,
    try_to_timestamp,
    unix_millis,
    when,
)

from tarry.functions.binding import let
from tarry.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, bucket, utc_date

_WEEKDAY = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE = r"(?:GMT|UTC|[+-](?:[01]\d|2[0-3])[0-5]\d)"

# Supported timestamp formats, as (validation regex, datetime pattern) pairs.
_SLASH_FORMAT = (rf"^\d{{4}}/\d\d/\d\d {_TIME_OF_DAY}\z", "yyyy/MM/dd HH:mm:ss")
_ZONED_FORMAT = (
    rf"^(?:{_WEEKDAY}, )?(\d\d {_MONTH} \d{{4}} {_TIME_OF_DAY}) {_ZONE}\z",
    "dd MMM yyyy HH:mm:ss",
)
_YEAR_LAST_FORMAT = (
    rf"^{_WEEKDAY} ({_MONTH} \d\d {_TIME_OF_DAY} \d{{4}})\z",
    "MMM dd HH:mm:ss yyyy",
)
_MONTH_FIRST_FORMAT = (rf"^\d\d/\d\d/\d{{4}} {_TIME_OF_DAY}\z", "MM/dd/yyyy HH:mm:ss")

_LAST_TWO_DIGIT_YEAR = 2044
_CENTURY_MS = 36_525 * DAY_MS


def _parse_as_utc(
    text: Column, regex: str, datetime_format: str, group: int = 0
) -> Column:
    local_time = regexp_extract(text, regex, group) if group else text
    timestamp = try_to_timestamp(
        concat(local_time, lit("Z")), lit(datetime_format + "X")
    )
    return when(text.rlike(regex), unix_millis(timestamp))


def parse_slash_time_ms(text: Column) -> Column:
    """Read `2025/03/17 09:30:00`, which is UTC."""
    return _parse_as_utc(text, *_SLASH_FORMAT)


def parse_zoned_time_ms(text: Column) -> Column:
    """Read `Mon, 17 Mar 2025 17:30:00 +0800`. The weekday is optional and ignored."""
    hhmm = right(text, lit(5)).try_cast("int")
    is_named_zone = text.endswith("GMT") | text.endswith("UTC")
    offset_ms = when(is_named_zone, 0).otherwise(
        bucket(hhmm, 100) * HOUR_MS + hhmm % 100 * MINUTE_MS
    )
    return _parse_as_utc(text, *_ZONED_FORMAT, group=1) - offset_ms


def current_time_ms(text: Column) -> Column:
    """Parse the two timestamp formats that senders are expected to use."""
    return coalesce(parse_slash_time_ms(text), parse_zoned_time_ms(text))


def retired_time_ms(text: Column) -> Column:
    """Read `Mon Mar 17 09:30:00 2025` and `03/17/2025 09:30:00`, both UTC, from old senders."""
    return coalesce(
        _parse_as_utc(text, *_YEAR_LAST_FORMAT, group=1),
        _parse_as_utc(text, *_MONTH_FIRST_FORMAT),
    )


def free_form_time_ms(text: Column) -> Column:
    """Read whatever the JDK's lenient date parser accepts, such as `Mar 17, 2025 9:30 AM`.

    That parser takes the last zone it meets, so a leading `UTC` is a default that keeps the
    machine's own zone out. It also lets impossible dates roll over: 30 February is 2 March.
    Its century for two-digit years moves with the calendar; here they always mean 1945 to 2044.
    """

    def apply_century_pivot(ms: Column) -> Column:
        year = F.year(utc_date(when(ms.between(0, 2 * _CENTURY_MS), ms)))
        year_str = year.cast("string")
        is_two_digit_year = text.contains(right(year_str, lit(2))) & ~text.contains(
            year_str
        )
        return when(
            (year > _LAST_TWO_DIGIT_YEAR) & is_two_digit_year, ms - _CENTURY_MS
        ).otherwise(ms)

    zoned_text = concat(lit("UTC "), text)
    parsed_ms = try_reflect(lit("java.util.Date"), lit("parse"), zoned_text).try_cast(
        "long"
    )
    return let(parsed_ms, apply_century_pivot)


def lenient_time_ms(text: Column) -> Column:
    """Parse the current timestamp formats, falling back to free-form parsing."""
    return coalesce(current_time_ms(text), free_form_time_ms(text))


def get_time_parser(free_form_times: bool) -> Callable[[Column], Column]:
    """Return the timestamp parser shared by a stream and the jobs that rebuild its totals."""
    return lenient_time_ms if free_form_times else current_time_ms
