"""Date labels and strict date parsing, independent of the session time zone."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayname,
    dayofweek,
    hour,
    lit,
    minute,
    regexp_replace,
    second,
    timestamp_add,
    translate,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# The day-first formats supported by ``parse_day_first``, each mapped to its regex.
DAY_FIRST_FORMATS = {
    f"d{sep}m{sep}{year}": f"[0-9]{{1,2}}[{sep}][0-9]{{1,2}}[{sep}][0-9]{{{len(year)}}}"
    for sep in "/-."
    for year in ("yyyy", "yy")
}

_PADDED_DATE = r"(?<day>[0-9]{2})/(?<month>[0-9]{2})/(?<year>(?!0000)[0-9]{4})"
_TIMESTAMP_PATTERN = (
    r"(?<day>[0-9]{1,2})/(?<month>[0-9]{1,2})/(?<year>(?!0000)[0-9]{4})"
    r"(?<time> (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
)


def weekday_name(day: Column) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return dayname(day)


def weekday_number(day: Column) -> Column:
    """Return the weekday number, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(day) - 1


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def second_of_day(timestamp: Column) -> Column:
    """Return the seconds since midnight for a ``timestamp_ntz``."""
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date using a regex with ``year``, ``month`` and ``day`` groups.

    Return null unless the entire string matches and the date is valid.
    """
    return _match_and_reformat(text, pattern, "${year}-${month}-${day}").try_cast(
        "date"
    )


def parse_padded_date(text: Column) -> Column:
    """Parse a strict ``dd/mm/yyyy`` date, returning null for any other input."""
    return parse_date(text, _PADDED_DATE)


def parse_stamp(text: Column, date_format: str | None = None) -> Column:
    """Parse a strict ``d/m/yyyy[ H:mm[:ss]]`` string as ``timestamp_ntz``, returning null for any other input.

    ``date_format`` overrides the format with a Spark datetime pattern, such as ``d/M/yy[ H:mm]``.
    """
    if date_format is None:
        return _match_and_reformat(
            text, _TIMESTAMP_PATTERN, "${year}-${month}-${day}${time}"
        ).try_cast("timestamp_ntz")
    utc_timestamp = try_to_timestamp(concat(text, lit("|Z")), lit(f"{date_format}|X"))
    return timestamp_add(
        "SECOND", unix_seconds(utc_timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def parse_day_first(
    text: Column, formats: Collection[str] = tuple(DAY_FIRST_FORMATS)
) -> Column:
    """Parse like ``parse_stamp``, accepting any of ``formats``, such as ``d.m.yy``. A two-digit year means 20yy."""
    if not formats or not set(formats) <= set(DAY_FIRST_FORMATS):
        raise ValueError(f"date forms must be some of {', '.join(DAY_FIRST_FORMATS)}")
    matches_format = text.rlike(
        rf"\A(?:{'|'.join(DAY_FIRST_FORMATS[fmt] for fmt in formats)})(?: |\z)"
    )
    normalized = regexp_replace(
        translate(text, "-.", "//"), r"/(?=[0-9]{2}(?: |\z))", "/20"
    )
    return when(matches_format, parse_stamp(normalized))


def _match_and_reformat(text: Column, pattern: str, template: str) -> Column:
    """Validate and reformat a string in one regex pass. Non-matching input leaves the template's groups empty."""
    return regexp_replace(text, rf"(?s)\A(?:{pattern}|.*)\z", template)
