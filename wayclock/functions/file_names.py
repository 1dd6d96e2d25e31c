"""Build and parse input and export file names, which encode dates, corridors and routes.

==============  ===================================================
daily log       ``<yyyy>_<m>_BTdata/Data<mon><d>.csv``
corridor list   ``Corridor_<corridor>.csv``
route profile   ``Corridor_<corridor>_<direction>/<mm_dd_yy>.csv``
route series    ``<weekday>/route_<route_id>_<weekday>.csv``
==============  ===================================================
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    format_string,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from wayclock.functions.dates import WEEKDAYS, parse_date

# Month abbreviations used by the loggers.
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTH_PARTS = "|".join(
    f"{number}_BTdata/Data{name}" for number, name in enumerate(_MONTHS, start=1)
)

_LOG_FILE = rf"(?<year>(?!0000)[0-9]{{4}})_(?=(?<month>[0-9]+))(?:{_MONTH_PARTS})(?<day>[1-9][0-9]?)\.csv"
_CORRIDOR_FILE = r"(?s)\ACorridor_(.+)\.csv\z"
_SERIES_FILE = rf"\A({'|'.join(WEEKDAYS)})/route_([A-Za-z0-9_]+)_\1\.csv\z"


def source_file_name() -> Column:
    """Return a row's source path as ``<folder>/<name>.csv``, even if that is a directory of part files."""
    path = col("_metadata.file_path")
    return when(
        col("_metadata.file_name").startswith("part-"),
        substring_index(substring_index(path, "/", -3), "/", 2),
    ).otherwise(substring_index(path, "/", -2))


def log_file_name(day: date) -> str:
    """Build the daily log file name for a service date."""
    return (
        f"{day.year:04d}_{day.month}_BTdata/Data{_MONTHS[day.month - 1]}{day.day}.csv"
    )


def log_file_date(name: Column) -> Column:
    """Parse the service date from a daily log file name, returning null if the name or date is invalid."""
    return parse_date(name, _LOG_FILE)


def parse_corridor_from_file_name(name: Column) -> Column:
    """Extract the corridor from a corridor list file name, returning null if the name does not match."""
    return when(name.rlike(_CORRIDOR_FILE), regexp_extract(name, _CORRIDOR_FILE, 1))


def profile_file_name(corridor: Column, direction: Column, day: Column) -> Column:
    """Build the profile export file name for a route and day."""
    return format_string(
        "Corridor_%s_%s/%s.csv", corridor, direction, date_format(day, "MM_dd_yy")
    )


def series_file_name(route_id: Column, weekday: Column) -> Column:
    """Build the series file name for a route and weekday."""
    return concat(weekday, lit("/route_"), route_id, lit("_"), weekday, lit(".csv"))


def series_file_route(name: Column) -> Column:
    """Extract the route id from a series file name, returning an empty string if the name does not match."""
    return regexp_extract(name, _SERIES_FILE, 2)


def series_file_weekday(name: Column) -> Column:
    """Extract the weekday from a file name that ``series_file_route`` accepts."""
    return substring_index(name, "/", 1)
