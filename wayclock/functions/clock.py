"""Time-of-day and duration expressions.

Loggers report decimal hours and seconds. Both are converted to integer microseconds once, so that slot
boundaries, thresholds and sums are exact and independent of aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, greatest, least, lit, sequence, signum

from wayclock.functions.numbers import integer_divide

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Slots are five-minute buckets labelled by their end time, from 00:00 (slot 0) to 24:00 (slot 288).
SLOT_MINUTES = 5
SLOT_US = SLOT_MINUTES * MINUTE_US
LAST_SLOT = DAY_US // SLOT_US
SLOTS_PER_DAY = LAST_SLOT + 1

# The models use daytime slots only: the 180 slots with end times from 06:05 to 21:00.
DAYTIME_POINTS = 180
FIRST_DAYTIME_SLOT = 73
LAST_DAYTIME_SLOT = FIRST_DAYTIME_SLOT + DAYTIME_POINTS - 1


def fits_micros(duration: Column, unit_us: int) -> Column:
    """Check whether a duration is non-null, finite and representable as 64-bit microseconds."""
    return duration.isNotNull() & (F.abs(duration * float(unit_us)) < 2.0**63)


def to_micros(duration: Column, unit_us: int) -> Column:
    """Convert a duration to integer microseconds, rounding half away from zero."""
    return (duration * float(unit_us) + signum(duration) * 0.5).try_cast("bigint")


def to_hours(micros: Column) -> Column:
    """Convert microseconds to decimal hours."""
    return micros.cast("double") / float(HOUR_US)


def mean_hours(total_us: Column, count: Column) -> Column:
    """Return the mean, in hours, of ``count`` durations that sum to ``total_us``."""
    return to_hours(total_us.cast("double") / count)


def to_slot(time_us: Column) -> Column:
    """Round a time up to its five-minute slot: 08:00:00 is slot 96 and 08:00:01 is slot 97."""
    clamped_us = least(greatest(time_us, lit(0)), lit(DAY_US))
    return integer_divide(clamped_us + (SLOT_US - 1), SLOT_US).cast("int")


def hour_of_day(time_us: Column) -> Column:
    """Return the hour of day for a time; negative times are clamped to hour 0."""
    return integer_divide(greatest(time_us, lit(0)), HOUR_US).cast("int")


def slot_grid() -> Column:
    """Return all slots of a day as an array."""
    return sequence(lit(0), lit(LAST_SLOT))


def slot_label(slot: Column) -> Column:
    """Format a slot's end time as ``HH:MM``."""
    minutes = slot * SLOT_MINUTES
    return format_string("%02d:%02d", integer_divide(minutes, 60), minutes % 60)
