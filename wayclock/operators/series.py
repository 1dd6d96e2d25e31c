"""Transform series lines or route profiles into model input, with one row per series and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    least,
    lit,
    md5,
    row_number,
    size,
    struct,
    transform,
    when,
)

from wayclock.functions.arrays import absolute_differences, collect_sorted
from wayclock.functions.clock import (
    DAYTIME_POINTS,
    FIRST_DAYTIME_SLOT,
    HOUR_US,
    SLOTS_PER_DAY,
)
from wayclock.functions.dates import weekday_name
from wayclock.functions.numbers import integer_divide
from wayclock.operators.keys import ROUTE_KEY, ROUTE_DAY_KEY, SERIES_KEY, SERIES_DAY_KEY
from wayclock.operators.skew import (
    as_lookup,
    split_and_count,
    split_by_counts,
    repartition_if_large,
)

# Columns needed to aggregate valid lines by day.
LINE_COLUMNS = [*SERIES_DAY_KEY, "second_of_day", "line_id", "travel_time"]

# A series' earliest days are its training days. The first FIT_PERCENT % are for fitting, the rest for validation.
TRAINING_DAYS = 28
FIT_PERCENT = 80

# Settings for the random split, an alternative to the chronological split.
SHUFFLE_TRAIN_PERCENT = 75
SHUFFLE_SEED = 42


def flag_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``holiday``: 1 if ``service_date`` is in the holiday calendar, else 0."""
    holidays = calendar.select(
        col("holiday_date").alias("service_date"), lit(1).alias("holiday")
    )
    return df.join(holidays, "service_date", "left").select(
        *df.columns, coalesce("holiday", lit(0)).alias("holiday")
    )


def order_series(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each valid line with ``seq`` (its position in the series), ``day_index`` and ``holiday``.

    Each day's index and first ``seq`` are derived from daily counts, so lines are only sorted within a day.
    """
    running_count = F.sum("n_lines").over(
        Window.partitionBy(*SERIES_KEY).orderBy("service_date")
    )
    days = _with_day_index(count_lines_per_day(lines)).withColumn(
        "first_seq", running_count - col("n_lines")
    )
    days = as_lookup(flag_holidays(days, calendar))
    groups = split_by_counts(
        lines, SERIES_DAY_KEY, days.withColumnRenamed("n_lines", "count")
    )
    numbered = groups.with_running_totals(
        SERIES_DAY_KEY, ["second_of_day", "line_id"], {"lines": lit(1)}
    ).together()
    seq = (col("first_seq") + col("lines_so_far") - 1).alias("seq")
    return numbered.join(days, SERIES_DAY_KEY).select(
        *SERIES_KEY,
        seq,
        "service_date",
        "second_of_day",
        "day_index",
        "travel_time",
        "holiday",
    )


def pack_days(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per series-day, with a ``status`` and ``observed_h`` sorted by time and line order.

    A day is ``full`` if it has exactly 180 valid lines, and otherwise ``short`` or ``long``. 181 lines are enough
    to classify a day as long, so any further lines are dropped.

    The input is scanned twice, first to count the lines. Normal-sized days are then sorted in partitions of bounded
    size. For skewed days, Spark also applies the rank filter before the shuffle, so no task receives the whole day.
    """
    groups, n_light = split_and_count(lines.select(*LINE_COLUMNS), SERIES_DAY_KEY)
    return groups.apply(
        lambda light: _collect_day_values(
            repartition_if_large(light, SERIES_DAY_KEY, n_light)
        ),
        _collect_day_values,
    ).together()


def filter_full_days(packed_days: DataFrame) -> DataFrame:
    """Keep the ``full`` days from ``pack_days`` and drop the ``status`` column."""
    return packed_days.filter(col("status") == "full").drop("status")


def full_days(lines: DataFrame) -> DataFrame:
    """Return the days that have exactly 180 valid lines, with their values in ``observed_h``."""
    return filter_full_days(pack_days(lines))


def count_lines_per_day(lines: DataFrame) -> DataFrame:
    """Count the lines per series and day as ``n_lines``."""
    return lines.groupBy(*SERIES_DAY_KEY).agg(count("*").alias("n_lines"))


def profiles_to_days(
    profiles: DataFrame, first_slot: int = FIRST_DAYTIME_SLOT
) -> DataFrame:
    """Collect each route-day's 180 slots from ``first_slot`` into a full day of its route and weekday series."""
    if not 0 <= first_slot < SLOTS_PER_DAY - DAYTIME_POINTS:
        raise ValueError(
            f"a day has no {DAYTIME_POINTS} slots from slot {first_slot} that end before midnight"
        )
    daytime = profiles.filter(
        col("slot").between(first_slot, first_slot + DAYTIME_POINTS - 1)
    )
    days = daytime.groupBy(*ROUTE_DAY_KEY).agg(
        collect_sorted("slot", "total_h").total_h.alias("observed_h")
    )
    return days.withColumns(
        {
            "route_id": concat_ws("_", *ROUTE_KEY),
            "weekday": weekday_name(col("service_date")),
        }
    )


def split_by_date(days: DataFrame, training_days: int = TRAINING_DAYS) -> DataFrame:
    """Add ``day_index`` and ``split``: ``train`` then ``validation`` for the training days, and ``test`` afterwards."""
    n_training = least(
        count("*").over(Window.partitionBy(*SERIES_KEY)), lit(training_days)
    )
    split = (
        when(col("day_index") < integer_divide(n_training * FIT_PERCENT, 100), "train")
        .when(col("day_index") < training_days, "validation")
        .otherwise("test")
    )
    return _with_day_index(days).withColumn("split", split)


def split_at_random(days: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Add ``n_days``, ``n_train_days`` and a ``split`` that randomly assigns each day to ``train`` or ``test``.

    Days are ranked by a hash of the seed and date, so the split is independent of row order and of other series.
    """
    sort_hash = md5(concat_ws(":", lit(seed), "service_date"))
    series_window = Window.partitionBy(*SERIES_KEY)
    is_train = row_number().over(
        series_window.orderBy(sort_hash, "service_date")
    ) <= col("n_train_days")
    return (
        days.withColumn("n_days", count("*").over(series_window).cast("int"))
        .withColumn(
            "n_train_days",
            integer_divide(col("n_days") * SHUFFLE_TRAIN_PERCENT, 100).cast("int"),
        )
        .withColumn("split", when(is_train, "train").otherwise("test"))
    )


def is_training_day() -> Column:
    """Return whether a day is in the train or validation split."""
    return col("split") != "test"


def with_scaler(days: DataFrame) -> DataFrame:
    """Add ``min_h`` and ``max_h``, the minimum and maximum values across each series' training days."""
    series_window = Window.partitionBy(*SERIES_KEY)
    return days.withColumns(
        {
            "min_h": F.min(when(is_training_day(), array_min("observed_h"))).over(
                series_window
            ),
            "max_h": F.max(when(is_training_day(), array_max("observed_h"))).over(
                series_window
            ),
        }
    )


def min_max_scale(hours: Column) -> Column:
    """Scale an array of hours so that ``min_h`` maps to 0 and ``max_h`` to 1. Values are not clipped."""
    return transform(hours, lambda value: (value - col("min_h")) / _scaler_range())


def inverse_min_max_scale(values: Column) -> Column:
    """Invert ``min_max_scale``, converting scaled values back to hours."""
    return transform(values, lambda value: value * _scaler_range() + col("min_h"))


def build_sequences(
    days: DataFrame,
    calendar: DataFrame,
    training_days: int = TRAINING_DAYS,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Build model input from full days: assign splits, flag holidays and scale the values into ``x``.

    The split is chronological, or random if ``shuffle_seed`` is set. A random split also accepts partial days,
    which are included when assigning splits and then dropped.
    """
    split_days = (
        split_by_date(days, training_days)
        if shuffle_seed is None
        else _split_at_random_with_validation(days, shuffle_seed)
    )
    features = flag_holidays(with_scaler(split_days), calendar)
    return features.withColumn("x", min_max_scale(col("observed_h")))


def keep_unchanged_training(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming sequences, reusing a series' stored training days if they are unchanged.

    Training days have changed if their dates or holiday flags differ, or if any value differs by more than one
    microsecond. Smaller differences are floating-point noise from summation order and must not mark a model as stale.
    """
    stored_training, incoming_training = (
        df.filter(is_training_day()) for df in (stored, incoming)
    )
    before, after = (
        df.select(*SERIES_DAY_KEY, struct("observed_h", "holiday").alias(name))
        for df, name in ((stored_training, "before"), (incoming_training, "after"))
    )
    max_diff_h = array_max(
        absolute_differences(col("before.observed_h"), col("after.observed_h"))
    )
    is_same = (F.round(max_diff_h * HOUR_US, 4) <= 1) & (
        col("before.holiday") == col("after.holiday")
    )
    by_series = before.join(after, SERIES_DAY_KEY, "full").groupBy(*SERIES_KEY)
    unchanged_series = by_series.agg(
        bool_and(is_same.eqNullSafe(True)).alias("is_same")
    ).filter("is_same")
    return (
        incoming.filter(~is_training_day())
        .unionByName(incoming_training.join(unchanged_series, SERIES_KEY, "left_anti"))
        .unionByName(stored_training.join(unchanged_series, SERIES_KEY, "left_semi"))
    )


def _collect_day_values(lines: DataFrame) -> DataFrame:
    day_window = Window.partitionBy(*SERIES_DAY_KEY).orderBy("second_of_day", "line_id")
    n_lines = count("*")
    status = (
        when(n_lines < DAYTIME_POINTS, "short")
        .when(n_lines > DAYTIME_POINTS, "long")
        .otherwise("full")
    )
    return (
        lines.withColumn("number", row_number().over(day_window))
        .filter(col("number") <= DAYTIME_POINTS + 1)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            collect_sorted("number", "travel_time").travel_time.alias("observed_h"),
            status.alias("status"),
        )
    )


def _split_at_random_with_validation(days: DataFrame, seed: int) -> DataFrame:
    """Apply ``split_at_random``, keep the full days, and hold out the latest training days for validation."""
    split_days = (
        split_at_random(days, seed)
        .filter(size("observed_h") == DAYTIME_POINTS)
        .drop("n_days", "n_train_days")
    )
    split_window = Window.partitionBy(*SERIES_KEY, "split")
    n_fit_days = integer_divide(count("*").over(split_window) * FIT_PERCENT, 100)
    is_validation = is_training_day() & (
        row_number().over(split_window.orderBy("service_date")) > n_fit_days
    )
    return _with_day_index(
        split_days.withColumn(
            "split", when(is_validation, "validation").otherwise(col("split"))
        )
    )


def _with_day_index(days: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("service_date")
    return days.withColumn("day_index", row_number().over(series_window) - 1)


def _scaler_range() -> Column:
    """Return ``max_h - min_h``, or 1 for a constant series to avoid division by zero."""
    return when(col("max_h") > col("min_h"), col("max_h") - col("min_h")).otherwise(1.0)
