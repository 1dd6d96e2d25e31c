"""Tests for refreshing models and scores after late-arriving data, using short training runs."""

from datetime import timedelta

from tests.building import (
    SATURDAY,
    make_calendar_df,
    make_days_df,
    make_days_with_peak,
    nth_saturday,
    collect_sorted_tuples,
)
from wayclock.operators import series
from wayclock.period import Period

FORTNIGHT = Period(SATURDAY, nth_saturday(2))


def day(offset: int):
    return SATURDAY + timedelta(days=offset)


def test_training_day_changes_within_one_microsecond_are_ignored(spark):
    def make_shifted_sequences(shifts_us: dict[str, float]):
        days = [
            (*key, [hours + shift_us / 3.6e9 for hours in values])
            for route, shift_us in shifts_us.items()
            for *key, values in make_days_with_peak(route, 3)
        ]
        return series.build_sequences(
            make_days_df(spark, days), make_calendar_df(spark), training_days=2
        )

    stored_df = make_shifted_sequences({"a": 0, "b": 0, "gone": 0})
    updated_df = make_shifted_sequences({"a": 1, "b": 1.01, "new": 0})
    assert (
        collect_sorted_tuples(series.keep_unchanged_training(stored_df, updated_df))
        == collect_sorted_tuples(stored_df)[:2] + collect_sorted_tuples(updated_df)[2:]
    )
