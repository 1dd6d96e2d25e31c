"""Tests for data dependencies and reruns in model fitting, persistence and scoring, using short training runs."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import (
    SATURDAY,
    make_calendar_df,
    make_days_df,
    make_days_with_peak,
    nth_saturday,
    collect_sorted_tuples,
)
from wayclock.models import day_shapes, forecasting, linear
from wayclock.operators import series
from wayclock.plans import modelling
from wayclock.sources.series_files import write_series_files


def make_sequences_df(spark, days: list[tuple], *holidays):
    return series.build_sequences(
        make_days_df(spark, days), make_calendar_df(spark, *holidays), training_days=5
    )


def transform_last_day(days: list[tuple], transform) -> list[tuple]:
    return [*days[:-1], (*days[-1][:3], transform(np.array(days[-1][3])).tolist())]


def test_shared_model_predicts_null_without_training_data(spark, output):
    scored_df = modelling.fit_shared_model(
        make_sequences_df(spark, make_days_with_peak("single", 1)), output
    )
    assert collect_sorted_tuples(scored_df, "predicted_h") == [(None,)]


def test_projection_errors_match_eigendecomposition(spark):
    days = make_days_with_peak("a", 30) + [
        ("stuck", "Sat", nth_saturday(week), [0.1] * 180) for week in range(29)
    ]
    split_df = series.split_by_date(make_days_df(spark, days))
    errors_df = linear.compute_projection_errors(
        split_df.filter("split = 'test'"), linear.fit_pca(split_df)
    )

    values = np.array([day[3] for day in days[:30]])
    components = np.linalg.eigh(np.cov(values[:28].T))[1][:, -10:]
    residuals = (values[28:] - values[:28].mean(axis=0)) @ (
        np.eye(180) - components @ components.T
    )
    expected = [
        pytest.approx((10, np.abs(day).mean(), np.sqrt(np.mean(day**2))))
        for day in residuals
    ]
    assert [row[3:] for row in collect_sorted_tuples(errors_df)] == [
        *expected,
        (0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("n_shapes", [1, 3, 6])
def test_day_shape_clustering_is_scale_invariant(spark, n_shapes):
    days = [
        (
            str(shape),
            "Sat",
            nth_saturday(week),
            (2.0**week * (1 + (np.arange(180) // 30 == shape))).tolist(),
        )
        for shape in range(n_shapes)
        for week in range(3)
    ]
    days.append(("zero", "Sat", SATURDAY, [0.0] * 180))
    flagged_df = series.flag_holidays(
        make_days_df(spark, days), make_calendar_df(spark)
    )
    assignments, clusters = day_shapes.cluster_days(flagged_df)
    assert sorted(
        cluster
        for _, cluster in set(
            collect_sorted_tuples(assignments, "route_id", "cluster_no")
        )
    ) == list(range(n_shapes))
    assert collect_sorted_tuples(clusters, "n_days") == [(3,)] * n_shapes


def test_forecast_has_no_data_leakage_within_30_minute_horizon(spark, output):
    def fit_and_forecast(days: list[tuple]) -> list[float]:
        sequences = make_sequences_df(spark, days)
        modelling.store_forecaster(sequences, output)
        forecast_df = forecasting.forecast(
            sequences.filter("split = 'test'"), modelling.load_forecaster(spark, output)
        )
        return [
            row[-1]
            for row in collect_sorted_tuples(
                forecast_df, "service_date", "pos", "forecast_h"
            )
        ]

    days = make_days_with_peak("a", 7)
    baseline = fit_and_forecast(days)
    perturbed = fit_and_forecast(
        transform_last_day(days, lambda day: day + (np.arange(180) >= 100))
    )
    first_affected_index = 174 + 100
    assert perturbed[:first_affected_index] == baseline[:first_affected_index]
    assert perturbed[first_affected_index] != baseline[first_affected_index]
