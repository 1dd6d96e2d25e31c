"""Tests that models trained with their full settings outperform naive baselines on realistic series."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from wayclock.operators.keys import SERIES_KEY, SERIES_DAY_KEY
from wayclock.queries import modelling, sql


def load_points(data_dir: str) -> pd.DataFrame:
    """Load all points and add ``flat_error_h``, the absolute error of predicting each series' training mean."""
    points = run_sql(sql.build_statement("series_points"), data_dir).to_pandas()
    training_h = points.travel_time.where(points.split != "test")
    means = training_h.groupby([points[key] for key in SERIES_KEY]).transform("mean")
    return points.assign(flat_error_h=(points.travel_time - means).abs())


def test_autoencoders_beat_mean_baseline_on_held_out_days(spark, small_dataset):
    points = load_points(small_dataset)
    scores = modelling.score_routes(spark, small_dataset).toPandas()
    joined = points.merge(
        scores, on=[*SERIES_DAY_KEY, "pos", "split", "holiday", "travel_time"]
    )
    assert len(joined) == len(points) == len(scores)
    held_out = joined[joined.split == "test"]
    assert (
        0 < held_out.abs_error_h.mean(skipna=False) < 0.5 * held_out.flat_error_h.mean()
    )


def test_shared_autoencoder_beats_mean_baseline_on_held_out_days(spark, medium_dataset):
    points = load_points(medium_dataset)
    held_out = (
        modelling.fit_shared_autoencoder(spark, medium_dataset)
        .where("split = 'test'")
        .toPandas()
    )
    assert (
        0
        < held_out.mae_h.mean(skipna=False)
        < 0.7 * points[points.split == "test"].flat_error_h.mean()
    )


def test_forecasts_beat_last_value_baseline(spark, medium_dataset):
    forecasts = modelling.forecast_route_times(spark, medium_dataset).toPandas()
    mae = (
        forecasts[["forecast_h", "last_known_h"]]
        .sub(forecasts.travel_time, axis=0)
        .abs()
        .mean(skipna=False)
    )
    assert mae.forecast_h < 0.8 * mae.last_known_h


def test_six_clusters_explain_most_day_shape_variance(spark, medium_dataset):
    values = load_points(medium_dataset).pivot(
        index=SERIES_DAY_KEY, columns="pos", values="travel_time"
    )
    assignments = (
        modelling.cluster_day_shapes(spark, medium_dataset)
        .toPandas()
        .set_index(SERIES_DAY_KEY)
    )
    shapes = values.div(values.mean(axis=1), axis=0).loc[assignments.index].to_numpy()
    centroids = np.stack(
        [shapes[assignments.cluster_no == cluster].mean(axis=0) for cluster in range(6)]
    )
    min_squared_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    assert assignments.squared_distance.to_numpy() == pytest.approx(
        min_squared_distances
    )
    assert (
        min_squared_distances.sum() < 0.5 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    )
