"""Check model and sketch queries on edge-case data against brute-force results and each other."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from wayclock.operators.keys import LINK_KEY, ROUTE_DAY_KEY, SERIES_KEY, SERIES_DAY_KEY
from wayclock.queries import sql
from wayclock.queries.catalog import discover_queries


@pytest.fixture(scope="module")
def result(spark, awkward_dataset) -> Iterator[Callable[[str], pd.DataFrame]]:
    """Yield a lookup of query results by name. Queries run concurrently, since a small model fit uses only one core."""
    non_sql_queries = {
        name: query
        for name, query in discover_queries().items()
        if name not in sql.list_sql_queries()
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, awkward_dataset).toArrow(), query
            )
            for name, query in non_sql_queries.items()
        }
        yield lambda name: futures[name].result().to_pandas()


@pytest.fixture
def exact(awkward_dataset) -> Callable[[str, str], pd.DataFrame]:
    return lambda views, statement: run_sql(
        sql.prepend_views(f"-- uses: {views}\n{statement}\n"), awkward_dataset
    ).to_pandas()


@pytest.fixture
def scored_points(result) -> pd.DataFrame:
    return result("score_routes").dropna().sort_values([*SERIES_DAY_KEY, "pos"])


def assert_matches_by_key(
    actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9
) -> None:
    """Assert that both DataFrames have the same keys and matching values in the columns of ``expected``."""
    assert len(expected) > 0
    actual, expected = (
        df[expected.columns].sort_values(keys, ignore_index=True)
        for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=rtol, atol=1e-9
    )


def test_every_point_is_scored_unless_its_series_has_one_day(result, exact):
    scores = result("score_routes")
    points = exact("series_points", "FROM series_points")[
        [*SERIES_DAY_KEY, "pos", "split", "holiday", "travel_time"]
    ]
    assert_matches_by_key(scores, points, [*SERIES_DAY_KEY, "pos"])
    assert scores.predicted_h.isna().equals(
        scores.groupby(SERIES_KEY).pos.transform("size") == 180
    )
    np.testing.assert_allclose(
        scores.abs_error_h, (scores.predicted_h - scores.travel_time).abs()
    )


def test_reported_losses_match_losses_recomputed_from_scores(result, scored_points):
    training_points = scored_points[scored_points.split != "test"]
    scale = (
        training_points.groupby(SERIES_KEY).travel_time.transform(np.ptp).replace(0, 1)
    )
    losses = training_points.assign(
        loss=(training_points.abs_error_h / scale) ** 2
    ).pivot_table("loss", SERIES_KEY, "split")
    expected = (
        losses.set_axis(["train_mse", "val_mse"], axis=1)
        .reset_index()
        .assign(n_parameters=1_327_149)
    )
    assert_matches_by_key(
        result("fit_route_autoencoders"), expected, SERIES_KEY, rtol=1e-4
    )


def test_training_reduces_loss_and_applies_early_stopping(result):
    for history in result("training_history").itertuples():
        assert history.best_epoch == np.argmin(history.val_loss) + 1
        assert (
            history.epochs
            == len(history.loss)
            == len(history.val_loss)
            == min(80, history.best_epoch + 15)
        )
        assert history.loss[-1] <= 0.5 * history.loss[0]


@pytest.mark.parametrize(
    "name", ["score_with_saved_models", "rank_anomalous_days", "holiday_what_if"]
)
def test_daily_mae_is_mean_of_point_errors(result, scored_points, name):
    points = (
        scored_points[scored_points.split == "test"]
        if name == "score_with_saved_models"
        else scored_points
    )
    expected = points.groupby([*SERIES_DAY_KEY, "holiday"], as_index=False).agg(
        mae_h=("abs_error_h", "mean")
    )
    assert_matches_by_key(result(name), expected, SERIES_DAY_KEY)


def test_cross_errors_match_full_distance_matrix(result, scored_points):
    expected = pd.concat(
        points[[*SERIES_DAY_KEY, "pos"]].assign(
            cross_error_h=np.abs(
                points.predicted_h.to_numpy()[:, None] - points.travel_time.to_numpy()
            ).mean(axis=1)
        )
        for _, points in scored_points.groupby(
            [*SERIES_KEY, scored_points.split == "test"]
        )
    )
    assert_matches_by_key(
        result("autoencoder_cross_errors"), expected, [*SERIES_DAY_KEY, "pos"]
    )


def test_tuning_fully_trains_every_trial_and_ranks_lowest_loss_first(result):
    trials = result("tune_route_autoencoders")
    assert set(trials.groupby(SERIES_KEY).candidate_no.nunique()) == {8}
    assert trials.epochs.between(16, 80).all()
    assert_matches_by_key(
        trials[trials.trial_rank == 1],
        trials.groupby(SERIES_KEY, as_index=False).val_mse.min(),
        SERIES_KEY,
    )


def test_every_complete_route_day_is_scored_end_to_end(result, exact):
    expected = exact(
        "route_travel_times",
        """SELECT corridor, direction, service_date, avg(total_h) AS mean_h, max(total_h) AS max_h
           FROM route_travel_times WHERE n_links_missing = 0 AND slot BETWEEN 73 AND 252 GROUP BY ALL""",
    )
    scores = result("detections_to_scores")
    assert_matches_by_key(scores, expected, ROUTE_DAY_KEY)
    has_model = (
        scores.groupby(["corridor", "direction", "weekday"]).split.transform("size") > 1
    )
    assert has_model.any() and has_model.equals(scores.mae_h <= scores.rmse_h)


def test_refreshed_scores_cover_days_in_merged_detections(result, exact):
    expected = exact(
        "refresh_route_profiles",
        """SELECT corridor, direction, service_date, avg(total_h) AS mean_h
           FROM refresh_route_profiles WHERE n_links_missing = 0 AND slot BETWEEN 73 AND 252 GROUP BY ALL""",
    )
    scores = result("refresh_route_scores")
    assert_matches_by_key(scores, expected, ROUTE_DAY_KEY)
    has_model = (
        scores.groupby(["corridor", "direction", "weekday"]).split.transform("size") > 1
    )
    assert has_model.equals(scores.mae_h.notna()) and has_model.equals(
        scores.model_run.notna()
    )


def test_random_training_sample_includes_partial_days(result, exact):
    expected = exact(
        "series_points, shuffle_split_days",
        """SELECT route_id, weekday, service_date, holiday, mean_h,
                  CASE WHEN NOT is_drawn THEN 'test'
                       WHEN count_if(is_drawn) OVER (series ORDER BY service_date)
                            <= floor(0.8 * count_if(is_drawn) OVER series) THEN 'train' ELSE 'validation' END AS split,
                  min(low) FILTER (is_drawn) OVER series AS min_h, max(high) FILTER (is_drawn) OVER series AS max_h,
                  count_if(is_drawn) OVER series > 1 AS is_scored
           FROM (
               SELECT route_id, weekday, service_date, holiday, draw.split = 'train' AS is_drawn,
                      avg(travel_time) AS mean_h, min(travel_time) AS low, max(travel_time) AS high
               FROM series_points JOIN shuffle_split_days draw USING (route_id, weekday, service_date) GROUP BY ALL
           )
           WINDOW series AS (PARTITION BY route_id, weekday)""",
    )
    scores = result("evaluate_on_random_days")
    assert_matches_by_key(
        scores.assign(is_scored=np.isfinite(scores.mae_h)), expected, SERIES_DAY_KEY
    )


def test_wide_profile_contains_totals_of_best_covered_route(result, exact):
    totals = exact(
        "route_travel_times, route_stops",
        """SELECT service_date, slot, total_h, day_of_week FROM route_travel_times SEMI JOIN (
               SELECT corridor, direction FROM route_travel_times JOIN route_stops USING (corridor, direction)
               WHERE stop_no = 1 GROUP BY corridor, direction, n_sensors
               ORDER BY count(*) DESC, n_sensors DESC, corridor, direction LIMIT 1
           ) USING (corridor, direction)""",
    )
    wide_profile = result("wide_route_profile")
    assert_matches_by_key(wide_profile, totals, ["service_date", "slot"])
    assert wide_profile.iloc[:, 1:-3].sum(axis=1).to_numpy() == pytest.approx(
        wide_profile.total_h.to_numpy()
    )


@pytest.mark.parametrize(
    "name",
    [
        "fit_shared_autoencoder",
        "score_with_saved_models",
        "linear_reconstruction_errors",
    ],
)
def test_reconstruction_beats_mean_baseline_on_held_out_days(
    result, scored_points, name
):
    held_out = scored_points[scored_points.split == "test"]
    baseline_mae_h = (held_out.travel_time - held_out.travel_time.mean()).abs().mean()
    daily_scores = (
        held_out[SERIES_DAY_KEY].drop_duplicates().merge(result(name), how="left")
    )
    assert 0 < daily_scores.mae_h.mean(skipna=False) < 0.7 * baseline_mae_h


def test_forecast_last_known_value_lags_by_six_points(result, scored_points):
    points = scored_points.loc[
        scored_points.split == "test", [*SERIES_DAY_KEY, "pos", "travel_time"]
    ]
    expected = points.assign(
        last_known_h=points.groupby(SERIES_DAY_KEY).travel_time.shift(6)
    ).dropna()
    assert_matches_by_key(
        result("forecast_route_times").dropna(), expected, [*SERIES_DAY_KEY, "pos"]
    )


def test_only_days_with_positive_mean_are_clustered(result):
    means = (
        result("score_routes")
        .groupby(SERIES_DAY_KEY, as_index=False)
        .agg(mean_h=("travel_time", "mean"))
    )
    assert_matches_by_key(
        result("cluster_day_shapes"), means[means.mean_h > 0], SERIES_DAY_KEY
    )
    assert set(result("cluster_day_shapes").cluster_no) == set(range(6))


def test_approx_device_counts_are_exact_at_low_cardinality(result, exact):
    valid_detections = exact(
        "valid_detections", "FROM valid_detections WHERE mac_id IS NOT NULL"
    )
    period_detections = pd.concat(
        valid_detections.assign(period_label=label)
        for label in ("all", valid_detections.service_date.astype(str).str[:7])
    )
    keys = ["node_id", "period_label"]
    expected = period_detections.groupby(keys, as_index=False).agg(
        n_detections=("mac_id", "size"),
        n_days=("service_date", "nunique"),
        n_devices=("mac_id", "nunique"),
    )
    assert_matches_by_key(result("approx_sensor_devices"), expected, keys)
    counts = (
        valid_detections.groupby("mac_id", as_index=False)
        .agg(n_detections=("node_id", "size"))
        .assign(n_total=len(valid_detections))
    )
    assert_matches_by_key(result("approx_frequent_devices"), counts, ["mac_id"])


def test_approx_overlaps_are_exact_at_low_cardinality(result, exact):
    expected = exact(
        "clean_detections",
        """WITH seen AS (SELECT corridor, list_distinct(list(mac_id)) AS ids FROM clean_detections GROUP BY ALL)
           SELECT a.corridor AS corridor_a, b.corridor AS corridor_b, len(a.ids) AS n_devices_a,
                  len(b.ids) AS n_devices_b, len(list_intersect(a.ids, b.ids)) AS n_shared_devices
           FROM seen a JOIN seen b ON a.corridor < b.corridor""",
    )
    assert_matches_by_key(
        result("approx_corridor_overlap"), expected, ["corridor_a", "corridor_b"]
    )


def test_approx_percentiles_are_within_one_percent_rank_error(result, exact):
    link_months = exact(
        "link_traversals",
        """SELECT corridor, direction, link_no, date_trunc('month', service_date)::DATE AS month_start,
                  list(travel_us) AS times FROM link_traversals GROUP BY ALL""",
    )
    for row in link_months.merge(
        result("approx_link_percentiles"), "outer", [*LINK_KEY, "month_start"]
    ).to_dict("records"):
        assert row["n_pairs"] == len(row["times"])
        for percent in (50, 85, 95):
            low, high = np.percentile(
                row["times"], [percent - 1, percent + 1], method="inverted_cdf"
            )
            assert low <= row[f"p{percent}_us"] <= high
