"""Jobs that prepare series, fit and store models, and score days with them."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode, struct

from wayclock.functions.clock import HOUR_US, to_micros
from wayclock.functions.dates import WEEKDAYS, month_start
from wayclock.models import autoencoders, day_shapes, forecasting, shared, tuning
from wayclock.models.store import ModelStore
from wayclock.models.training import Settings
from wayclock.operators import errors, series
from wayclock.operators.keys import SERIES_KEY, SERIES_DAY_KEY
from wayclock.plans.ingestion import read_usable_series
from wayclock.sources.storage import materialize
from wayclock.sources.tables import (
    DatePartitionedTable,
    collect_distinct_dates,
    load_table,
    save_table,
)


def model_store(spark: SparkSession, output: str) -> ModelStore:
    """Return the autoencoder model store for an output folder."""
    return ModelStore(spark, f"{output}/models")


def day_score_table(spark: SparkSession, output: str) -> DatePartitionedTable:
    """Return the table of reconstructions for days after their model's training period."""
    schema = (
        "route_id string, weekday string, service_date date, holiday int, observed_h array<double>, "
        "predicted_h array<double>, mae_h double, month_start date"
    )
    return DatePartitionedTable(spark, f"{output}/day_scores", schema, "month_start")


def store_sequences(
    days: DataFrame,
    calendar: DataFrame,
    output: str,
    shuffle_seed: int | None = None,
    scope: Column | None = None,
) -> DataFrame:
    """Write full days as model input sequences, along with each series' scaler, and return the sequences.

    Days are split by date, or randomly if ``shuffle_seed`` is set. Throughout this module, ``scope`` is a predicate
    from ``build_series_filter`` that selects the series to overwrite; rows of other series are preserved.
    """
    return save_sequences(
        series.build_sequences(days, calendar, shuffle_seed=shuffle_seed), output, scope
    )


def save_sequences(
    sequences: DataFrame, output: str, scope: Column | None = None
) -> DataFrame:
    """Write already split and scaled sequences, along with their scalers, and return the sequences."""
    sequences = save_table(sequences, output, "sequences", scope)
    save_table(
        sequences.select(*SERIES_KEY, "min_h", "max_h").distinct(),
        output,
        "scalers",
        scope,
    )
    return sequences


def prepare_sequences(
    lines: DataFrame,
    calendar: DataFrame,
    output: str,
    shuffle_seed: int | None = None,
    scope: Column | None = None,
) -> DataFrame:
    """``store_sequences`` for usable series lines. Days that aren't full go to ``reports/partial_days``.

    A random split is drawn among all dates, full or not, and so agrees with ``store_random_split``.
    """
    days = materialize(series.pack_days(lines))
    save_table(
        days.filter(col("status") != "full").drop("observed_h"),
        output,
        "reports/partial_days",
        scope,
    )
    candidates = (
        series.filter_full_days(days) if shuffle_seed is None else days.drop("status")
    )
    return store_sequences(candidates, calendar, output, shuffle_seed, scope)


def store_random_split(
    lines: DataFrame, output: str, seed: int = series.SHUFFLE_SEED
) -> DataFrame:
    """Write a random train/test split of valid lines, grouped by day, and return each day's assignment."""
    lines = materialize(
        lines.select(*SERIES_DAY_KEY, "second_of_day", "line_id", "travel_time")
    )
    days = save_table(
        series.split_at_random(series.count_lines_per_day(lines), seed),
        output,
        "random_split/days",
    )
    labelled_df = lines.join(days.select(*SERIES_DAY_KEY, "split"), SERIES_DAY_KEY)
    labelled_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("split").parquet(f"{output}/random_split/lines")
    return days


def fit_models(
    sequences: DataFrame,
    output: str,
    settings: Settings = Settings(),
    scope: Column | None = None,
    stop_after: Column | None = None,
) -> DataFrame:
    """Fit and save an autoencoder for every series that has no intact model for its current training data.

    Returns only models that match that training data, never stale ones. Rerunning after an interruption fits
    only the missing models; ``stop_after`` is a predicate that limits this run to matching series. Series
    with too few days are listed in ``reports/too_short_series``.
    """
    fits = materialize(autoencoders.plan_fits(sequences, settings))
    short_series = fits.filter(col("n_train") == 0).select(
        *SERIES_KEY, col("n_validation").alias("n_days")
    )
    save_table(short_series, output, "reports/too_short_series", scope)
    return _run_missing_fits(
        fits if stop_after is None else fits.filter(stop_after), output
    )


def tune_models(
    sequences: DataFrame,
    output: str,
    candidates: Sequence[Settings] = tuning.CANDIDATES,
) -> DataFrame:
    """Fully train every candidate per series, save the model with the lowest validation loss and return the trials.

    The best model is saved with its series' trials, so rerunning after an interruption skips completed searches.
    """
    store = model_store(sequences.sparkSession, output)
    searches = materialize(tuning.plan_searches(sequences, candidates))
    completed = store.finished(tuning.winners_of(searches, store.current()))
    store.add(tuning.run_searches(searches.join(completed, SERIES_KEY, "left_anti")))
    return save_table(
        tuning.ranked_trials(tuning.winners_of(searches, store.current())),
        output,
        "tuning_trials",
    )


def score_series_files(
    spark: SparkSession,
    series_folder: str,
    calendar: DataFrame,
    output: str,
    routes: Sequence[str] | None = None,
    weekdays: Sequence[str] | None = None,
    settings: Settings = Settings(),
    shuffle_seed: int | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Run training and scoring for the given routes and weekdays (all by default) and return per-point errors.

    Writes the models, their loss per epoch, the observed and predicted values, and each series' error
    histogram and density. Results for other routes and weekdays are preserved.
    """
    scope = build_series_filter(routes, weekdays)
    lines = read_usable_series(
        spark, series_folder, output, routes, weekdays, date_format
    )
    sequences = prepare_sequences(lines, calendar, output, shuffle_seed, scope)
    models = fit_models(sequences, output, settings, scope)
    epochs = models.select(
        *SERIES_KEY, posexplode(arrays_zip("loss", "val_loss")).alias("index", "losses")
    )
    save_table(
        epochs.select(*SERIES_KEY, (col("index") + 1).alias("epoch"), "losses.*"),
        output,
        "loss_history",
        scope,
    )

    points = save_table(
        errors.point_errors(autoencoders.reconstruct(sequences, models)),
        output,
        "point_scores",
        scope,
    )
    _store_distribution(points, "abs_error_h", output, "error", scope)
    return points


def evaluate_on_random_days(
    lines: DataFrame,
    calendar: DataFrame,
    output: str,
    settings: Settings = Settings(),
    seed: int = series.SHUFFLE_SEED,
) -> DataFrame:
    """Train on a random 75% of each series' history, then write and return each full day's error.

    The error on ``test`` days measures how well a model generalizes across seasons. ``mae_h`` is null for series
    with fewer than two training days; the scaler bounds ``min_h`` and ``max_h`` are null for series with none.
    """
    sequences = prepare_sequences(lines, calendar, output, seed)
    days = sequences.withColumn("scaler", struct("min_h", "max_h"))
    scored_df = errors.day_errors(
        autoencoders.reconstruct(days, fit_models(sequences, output, settings))
    )
    columns = [*SERIES_DAY_KEY, "split", "holiday", "mean_h", "scaler.*", "mae_h"]
    return save_table(scored_df.select(*columns), output, "random_split/day_errors")


def build_series_filter(
    routes: Sequence[str] | None, weekdays: Sequence[str] | None
) -> Column | None:
    """Return a predicate matching the given routes and weekdays, or None if neither is specified."""
    if routes is None and weekdays is None:
        return None
    weekday_filter = col("weekday").isin(*(weekdays or WEEKDAYS))
    return (
        weekday_filter
        if routes is None
        else weekday_filter & col("route_id").isin(*routes)
    )


def store_cross_errors(
    points: DataFrame, output: str, scope: Column | None = None
) -> DataFrame:
    """Write and return each prediction's mean absolute difference from all observed values in its series.

    Training and test days are evaluated separately. The error distribution for training days is also
    written, as histograms and a density.
    """
    comparison_df = materialize(
        points.select(
            *SERIES_DAY_KEY,
            "pos",
            "split",
            to_micros(col("travel_time"), HOUR_US).alias("travel_us"),
            to_micros(col("predicted_h"), HOUR_US).alias("predicted_us"),
        ).dropna()
    )
    scores = save_table(
        errors.cross_mean_errors(comparison_df), output, "cross_errors", scope
    )
    _store_distribution(
        scores.filter(~col("is_test")), "cross_error_h", output, "cross_error", scope
    )
    return scores


def score_new_days(days: DataFrame, calendar: DataFrame, output: str) -> DataFrame:
    """Score held-out full days with the saved models, without refitting, and return all stored scores.

    Scores are upserted by series and date.
    """
    spark = days.sparkSession
    models = model_store(spark, output).current()
    held_out = autoencoders.split_as_fitted(days, models).filter(
        ~series.is_training_day()
    )
    table = day_score_table(spark, output)
    scores = materialize(
        errors.day_errors(
            autoencoders.reconstruct(series.flag_holidays(held_out, calendar), models)
        )
        .withColumn("month_start", month_start(col("service_date")))
        .select(*table.columns)
    )
    table.revise(
        collect_distinct_dates(scores, "month_start"),
        lambda existing_df: existing_df.join(
            scores, SERIES_DAY_KEY, "left_anti"
        ).unionByName(scores),
    )
    return table.read().drop("month_start")


def fit_shared_model(
    sequences: DataFrame, output: str, settings: Settings = shared.SHARED_SETTINGS
) -> DataFrame:
    """Fit and save one autoencoder for all series; return every day with its ``predicted_h``."""
    model = shared.fit_shared(sequences, settings)
    if model is not None:
        save_table(model.as_table(sequences.sparkSession), output, "shared_model")
    return shared.reconstruct_shared(sequences, model)


def store_day_shapes(flagged_days: DataFrame, output: str) -> DataFrame:
    """Cluster full days by shape, write the centroids and return each day's cluster assignment."""
    days, clusters = day_shapes.cluster_days(flagged_days)
    save_table(clusters, output, "day_shapes")
    return days


def store_forecaster(flagged_days: DataFrame, output: str) -> None:
    """Fit the 30-minute-ahead forecaster on the training split of holiday-flagged full days and save it."""
    forecaster = forecasting.fit_forecaster(flagged_days)
    weights = pa.table(
        {
            "feature": list(forecaster.coefficients),
            "weight": list(forecaster.coefficients.values()),
        }
    )
    save_table(forecaster.usual, output, "forecaster/usual_days")
    save_table(
        flagged_days.sparkSession.createDataFrame(weights),
        output,
        "forecaster/coefficients",
    )


def load_forecaster(spark: SparkSession, output: str) -> forecasting.Forecaster:
    """Load the forecaster saved by ``store_forecaster`` from an output folder."""
    coefficients = dict(load_table(spark, output, "forecaster/coefficients").collect())
    return forecasting.Forecaster(
        load_table(spark, output, "forecaster/usual_days"), coefficients
    )


def _store_distribution(
    points: DataFrame, error_col: str, output: str, prefix: str, scope: Column | None
) -> None:
    errors_df = points.select(
        *SERIES_KEY, to_micros(col(error_col), HOUR_US).alias("error_us")
    ).dropna()
    save_table(
        errors.error_histograms(errors_df), output, f"{prefix}_histograms", scope
    )
    save_table(errors.error_densities(errors_df), output, f"{prefix}_densities", scope)


def _run_missing_fits(fits: DataFrame, output: str) -> DataFrame:
    store = model_store(fits.sparkSession, output)
    store.add(
        autoencoders.run_fits(fits.join(store.finished(fits), SERIES_KEY, "left_anti"))
    )
    return store.current().join(fits, [*SERIES_KEY, "fingerprint"], "left_semi")
