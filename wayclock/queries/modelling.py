"""Queries that fit models to the route series and score each day."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.models import autoencoders, forecasting, linear
from wayclock.operators import series
from wayclock.operators.errors import day_errors, point_errors
from wayclock.operators.keys import SERIES_KEY, SERIES_DAY_KEY
from wayclock.plans import end_to_end, late_uploads, modelling
from wayclock.queries.dataset import Dataset
from wayclock.sources import archives
from wayclock.sources.storage import materialize, create_scratch_folder


def score_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and scoring on all series files and return per-point reconstruction errors."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "scores")
    archives.restore_series(data.table("route_series"), f"{folder}/files")
    return modelling.score_series_files(
        spark, f"{folder}/files", data.calendar(), f"{folder}/output"
    )


def detections_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw detections and return a reconstruction error per route and day."""
    data = Dataset(spark, data_dir)
    return end_to_end.score_detections(
        data.traffic, data.calendar(), create_scratch_folder(spark, "end-to-end")
    )


def refresh_route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-to-end scores after merging late uploads and refitting only the changed series."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "refresh-scores")
    end_to_end.score_detections(data.traffic, data.calendar(), output)
    late_uploads.store_detections(data.table("detections"), output)
    uploads = data.table("late_detections")
    scores = end_to_end.refresh_scores(
        uploads, data.network, data.period, data.calendar(), output
    )
    return scores.drop("max_h", "rmse_h")


def evaluate_on_random_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a random 75% of each series' history and return every day's reconstruction error."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "random-days")
    return modelling.evaluate_on_random_days(
        data.stored_series_lines(), data.calendar(), output
    )


def fit_route_autoencoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an autoencoder per series and return each model's size and final losses."""
    _, models = prepare_and_fit_models(
        Dataset(spark, data_dir), create_scratch_folder(spark, "models")
    )
    return models.select(
        *SERIES_KEY,
        "n_train",
        "n_validation",
        "n_parameters",
        "epochs",
        "train_mse",
        "val_mse",
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's training and validation loss per epoch."""
    _, models = prepare_and_fit_models(
        Dataset(spark, data_dir), create_scratch_folder(spark, "models")
    )
    return models.select(
        *SERIES_KEY,
        "n_train",
        "n_validation",
        "epochs",
        "best_epoch",
        "loss",
        "val_loss",
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out days in a separate inference run that loads the saved models."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "models")
    sequences, _ = prepare_and_fit_models(data, output)
    return modelling.score_new_days(
        sequences.select(*SERIES_DAY_KEY, "observed_h"), data.calendar(), output
    )


def rank_anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days in each series by autoencoder reconstruction error."""
    sequences, models = prepare_and_fit_models(
        Dataset(spark, data_dir), create_scratch_folder(spark, "models")
    )
    return autoencoders.rank_days(autoencoders.reconstruct(sequences, models))


def autoencoder_cross_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconstructed point's mean absolute difference from all observed values in its series."""
    output = create_scratch_folder(spark, "models")
    sequences, models = prepare_and_fit_models(Dataset(spark, data_dir), output)
    return modelling.store_cross_errors(
        point_errors(autoencoders.reconstruct(sequences, models)), output
    )


def holiday_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every day with its holiday flag flipped to measure each model's sensitivity to holidays."""
    sequences, models = prepare_and_fit_models(
        Dataset(spark, data_dir), create_scratch_folder(spark, "models")
    )
    return autoencoders.holiday_responses(sequences, models)


def tune_route_autoencoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune bottleneck size, dropout and learning rate per series, save the best model and return the trials."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "tuning")
    return modelling.tune_models(
        modelling.store_sequences(data.full_days(), data.calendar(), output), output
    )


def fit_shared_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one autoencoder for all series and return every day's reconstruction error."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "shared-model")
    sequences = modelling.store_sequences(data.full_days(), data.calendar(), output)
    scored_df = day_errors(modelling.fit_shared_model(sequences, output))
    return scored_df.select(*SERIES_DAY_KEY, "split", "holiday", "mean_h", "mae_h")


def linear_reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA per series and return the reconstruction errors for held-out days."""
    days = materialize(series.split_by_date(Dataset(spark, data_dir).full_days()))
    return linear.compute_projection_errors(
        days.filter(~series.is_training_day()), linear.fit_pca(days)
    )


def cluster_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the days of all series by profile shape."""
    data = Dataset(spark, data_dir)
    days = series.flag_holidays(data.full_days(), data.calendar())
    return modelling.store_day_shapes(days, create_scratch_folder(spark, "shapes"))


def forecast_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast travel times 30 minutes ahead on held-out days."""
    data = Dataset(spark, data_dir)
    output = create_scratch_folder(spark, "forecasts")
    days = materialize(
        series.flag_holidays(series.split_by_date(data.full_days()), data.calendar())
    )
    modelling.store_forecaster(days, output)
    return forecasting.forecast(
        days.filter(~series.is_training_day()), modelling.load_forecaster(spark, output)
    )


def prepare_and_fit_models(data: Dataset, output: str) -> tuple[DataFrame, DataFrame]:
    """Write a dataset's sequences, fit and save an autoencoder per series, and return the sequences and models."""
    sequences = modelling.store_sequences(data.full_days(), data.calendar(), output)
    return sequences, modelling.fit_models(sequences, output)
