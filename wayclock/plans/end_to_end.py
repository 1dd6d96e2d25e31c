"""End-to-end pipeline from raw detections to a reconstruction error for every route and day."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from wayclock.models.autoencoders import reconstruct
from wayclock.models.training import Settings
from wayclock.operators import series
from wayclock.operators.errors import day_errors
from wayclock.operators.keys import ROUTE_DAY_KEY, SERIES_KEY
from wayclock.operators.profiles import filter_complete
from wayclock.operators.topology import RoadNetwork
from wayclock.operators.traffic import Traffic
from wayclock.period import Period
from wayclock.plans import extraction, late_uploads, modelling
from wayclock.sources import storage
from wayclock.sources.tables import is_saved, load_table, save_table

logger = logging.getLogger(__name__)


def score_detections(
    traffic: Traffic, calendar: DataFrame, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the profiles, sequences, models and scores for a period and return the scores.

    Each stage reads the previous stage's output and writes a completion marker, so a restart skips
    completed stages. An output folder can therefore only be used for one period.
    """
    spark = traffic.raw.sparkSession
    period = traffic.period
    _check_period(spark, period, output)

    def profiles() -> None:
        extraction.write_profile_days(traffic, period.days(), output)

    def sequences() -> None:
        modelling.store_sequences(
            _load_full_days(spark, period, output), calendar, output
        )

    def models() -> None:
        modelling.fit_models(load_table(spark, output, "sequences"), output, settings)

    def scores() -> None:
        _update_scores(
            load_table(spark, output, "sequences"),
            modelling.model_store(spark, output).current(),
            output,
        )

    stages: list[Callable[[], None]] = [profiles, sequences, models, scores]
    for stage in stages:
        marker_path = f"{output}/finished_stages/{period}/{stage.__name__}"
        if storage.exists(spark, marker_path):
            logger.info("the %s are already stored", stage.__name__)
        else:
            stage()
            storage.touch(spark, marker_path)
    return load_table(spark, output, "route_day_scores").drop("model_run", "input_hash")


def refresh_scores(
    uploads: DataFrame,
    network: RoadNetwork,
    period: Period,
    calendar: DataFrame,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert late uploads, incrementally update the outputs of ``score_detections`` and return the scores.

    Profiles are recomputed for days with uploads, models are refitted if their training data changed, and days
    are rescored if their values or model changed. Models and scores that the merged detections no longer
    produce are retired. ``model_run`` identifies the run that fitted a day's model.

    Each step compares against the stored state, so the job is idempotent and can be restarted if interrupted.
    """
    spark = uploads.sparkSession
    _check_period(spark, period, output)
    late_uploads.refresh_profiles(uploads, network, period, output)
    days = sequences = storage.materialize(
        series.build_sequences(_load_full_days(spark, period, output), calendar)
    )
    if is_saved(spark, output, "sequences"):
        sequences = storage.materialize(
            series.keep_unchanged_training(load_table(spark, output, "sequences"), days)
        )
    models = modelling.fit_models(
        modelling.save_sequences(sequences, output), output, settings
    )
    modelling.model_store(spark, output).retire_others(models)
    return _update_scores(days, models, output).drop("input_hash")


def _check_period(spark: SparkSession, period: Period, output: str) -> None:
    if other_periods := set(storage.list_names(spark, f"{output}/finished_stages")) - {
        str(period)
    }:
        raise ValueError(
            f"{output} holds the run for {min(other_periods)}; give {period} a folder of its own"
        )


def _load_full_days(spark: SparkSession, period: Period, output: str) -> DataFrame:
    return series.profiles_to_days(
        filter_complete(extraction.profile_table(spark, output).read(period.days()))
    )


def _update_scores(days: DataFrame, models: DataFrame, output: str) -> DataFrame:
    """Overwrite the score table with scores for ``days``, reusing those whose inputs and model are unchanged."""
    spark = days.sparkSession
    join_keys = [*ROUTE_DAY_KEY, "input_hash"]
    model_runs = models.select(
        *SERIES_KEY, col("run_no").alias("model_run"), "checksum"
    )
    input_hash = xxhash64("observed_h", "holiday", "split", "model_run", "checksum")
    days = (
        days.join(model_runs, SERIES_KEY, "left")
        .withColumn("input_hash", input_hash)
        .drop("checksum")
    )

    def score_days(pending_days: DataFrame) -> DataFrame:
        return day_errors(reconstruct(pending_days, models)).select(
            *(*ROUTE_DAY_KEY, "weekday", "split", "holiday"),
            *(
                "mean_h",
                col("peak_h").alias("max_h"),
                "mae_h",
                "rmse_h",
                "model_run",
                "input_hash",
            ),
        )

    if not is_saved(spark, output, "route_day_scores"):
        return save_table(score_days(days), output, "route_day_scores")
    unchanged = storage.materialize(
        load_table(spark, output, "route_day_scores").join(days, join_keys, "left_semi")
    )
    recomputed = score_days(days.join(unchanged, join_keys, "left_anti"))
    return save_table(recomputed.unionByName(unchanged), output, "route_day_scores")
