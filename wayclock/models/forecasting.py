"""Forecast a route's travel time 30 minutes ahead.

Each day is modeled as its series' baseline curve plus a deviation, scaled by the series' range. A single linear
regression over all series predicts the future deviation from those observed so far. Pooling lets series with
a short history benefit from the others, and the model is fitted in a single pass over the training points.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    median,
    nullif,
    posexplode,
    sequence,
    size,
)

from wayclock.functions.arrays import collect_sorted
from wayclock.operators.keys import SERIES_KEY, SERIES_DAY_KEY
from wayclock.operators.series import is_training_day
from wayclock.sources.storage import materialize

HORIZON_POINTS = 6

FEATURES = (
    "last",
    "recent",
    "hour",
    "day_so_far",
    "usual_change",
    "change_at_level",
    "holiday_change",
)

# The baseline curve is a rolling median over this many points on either side.
_SMOOTHING_POINTS = 1

# Summation order is nondeterministic, so round the coefficients to keep them stable across runs.
_COEFFICIENT_DIGITS = 6


@dataclass(frozen=True)
class Forecaster:
    """A fitted forecasting model.

    ``usual`` holds each series' baseline curve ``usual_h`` and range ``spread_h``; ``coefficients`` holds the
    feature weights.
    """

    usual: DataFrame
    coefficients: dict[str, float]


def fit_forecaster(flagged_days: DataFrame) -> Forecaster:
    """Fit a forecaster on the training days. Expects full days with split labels and holiday flags."""
    training_days = flagged_days.filter(is_training_day())
    baselines = materialize(_compute_baseline_curves(training_days))
    if baselines.isEmpty():
        return Forecaster(baselines, dict.fromkeys(FEATURES, 0.0))
    examples = _with_features(training_days, baselines).select(
        array_to_vector(array(*FEATURES)).alias("features"),
        ((col("travel_time") - col("usual_then_h")) / col("spread_h")).alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=1e-6, fitIntercept=False).fit(
        materialize(examples)
    )
    weights = model.coefficients.toArray().round(_COEFFICIENT_DIGITS).tolist()
    return Forecaster(baselines, dict(zip(FEATURES, weights)))


def forecast(flagged_days: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Return one row per day and ``pos`` >= 6 with the actual ``travel_time``, ``last_known_h`` and ``forecast_h``."""
    deviation = sum(col(name) * forecaster.coefficients[name] for name in FEATURES)
    return _with_features(flagged_days, forecaster.usual).select(
        *SERIES_DAY_KEY,
        *("pos", "travel_time", "last_known_h"),
        (col("usual_then_h") + deviation * col("spread_h")).alias("forecast_h"),
    )


def _compute_baseline_curves(training_days: DataFrame) -> DataFrame:
    window_positions = sequence(
        greatest(col("source_pos") - _SMOOTHING_POINTS, lit(0)),
        least(col("source_pos") + _SMOOTHING_POINTS, size("observed_h") - 1),
    )
    points = (
        training_days.select(
            *SERIES_KEY,
            "observed_h",
            posexplode("observed_h").alias("source_pos", "hours"),
        )
        .withColumn("pos", explode(window_positions))
        .groupBy(*SERIES_KEY, "pos")
        .agg(
            median("hours").alias("usual"),
            F.min("hours").alias("low"),
            F.max("hours").alias("high"),
        )
    )
    spread = coalesce(nullif(F.max("high") - F.min("low"), lit(0.0)), lit(1.0))
    return points.groupBy(*SERIES_KEY).agg(
        collect_sorted("pos", "usual").usual.alias("usual_h"), spread.alias("spread_h")
    )


def _with_features(days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Build one feature row per forecast target, using only the day's observations up to ``known_pos``."""
    known_pos = col("known_pos")
    spread = col("spread_h")
    pos = known_pos + HORIZON_POINTS
    points = (
        days.join(baselines, SERIES_KEY)
        .repartition(*SERIES_DAY_KEY)
        .select("*", posexplode("observed_h").alias("known_pos", "last_known_h"))
        .filter(pos < size("observed_h"))
        .select(
            *(*SERIES_DAY_KEY, "holiday", "spread_h", "last_known_h"),
            pos.alias("pos"),
            get("observed_h", pos).alias("travel_time"),
            get("usual_h", pos).alias("usual_then_h"),
            ((col("last_known_h") - get("usual_h", known_pos)) / spread).alias("last"),
            ((get("usual_h", pos) - get("usual_h", known_pos)) / spread).alias(
                "usual_change"
            ),
        )
    )

    def mean_deviation(frame_start: int) -> Column:
        return avg("last").over(
            Window.partitionBy(*SERIES_DAY_KEY)
            .orderBy("pos")
            .rowsBetween(frame_start, 0)
        )

    return points.withColumns(
        {
            "recent": mean_deviation(-2),
            "hour": mean_deviation(-11),
            "day_so_far": mean_deviation(Window.unboundedPreceding),
            "holiday_change": col("usual_change") * col("holiday"),
        }
    ).withColumn("change_at_level", col("usual_change") * col("hour"))
