"""Per-series PCA: a linear counterpart to the autoencoder with the same bottleneck size."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wayclock.functions.clock import DAYTIME_POINTS
from wayclock.models.per_series import apply_models
from wayclock.models.training import Settings
from wayclock.operators.errors import day_errors
from wayclock.operators.keys import SERIES_KEY, SERIES_DAY_KEY
from wayclock.operators.series import is_training_day
from wayclock.sources.storage import materialize

# Variances (hours squared) and errors (hours) below these thresholds are floating-point noise.
_VARIANCE_EPSILON = 1e-15
_ERROR_EPSILON = 1e-12


def fit_pca(
    split_days: DataFrame, n_components: int = Settings().bottleneck
) -> DataFrame:
    """Fit PCA on each series' few training days, returning the mean ``centre`` and flattened principal ``axes``."""

    def fit_series(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(rows.sort_values("service_date")["observed_h"])
        centre = values.mean(axis=0)
        _, singular_values, axes = np.linalg.svd(values - centre, full_matrices=False)
        axes = axes[singular_values**2 > _VARIANCE_EPSILON * (len(values) - 1)][
            :n_components
        ]
        return pd.DataFrame([(*key, len(axes), centre, axes.ravel())])

    schema = "route_id string, weekday string, n_components int, centre array<double>, axes array<double>"
    training_days = split_days.where(is_training_day()).select(
        *SERIES_DAY_KEY, "observed_h"
    )
    return materialize(
        training_days.groupBy(*SERIES_KEY).applyInPandas(fit_series, schema)
    )


def compute_projection_errors(days: DataFrame, components: DataFrame) -> DataFrame:
    """Compute each day's ``mae_h`` and ``rmse_h`` against its projection onto the series' principal components."""

    def project(model: dict, rows: pd.DataFrame) -> np.ndarray:
        centre = np.array(model["centre"])
        axes = np.reshape(model["axes"], (-1, DAYTIME_POINTS))
        return np.stack(
            [centre + axes @ (day - centre) @ axes for day in rows["observed_h"]]
        )

    with_n_components = days.join(
        components.select(*SERIES_KEY, "n_components"), SERIES_KEY
    )
    projected = apply_models(
        with_n_components, components.drop("n_components"), project
    )
    errors = day_errors(projected.withColumnRenamed("output", "predicted_h"))
    return errors.select(
        *SERIES_DAY_KEY,
        "n_components",
        *(
            when(col(name) < _ERROR_EPSILON, 0.0).otherwise(col(name)).alias(name)
            for name in ("mae_h", "rmse_h")
        ),
    )
