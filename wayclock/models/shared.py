"""A single autoencoder for all series, trained in parallel by weight averaging (McDonald et al., 2010).

Training days are hash-partitioned into shards by key. In each *round* (the ``turn`` column), every shard trains its
own replica of the current weights and optimizer state, and the replicas are averaged. Shard count and shard size
both grow with the square root of the number of days, so more data means more steps as well as more tasks.
Training is independent of cluster size, so the same input produces the same weights.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructType

from wayclock.functions.numbers import integer_divide
from wayclock.models import training
from wayclock.models.autoencoders import as_days, predict, settings_column
from wayclock.models.layers import Autoencoder, initial_weights
from wayclock.models.training import Settings
from wayclock.operators.keys import SERIES_DAY_KEY
from wayclock.operators.series import is_training_day, inverse_min_max_scale
from wayclock.sources.storage import create_scratch_folder

SHARED_SETTINGS = Settings(batch_size=4, patience=4)

_MAX_SHARDS = 512
_FEWEST_SHARD_DAYS, _MOST_SHARD_DAYS = 64, 32_768

# Replicas are averaged in slices of this many weights, so no task or process holds all replicas in memory.
_SLICE_SIZE = 65_536


@dataclass(frozen=True)
class SharedModel:
    """A fitted network, about 5 MB regardless of the amount of training data."""

    weights: np.ndarray
    settings: Settings
    val_loss: list[float]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for storage."""
        row = pd.DataFrame(
            [{"weights": self.weights.tobytes(), "val_loss": self.val_loss}]
        )
        table = spark.createDataFrame(row, "weights binary, val_loss array<double>")
        return table.withColumn("settings", settings_column(self.settings))

    @classmethod
    def from_table(cls, table: DataFrame) -> "SharedModel":
        """Load a model from a DataFrame produced by ``as_table``."""
        (row,) = table.collect()
        return cls(
            np.frombuffer(row.weights, np.float32),
            Settings(**row.settings.asDict()),
            row.val_loss,
        )


def fit_shared(
    sequences: DataFrame, settings: Settings = SHARED_SETTINGS
) -> SharedModel | None:
    """Fit one network on the ``train`` days of all series, or return None if there are none.

    The averaged weights are evaluated on the validation days after each epoch, for early stopping only.
    """
    spark = sequences.sparkSession
    n_train = sequences.where(col("split") == "train").count()
    if n_train == 0:
        return None
    n_shards = min(math.ceil(math.sqrt(n_train / _FEWEST_SHARD_DAYS)), _MAX_SHARDS)
    n_rounds = math.ceil(n_train / (n_shards * _MOST_SHARD_DAYS))
    bucket = pmod(xxhash64(*SERIES_DAY_KEY), lit(n_shards * n_rounds))
    sharded_days = sequences.where(is_training_day()).select(
        *(*SERIES_DAY_KEY, "split", "holiday", "x"),
        (bucket % n_shards).cast("int").alias("shard"),
        integer_divide(bucket, n_shards).alias("turn"),
    )
    folder = f"{create_scratch_folder(spark, 'shards')}/days"
    sharded_days.hint("rebalance", "turn", "shard").write.partitionBy("turn").parquet(
        folder
    )
    sharded_days = spark.read.schema(sharded_days.schema).parquet(folder)

    weights = initial_weights(settings.bottleneck, np.random.default_rng(settings.seed))
    state = training.Trainer(
        Autoencoder(weights, settings.bottleneck), settings, np.random.default_rng()
    ).state()
    val_loss: list[float] = []
    while not (val_loss and training.should_stop(val_loss, settings)):
        for round_no in range(n_rounds):
            shards = sharded_days.where(
                (col("split") == "train") & (col("turn") == round_no)
            )
            state = _run_training_round(
                shards.repartitionById(n_shards, "shard"),
                state,
                settings,
                (len(val_loss), round_no),
            )
        weights = training.Trainer.from_state(
            state, settings, np.random.default_rng()
        ).network.weights()
        val_loss.append(
            _mean_loss(
                sharded_days.where(col("split") == "validation"), weights, settings
            )
        )
    return SharedModel(weights, settings, val_loss)


def reconstruct_shared(sequences: DataFrame, model: SharedModel | None) -> DataFrame:
    """Add ``predicted_h`` to every day without a shuffle. The column is null if ``model`` is None."""
    if model is None:
        return sequences.withColumn("predicted_h", lit(None).cast("array<double>"))
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(
        {"weights": model.weights.tobytes(), "settings": asdict(model.settings)}
    )

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for days in batches:
            yield days.assign(
                output=list(predict(broadcast_model.value, days).astype(np.float64))
            )

    outputs = sequences.mapInPandas(
        predict_batches,
        StructType(list(sequences.schema)).add("output", ArrayType(DoubleType())),
    )
    return outputs.withColumn("predicted_h", inverse_min_max_scale(col("output"))).drop(
        "output"
    )


def _mean_loss(days: DataFrame, weights: np.ndarray, settings: Settings) -> float:
    """Return the mean squared error over ``days``, summed as decimals so the result is independent of partitioning."""
    broadcast_model = days.sparkSession.sparkContext.broadcast(
        {"weights": weights.tobytes(), "settings": asdict(settings)}
    )

    def compute_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame(
                {
                    "loss": np.square(
                        predict(broadcast_model.value, rows) - np.stack(rows["x"])
                    ).mean(axis=1)
                }
            )

    loss = (
        days.mapInPandas(compute_losses, "loss double")
        .agg(avg(col("loss").try_cast("decimal(28, 18)")))
        .first()[0]
    )
    broadcast_model.destroy()
    return float(loss or 0)


def _run_training_round(
    shards: DataFrame, state: np.ndarray, settings: Settings, round_id: tuple[int, int]
) -> np.ndarray:
    """Train on each shard and return the mean trainer state, weighted by the number of days per shard."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([settings.seed, *round_id, key[0]])
        trainer = training.Trainer.from_state(broadcast_state.value, settings, rng)
        trainer.run_epoch(as_days(rows.sort_values(SERIES_DAY_KEY)))
        sums = np.concatenate([[1], trainer.state()], dtype=np.float32) * len(rows)
        starts = range(0, sums.size, _SLICE_SIZE)
        serialized_slices = [
            sums[start : start + _SLICE_SIZE].tobytes() for start in starts
        ]
        return pd.DataFrame(
            {"start": starts, "shard": key[0], "sums": serialized_slices}
        )

    def sum_slices(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(
            np.frombuffer(data, np.float32)
            for data in rows.sort_values("shard")["sums"]
        )
        return pd.DataFrame({"start": [key[0]], "sums": [total.tobytes()]})

    shard_slices = shards.groupBy("shard").applyInPandas(
        train_shard, "start int, shard int, sums binary"
    )
    summed_slices = (
        shard_slices.groupBy("start")
        .applyInPandas(sum_slices, "start int, sums binary")
        .collect()
    )
    broadcast_state.destroy()
    sums = np.frombuffer(
        b"".join(row.sums for row in sorted(summed_slices)), np.float32
    )
    return sums[1:] / sums[0]
