"""Batch sizing and caching for Python workers. State reused across tasks is only an optimization and may be lost."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from wayclock.llm.texts import as_list

T = TypeVar("T")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for jobs run inside this context.

    A batch uses about four times its size in off-heap memory, which Spark does not account for.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "7m")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


class WorkerSingleton(Generic[T]):
    """An object, such as a tokenizer, built once per worker from a fixed-size broadcast factory."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        self._shelf = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._shelf.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


class WordCache:
    """An LRU cache of a per-word function's results for the ``capacity`` most recently seen words."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 1_500_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return one result per word, computing results only for distinct words that are not cached."""
        encoded = words.dictionary_encode()
        dictionary = encoded.dictionary.cast(pa.string())
        dictionary_indices = (
            pc.index_in(self._words, value_set=dictionary).fill_null(-1).to_numpy()
        )
        result_indices = np.full(len(dictionary), -1)
        result_indices[dictionary_indices[dictionary_indices >= 0]] = np.flatnonzero(
            dictionary_indices >= 0
        )
        is_miss = result_indices < 0
        result_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        all_results = pa.concat_arrays(
            [self._results, self._compute(as_list(dictionary.filter(is_miss)))]
        )

        retained_indices = np.flatnonzero(dictionary_indices < 0)[
            : max(0, self._capacity - len(dictionary))
        ]
        self._words = pa.concat_arrays([dictionary, self._words.take(retained_indices)])
        self._results = all_results.take(
            np.concatenate([result_indices, retained_indices])
        )
        return self._results.take(encoded.indices)
