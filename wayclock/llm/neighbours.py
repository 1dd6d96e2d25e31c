"""Approximate cosine nearest neighbour search using a kd-tree over Gaussian random projections (Sun et al., 2014).

For two unit vectors, the ratio of squared projected distance to squared true distance follows a chi-square
distribution. Each query therefore visits candidates in order of projected distance and verifies them on the full
vectors. It stops once the next candidate is far enough away that a true neighbour would already have been found
with the requested confidence.

The top levels of the tree are fitted on a bounded sample and partition all rows into cells. Each task builds the
subtree for its cell. A query searches its own cell first, then only the cells within the resulting search radius.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wayclock.llm import ragged
from wayclock.llm.kd_tree import KdTree
from wayclock.llm.workers import WorkerSingleton
from wayclock.operators.skew import as_lookup
from wayclock.session import get_target_parallelism
from wayclock.sources.storage import materialize, materialize_as_parquet

_LEAF_SIZE = 64
_APPROX_SCORE_TOLERANCE = 1e-3
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_PROBE_SCHEMA = "vec_id bigint, vector array<double>, floor double, cells array<bigint>"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each true neighbour is found with a probability of at least ``confidence``.

    The partition tree is fitted on at most ``sample_rows`` rows. Each task holds about ``task_rows`` candidates
    and as many queries; cells that exceed either limit are split. Neither setting excludes rows from the search.
    """

    k: int = 5
    n_projections: int = 12
    confidence: float = 0.98
    sample_rows: int = 32_768
    task_rows: int = 8192
    seed: int = 0


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row matching ``is_query``, excluding the row itself.

    The input needs ``vec_id`` and ``embedding``; other columns are used only by ``is_query``. The output has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the exact cosine similarity). Ties go to the
    smaller id.

    Rows are dropped if their id or vector is null, or the vector is zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = materialize_as_parquet(_clean_embeddings(embeddings, is_query), "vectors")
    n_rows, n_dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    projection = np.random.default_rng(config.seed).normal(
        size=(n_dimensions or 1, config.n_projections)
    )
    partition_tree = _fit_partition_tree(vectors, n_rows, projection, config)
    index = WorkerSingleton(vectors.sparkSession, lambda: (projection, partition_tree))
    chi2_quantile = chi_square_quantile(config.confidence, config.n_projections)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, tree = index.get()
            yield batch.append_column(
                "cell",
                pa.array(tree.leaf_of(_Vectors(batch["vector"], matrix).projected)),
            )

    def find_cells_in_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch.slice(start, 1000)
            for input_batch in batches
            for start in range(0, len(input_batch), 1000)
        ):
            matrix, tree = index.get()
            queries = zip(
                _Vectors(batch["vector"], matrix).projected,
                _squared_search_radius(batch["floor"].to_numpy(), chi2_quantile),
            )
            cells = [
                np.flatnonzero(tree.leaf_distances(query) <= squared_radius)
                for query, squared_radius in queries
            ]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    def search_cell(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_cell(
            candidates, queries, index.get()[0], config.k, chi2_quantile
        )

    def run_queries(queries: DataFrame) -> DataFrame:
        return _cogroup_by_cell(cell_vectors, queries, config.task_rows).applyInArrow(
            search_cell, from_arrow_schema(_RESULT_SCHEMA)
        )

    cell_vectors = vectors.mapInArrow(
        assign_cells,
        "vec_id bigint, vector array<double>, is_query boolean, cell bigint",
    )
    cell_vectors = materialize_as_parquet(cell_vectors, "cells")
    initial_matches = run_queries(
        cell_vectors.where("is_query").withColumn("floor", lit(-math.inf))
    )
    initial_matches = materialize(_select_top_k(initial_matches, config.k))
    min_scores = initial_matches.where(col("rank") == config.k).select(
        col("query_id").alias("vec_id"), "score"
    )
    query_cells = (
        vectors.where("is_query")
        .join(min_scores, "vec_id", "left")
        .select("vec_id", "vector", coalesce("score", lit(-math.inf)).alias("floor"))
        .mapInArrow(find_cells_in_radius, _PROBE_SCHEMA)
    )
    radius_matches = run_queries(
        materialize_as_parquet(query_cells, "routes").withColumn(
            "cell", explode("cells")
        )
    )
    # Keep the first-pass matches: they may lie outside the search radius derived from their own scores.
    all_matches = (
        _select_top_k(radius_matches, config.k)
        .union(initial_matches)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _select_top_k(all_matches, config.k)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + n for n in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class _Vectors:
    """A zero-padded matrix of vectors, with their norms, float32 unit vectors and projected unit vectors."""

    def __init__(self, vectors: pa.Array, projection: np.ndarray):
        values, offsets = ragged.flatten(vectors)
        self.full = np.zeros((len(vectors), len(projection)))
        self.full[np.arange(len(projection)) < np.diff(offsets)[:, None]] = (
            values.to_numpy()
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.full, self.full))
        self.rough = (self.full / self.norms[:, None]).astype(np.float32)
        self.projected = self.full @ projection / self.norms[:, None]


def _clean_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.where(
            col("vec_id").isNotNull() & (nullif(squared_norm, lit(0.0)) < math.inf)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("vector"), bool_or(is_query).alias("is_query"))
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _fit_partition_tree(
    vectors: DataFrame, n_rows: int, projection: np.ndarray, config: SearchConfig
) -> KdTree:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "point": list(_Vectors(batch["vector"], projection).projected),
                }
            )

    bucketed = vectors.select(
        (pmod(xxhash64("vec_id"), lit(max(n_rows, 1)))).alias("lot"), "vector"
    )
    sample = bucketed.where(col("lot") < config.sample_rows).mapInArrow(
        project, "lot bigint, point array<double>"
    )
    points = (
        sample.orderBy("lot", "point")
        .limit(config.sample_rows)
        .toArrow()["point"]
        .combine_chunks()
        .flatten()
    )
    n_cells = min(n_rows // config.task_rows, config.sample_rows // 8)
    return KdTree(
        points.to_numpy().reshape(-1, config.n_projections), n_cells.bit_length()
    )


def _cogroup_by_cell(
    candidates: DataFrame, queries: DataFrame, rows_per_task: int
) -> PandasCogroupedOps:
    """Cogroup candidates and queries by cell, salting both sides to bound the group size.

    Candidates are salted by ``part`` and queries by ``lane``. Each side is replicated across the other's salt
    values, so every query is grouped with every candidate in the cell.
    """

    def count_salts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / rows_per_task).alias(output_col)
        )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str, *extra_cols: str
    ) -> DataFrame:
        salted = df.join(salt_counts, "cell").withColumn(
            salt_col, pmod(xxhash64("vec_id", "cell"), col(f"n_{salt_col}s"))
        )
        salted = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(f"n_{replica_col}s") - 1))
        )
        salted = salted.select(
            *(
                col(name).alias(name)
                for name in (*keys, "vec_id", "vector", *extra_cols)
            )
        )
        return salted.repartition(get_target_parallelism(df.sparkSession), *keys)

    keys = ["cell", "part", "lane"]
    salt_counts = as_lookup(
        count_salts(candidates, "n_parts").join(count_salts(queries, "n_lanes"), "cell")
    )
    return (
        salt_and_replicate(candidates, "part", "lane")
        .groupBy(*keys)
        .cogroup(salt_and_replicate(queries, "lane", "part", "floor").groupBy(*keys))
    )


def _search_cell(
    candidates: pa.Table,
    queries: pa.Table,
    projection: np.ndarray,
    k: int,
    chi2_quantile: float,
) -> pa.Table:
    ids = candidates["vec_id"].to_numpy()
    candidate_vectors = _Vectors(candidates["vector"].combine_chunks(), projection)
    query_vectors = _Vectors(queries["vector"].combine_chunks(), projection)
    tree = KdTree(candidate_vectors.projected, (len(ids) // _LEAF_SIZE).bit_length())

    def search_query(query_index: int, query_id: int, min_score: float) -> list[dict]:
        """Find one query's top matches. ``min_score`` is the k-th best cosine so far, in this cell or the query's own."""
        top_k, scores = np.zeros(0, int), np.zeros(0)
        for indices in tree.nearest_first(
            query_vectors.projected[query_index],
            reach=lambda: _squared_search_radius(min_score, chi2_quantile),
        ):
            # A float32 prefilter prunes nearly all candidates; the rest are rescored at full precision.
            shortlist = indices[
                candidate_vectors.rough.take(indices, axis=0)
                @ query_vectors.rough[query_index]
                >= min_score - _APPROX_SCORE_TOLERANCE
            ]
            if len(shortlist := shortlist[ids[shortlist] != query_id]):
                top_k = np.append(top_k, shortlist)
                scores = (
                    candidate_vectors.full[top_k] * query_vectors.full[query_index]
                ).sum(axis=1) / (
                    candidate_vectors.norms[top_k] * query_vectors.norms[query_index]
                )
                order = np.lexsort([ids[top_k], -scores])[:k]
                top_k, scores = top_k[order], scores[order]
                min_score = max(min_score, scores[-1]) if len(top_k) == k else min_score
        return [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for vec_id, score in zip(ids[top_k], scores)
        ]

    results = map(
        search_query,
        itertools.count(),
        queries["vec_id"].to_pylist(),
        queries["floor"].to_pylist(),
    )
    return pa.Table.from_pylist(list(itertools.chain(*results)), _RESULT_SCHEMA)


def _squared_search_radius(
    cosine: np.ndarray | float, chi2_quantile: float
) -> np.ndarray | float:
    """Return the squared projected distance at which the chi-square test stops a search, given its k-th best cosine."""
    return chi2_quantile * (2 - 2 * cosine + 1e-12)
