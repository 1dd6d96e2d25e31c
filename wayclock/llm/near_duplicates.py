"""Near-duplicate detection using SetSketch LSH banding and exact verification on the full shingle sets.

1. Sketch every document. Link documents with identical shingle sets directly and keep one representative.
2. Bucket documents that match on a band of registers. The smallest id in a bucket is its *pivot*.
3. Compare each document with its pivots only. This connects almost all of a group in linear time.
4. Compare any document still outside one of its pivots' components with every document in the buckets of that
   component's pivots, so the shortcut in step 3 loses no edges.

Comparisons run inside tasks, on tiles of bounded size. A pair's similarity is first estimated from its
sketches and then, if high enough, verified on the full sets. Already connected pairs are skipped, and tasks
emit only edges that merge components, so the full list of pairs is never materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from wayclock.llm import ragged, set_sketch
from wayclock.llm.shingles import compute_shingle_sets
from wayclock.llm.texts import as_list, select_id_and_text, split_batches_by_size
from wayclock.llm.workers import small_batches
from wayclock.operators.components import connected_components
from wayclock.operators.skew import as_lookup
from wayclock.sources.storage import materialize, materialize_as_parquet

# A tile holds about twice this many shingles. Each document adds a fixed overhead, which also bounds the row count.
TILE_SHINGLES = 1_000_000
_ROW_WEIGHT = 8000

_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. ``max_miss`` is the sketches' allowed false negative rate at the threshold."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    n_registers: int = 300
    max_miss: float = 1e-7

    @property
    def band_width(self) -> int:
        """The largest band width that satisfies ``max_miss``, which minimises false positive collisions."""
        widths = range(1, self.n_registers + 1)
        miss_rates = {
            width: (1 - float(self.threshold) ** width) ** (self.n_registers // width)
            for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= self.max_miss), default=1
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to go on to exact verification."""
        variance = self.threshold * (1 - self.threshold) / self.n_registers
        return self.threshold - math.sqrt(-2 * math.log(self.max_miss) * variance)


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the threshold. Each
    connected component is identified by its smallest id, and that document is kept.

    Rows with a null id, null text or no words are never linked and are kept. Rows with the same id are treated
    as one document, with the edges of all their texts. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    with small_batches(docs.sparkSession):
        sketches = materialize_as_parquet(
            _compute_sketches(texts, config, with_sets=False), "sketches"
        )
        components = connected_components(
            _find_duplicate_edges(texts, sketches, config)
        )
    component = coalesce("component", "doc_id")
    return sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def deduplicate_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, with all their columns and one row per non-null id."""
    id_counts = (
        find_duplicate_groups(docs, config)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .agg(count("*").alias("n_rows"))
    )
    duplicate_ids = as_lookup(
        id_counts.filter(~col("kept") | (col("n_rows") > 1)).select("doc_id", "kept")
    )
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti")
    if not duplicate_ids.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            docs.join(
                duplicate_ids.filter("kept"), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _find_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough ``(source, target)`` edges to connect the documents in each duplicate group."""
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    with_pivots = valid_sketches.join(
        _select_pivots(valid_sketches, "fingerprint"), "fingerprint", "left"
    )
    exact_edges = with_pivots.select(
        col("doc_id").alias("source"), col("pivot").alias("target")
    )

    buckets = _compute_lsh_buckets(
        with_pivots.filter(coalesce("pivot", "doc_id") == col("doc_id")), config
    )
    candidate_pairs = materialize(
        buckets.join(_select_pivots(buckets, "bucket"), "bucket")
        .select("pivot", "doc_id")
        .distinct()
    )
    candidate_texts = texts.join(
        as_lookup(candidate_pairs.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    shingle_sets = _compute_sketches(
        candidate_texts, config, with_sets=True
    ).dropDuplicates(["doc_id", "fingerprint"])
    shingle_sets = materialize_as_parquet(
        shingle_sets.drop("fingerprint"), "shingle-sets"
    )

    pivot_candidates = candidate_pairs.withColumns(
        {"component": col("doc_id"), "probes": col("doc_id") == col("pivot")}
    )
    components = connected_components(
        _verify_candidates(pivot_candidates, shingle_sets, config)
    )
    return exact_edges.union(components).union(
        _verify_candidates(
            _find_unresolved_candidates(
                candidate_pairs, components, shingle_sets, config
            ),
            shingle_sets,
            config,
        )
    )


def _compute_sketches(
    texts: DataFrame, config: SimilarityConfig, with_sets: bool
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BLOCK_BYTES):
            shingles, offsets = compute_shingle_sets(
                batch["text"], config.shingle_words
            )
            registers = set_sketch.compute_sketches(
                shingles, offsets, config.n_registers
            )
            shingle_bytes = as_list(
                ragged.from_bytes(shingles, offsets * shingles.itemsize)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_bytes), pa.binary()
                ),
                "registers": ragged.from_bytes(
                    registers, np.arange(len(offsets)) * registers[0].nbytes
                ),
            }
            if with_sets:
                columns["shingles"] = pa.ListArray.from_arrays(
                    offsets, shingles.view(np.int64)
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, registers binary"
    return texts.mapInArrow(
        sketch_batches, schema + (", shingles array<bigint>" if with_sets else "")
    )


def _compute_lsh_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_bands = config.n_registers // config.band_width
    bytes_per_band = config.band_width * 2
    band_registers = substring(
        "registers", col("band") * bytes_per_band + 1, bytes_per_band
    )
    bands = sketches.withColumn("band", explode(lit(list(range(n_bands)))))
    return bands.select("doc_id", xxhash64("band", band_registers).alias("bucket"))


def _select_pivots(rows: DataFrame, key: str) -> DataFrame:
    """Return the smallest ``doc_id`` for each ``key`` value shared by multiple documents."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return as_lookup(id_ranges.filter(col("pivot") < col("last")).drop("last"))


def _find_unresolved_candidates(
    candidate_pairs: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Regroup candidates by their pivot's component.

    Candidates outside that component are flagged as ``probes``, to be compared with the rest of the group.
    """
    pivot_component = coalesce("core", "pivot")
    doc_component = coalesce("component", "doc_id")
    candidates = materialize(
        candidate_pairs.join(components.toDF("pivot", "core"), "pivot", "left")
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .select(
            pivot_component.alias("pivot"), "doc_id", doc_component.alias("component")
        )
        .distinct()
        .withColumn("probes", col("component") != col("pivot"))
    )
    skewed_pivots = (
        candidates.filter("probes")
        .groupBy("pivot")
        .count()
        .filter(col("count") * _ROW_WEIGHT > TILE_SHINGLES)
    )
    skewed_pivots = as_lookup(skewed_pivots.select("pivot"))
    if skewed_pivots.isEmpty():
        return candidates
    skewed_candidates = candidates.join(skewed_pivots, "pivot", "left_semi")
    overlapping_docs = _filter_by_shingle_overlap(
        skewed_candidates.select("doc_id", "component")
        .distinct()
        .join(shingle_sets, "doc_id"),
        config,
    )
    return materialize(
        candidates.join(skewed_pivots, "pivot", "left_anti").unionByName(
            skewed_candidates.join(overlapping_docs, "doc_id", "semi")
        )
    )


def _filter_by_shingle_overlap(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep documents that share enough shingles with other components to possibly reach the threshold.

    Boilerplate repeated across many pages fills a bucket with dissimilar documents. This exact upper bound prunes
    them in linear time, before the pairwise comparison.
    """
    doc_shingles = shingle_sets.select(
        "doc_id", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_counts = (
        doc_shingles.join(as_lookup(shingle_flags.filter("is_shared")), "shingle")
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    threshold = config.threshold
    return shared_counts.filter(
        col("count") * threshold.denominator >= col("n_shingles") * threshold.numerator
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect each probe to every similar candidate with the same ``pivot``.

    Each pivot's comparisons are partitioned into a grid sized by document weight: probes are hashed to rows and
    all candidates to columns. Each grid cell is one tile.
    """
    weight = (col("n_shingles") + _ROW_WEIGHT) / TILE_SHINGLES
    grid_sizes = as_lookup(
        candidates.join(shingle_sets.select("doc_id", "n_shingles"), "doc_id")
        .groupBy("pivot")
        .agg(
            ceil(F.sum(when(col("probes"), weight))).alias("n_rows"),
            ceil(F.sum(weight)).alias("n_columns"),
        )
        .filter(col("n_rows") > 0)
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    row = pmod(xxhash64("doc_id"), n_rows)
    column = pmod(xxhash64("doc_id"), n_columns)
    row_cells = when(
        col("probes"), sequence(row * n_columns, (row + 1) * n_columns - 1)
    ).otherwise(array())
    column_cells = sequence(column, n_rows * n_columns - 1, n_columns)
    tiles = (
        candidates.join(grid_sizes, "pivot")
        .join(shingle_sets, "doc_id")
        .withColumn("cell", explode(array_union(row_cells, column_cells)))
        .withColumn("probes", col("probes") & (floor(col("cell") / n_columns) == row))
        .select(
            xxhash64("pivot", "cell").alias("tile"),
            "component",
            "probes",
            "registers",
            "shingles",
        )
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in _rebatch_by_tile(batches):
            edges = np.array(
                list(_find_edges_in_tiles(batch, tile_offsets, config)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"source": edges[:, 0], "target": edges[:, 1]})

    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    # Materialize so that connected_components does not start a second Python worker in each of these tasks.
    return materialize(
        tiles.mapInArrow(find_partition_edges, "source bigint, target bigint")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to tile boundaries, with tile offsets. Most tiles are too small to justify a call each."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        tile_offsets = np.unique(batch["tile"].to_numpy(), return_index=True)[1]
        yield batch[: tile_offsets[-1]], tile_offsets
        remainder = [batch[tile_offsets[-1] :]]
    for batch in remainder:
        yield batch, np.array([0, len(batch)])


def _find_edges_in_tiles(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    shingles, offsets = ragged.flatten(batch["shingles"])
    shingle_sets = np.split(shingles.to_numpy().view(np.uint64), offsets[1:-1])
    registers = ragged.to_bytes(batch["registers"])[0].view(set_sketch.REGISTER_TYPE)
    registers = registers.reshape(-1, config.n_registers)
    components = batch["component"].to_numpy()
    probes = batch["probes"].to_numpy(zero_copy_only=False)
    for tile in map(slice, tile_offsets[:-1], tile_offsets[1:]):
        yield from _find_spanning_edges(
            components[tile].copy(),
            probes[tile],
            registers[tile],
            shingle_sets[tile],
            config,
        )


def _find_spanning_edges(
    components: np.ndarray,
    probes: np.ndarray,
    registers: np.ndarray,
    shingle_sets: list[np.ndarray],
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Merge a tile's components in place, yielding one edge per merge.

    Candidates are verified in descending order of estimated similarity. After a match, the rest of the matched
    component is skipped.
    """
    sizes, (numerator, denominator) = (
        np.array([len(shingles) for shingles in shingle_sets]),
        config.threshold.as_integer_ratio(),
    )
    for probe in np.flatnonzero(probes):
        probe_shingles = shingle_sets[probe]
        candidates = np.flatnonzero(components != components[probe])
        estimates = set_sketch.estimate_jaccard(
            registers[probe],
            len(probe_shingles),
            registers[candidates],
            sizes[candidates],
        )
        pending = candidates[
            np.argsort(-estimates)[: (estimates >= config.least_estimate).sum()]
        ]
        chunk_size = 1
        while len(pending):
            chunk, pending = pending[:chunk_size], pending[chunk_size:]
            candidate_shingles = np.concatenate(
                [shingle_sets[candidate] for candidate in chunk]
            )
            is_shared = (
                probe_shingles.take(
                    np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            n_shared = ragged.row_sums(
                is_shared, ragged.lengths_to_offsets(sizes[chunk])
            )
            for candidate in chunk[
                n_shared * denominator
                >= (len(probe_shingles) + sizes[chunk] - n_shared) * numerator
            ]:
                if components[candidate] != components[probe]:
                    yield components[candidate], components[probe]
                    components[components == components[candidate]] = components[probe]
            pending = pending[components[pending] != components[probe]]
            chunk_size = 4 * chunk_size
