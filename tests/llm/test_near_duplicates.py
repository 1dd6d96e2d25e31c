"""Tests for SetSketch properties and for near-duplicate grouping against a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    run_sql,
)
from wayclock.llm import near_duplicates, queries, ragged, set_sketch, sql


def sketch_sets(*sets: np.ndarray) -> np.ndarray:
    return set_sketch.compute_sketches(
        np.concatenate(sets),
        ragged.lengths_to_offsets([len(elements) for elements in sets]),
        300,
    )


def random_elements(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def make_numbered_words(prefix: str, numbers: range) -> str:
    return " ".join(f"{prefix}{n}" for n in numbers)


def expected_groups(rows: list[tuple]) -> Counter:
    tokenized_docs = [split_lowercase_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}
        for words in tokenized_docs
    ]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for ((id_a, _), shingles_a), ((id_b, _), shingles_b) in itertools.combinations(
        zip(rows, shingle_sets), 2
    ):
        n_shared = len(shingles_a & shingles_b)
        if (
            None not in (id_a, id_b)
            and n_shared
            and 4 * n_shared >= 3 * (len(shingles_a) + len(shingles_b) - n_shared)
        ):
            min_label, max_label = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def assert_matches_brute_force(spark, rows: list[tuple]) -> None:
    assert Counter(
        map(
            tuple,
            near_duplicates.find_duplicate_groups(
                make_documents_df(spark, rows)
            ).collect(),
        )
    ) == expected_groups(rows)


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(3000)
    singleton, rest, empty, union = sketch_sets(
        elements[:1], elements[1:], elements[:0], elements
    )
    assert (set_sketch.merge(set_sketch.merge(singleton, rest), empty) == union).all()
    assert singleton.min() > 0 and not empty.any()


def test_jaccard_estimate_maximises_likelihood_and_is_accurate():
    errors = []
    for seed in range(40):
        elements = random_elements(400, seed)
        sketch_a, sketch_b = sketch_sets(elements[:380], elements[80:])
        estimate = set_sketch.estimate_jaccard(sketch_a, 380, sketch_b, 320)
        similarities = np.linspace(0.01, 0.84, 831)
        rel_size_a = 380 / 700
        rel_size_b = 320 / 700
        exclusive_fractions = np.array(
            [
                rel_size_a - rel_size_b * similarities,
                rel_size_b - rel_size_a * similarities,
            ]
        )
        p_higher, p_lower = -np.log1p(
            -exclusive_fractions * (1 - 1 / set_sketch.BASE)
        ) / np.log(set_sketch.BASE)
        counts = [
            (sketch_a > sketch_b).sum(),
            (sketch_a < sketch_b).sum(),
            (sketch_a == sketch_b).sum(),
        ]
        log_likelihoods = counts @ np.log([p_higher, p_lower, 1 - p_higher - p_lower])
        assert estimate == pytest.approx(
            similarities[log_likelihoods.argmax()], abs=0.002
        )
        errors.append(estimate - 0.75)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_handles_edge_case_rows_transitive_chains_and_threshold_boundary(spark):
    chained_texts = [
        make_numbered_words("c", range(start, start + 104))
        for start in range(0, 200, 10)
    ]
    boundary_texts = [
        make_numbered_words(prefix, range(n))
        for prefix, n in [("t", 104), ("T", 79), ("u", 104), ("u", 78)]
    ]
    edge_case_texts = [
        "one two",
        "ONE  two\n",
        "one two three",
        "Ü ü",
        "ü ü",
        generate_text(30_000, seed=1) + " more",
    ]
    texts = [*chained_texts, *boundary_texts, *edge_case_texts]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100), (50, "one two three")]
    )


def test_finds_all_duplicates_in_skewed_buckets_spanning_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "TILE_SHINGLES", 20 * near_duplicates._ROW_WEIGHT
    )
    rng = random.Random(1)
    shared_prefix = make_numbered_words("p", range(60))
    base_words = make_numbered_words("b", range(120)).split()
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng.randint(6, 40), seed)}"
        for seed in range(150)
    ]
    edited_texts = [
        " ".join(f"x{n}" if rng.random() < 0.035 else word for word in base_words)
        for n in range(150)
    ]
    texts = [*prefixed_texts, *edited_texts, *[edited_texts[0]] * 150]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_corpus_groups_match_reference_sql(spark, medium_dataset):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, medium_dataset)
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium_dataset).toArrow(), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(100, 0)
    rows = [
        (text, 3),
        (text, 3),
        (text + " end", 4),
        (None, 5),
        (None, 6),
        (text, None),
        (generate_text(9, 1), 7),
    ]
    docs = make_documents_df(spark, rows, "text string, doc_id bigint")
    deduplicated_df = near_duplicates.deduplicate_documents(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter((row.doc_id, row.kept) for row in deduplicated_df.collect()) == {
        (n, "extra"): 1 for n in (3, 5, 6, None, 7)
    }


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.find_duplicate_groups(make_documents_df(spark, [])).collect()
        == []
    )
