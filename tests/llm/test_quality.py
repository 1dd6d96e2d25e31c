"""Tests for text statistics (against a brute-force reference) and decision list learning."""

import random
from collections import Counter

import numpy as np

from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from wayclock.llm import quality, queries
from wayclock.llm.decision_lists import Condition, learn_rules

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<a>\t", "\n"], [9, 3, 3, 1, 1], k=n))
        for n in range(150)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "w " * 8, "w " * 9, "w " * 30_000], 100),
    ]
    quality_df = quality.evaluate_quality(make_documents_df(spark, rows), [])
    assert Counter(collect_sorted_tuples(quality_df, *COLUMNS)) == Counter(
        expected_counts(*row) for row in rows
    )


def test_base_rules_accept_texts_exactly_at_thresholds(spark):
    def make_unique_words(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    repetitive_texts = [
        f"{make_unique_words('a', 9)} {make_unique_words('b', n_filler)} {make_unique_words('a', 9)}"
        for n_filler in (42, 41)
    ]
    quality_df = quality.evaluate_quality(
        make_documents_df(
            spark,
            list(
                enumerate(
                    [
                        make_unique_words("a", 20),
                        make_unique_words("a", 19),
                        *repetitive_texts,
                    ]
                )
            ),
        ),
        [],
    )
    assert collect_sorted_tuples(quality_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] > 0.6) & (features["c"] <= 0.3)
    )
    rules = learn_rules(features, true_labels ^ (rng.random(4000) < 0.03))
    predicted = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == true_labels).mean() > 0.99
    assert len(rules) <= 3 and max(map(len, rules)) <= 3
    assert learn_rules(features, rng.random(4000) < 0.1) == []


def test_rejection_reason_is_first_matching_rule(spark):
    rules = [
        (Condition("symbols_per_word", True, 0.5),),
        (Condition("capital_share", True, 0.5),),
    ]
    texts = [
        generate_text(50, 0),
        generate_text(50, 1).upper(),
        generate_text(50, 2).upper().replace(" ", "# "),
        "# SHORT",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            quality.evaluate_quality(docs, rules), "doc_id", "rejected_by"
        )
    ]
    assert reasons == [None, "capital_share > 0.5", "symbols_per_word > 0.5", None]
    assert (
        quality.filter_by_quality(docs, rules).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_learned_rules_generalize_to_held_out_labels(spark, medium_dataset):
    docs, labels = (
        queries.read_table(spark, medium_dataset, name)
        for name in ("documents", "labels")
    )
    quality_df = quality.evaluate_quality(
        docs, quality.fit_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out_df = quality_df.join(labels, "doc_id").where(
        "doc_id % 2 = 1 and not base_failed"
    )
    confusion_matrix = Counter(collect_sorted_tuples(held_out_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_corpus_is_evaluated_without_shuffles_or_python_udfs(spark, small_dataset):
    rows = read_table_rows(small_dataset, "documents", "doc_id", "text")
    quality_df = queries.quality_verdicts(spark, small_dataset)
    assert collect_sorted_tuples(quality_df, *COLUMNS) == [
        expected_counts(*row) for row in rows
    ]
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))


def test_edge_case_labels_and_empty_input_produce_no_rules(spark):
    labels = make_df(
        spark,
        [(None, 0), (50, None), (50, 1), (50, 1), (0, 0), (999, 0)],
        "doc_id bigint, quality int",
    )
    assert quality.fit_rules(make_documents_df(spark, EDGE_CASE_ROWS), labels) == []
    assert quality.fit_rules(make_documents_df(spark, []), labels.limit(0)) == []
    assert quality.evaluate_quality(make_documents_df(spark, []), []).collect() == []
