"""Document quality filtering with two fixed rules and a decision list learned from labelled documents.

Statistics and rules are built-in row-level expressions, so a corpus is evaluated in a single scan, with no
shuffle and no Python on the executors.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wayclock.llm.decision_lists import Rule, first_matching_rule, learn_rules

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def fit_rules(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that predict a ``quality`` label of 0 among documents that pass the fixed rules.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds both the broadcast and the
    rows collected to the driver. Null labels are ignored, and a document with several labels takes the lowest.
    Returns no rules if there are no low-quality examples.
    """
    sampled_labels_df = (
        labels_df.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    counts_df = _with_counts(
        docs_df.select("doc_id", "text").join(broadcast(sampled_labels_df), "doc_id"),
        "is_bad",
    )
    features = _rule_features(col("counts"))
    rows = (
        counts_df.filter(~_fails_fixed_rules(col("counts")))
        .select(
            "doc_id", "is_bad", *(value.alias(name) for name, value in features.items())
        )
        .orderBy("doc_id", *features)
        .limit(max_examples)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows], float) for name in features}
    return learn_rules(examples, np.array([row.is_bad for row in rows], bool))


def evaluate_quality(docs_df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, text statistics and ``kept`` flag.

    ``word_chars`` counts characters in words, ``n_symbols`` characters in ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated 8-gram.
    ``base_failed`` is true if a fixed rule fails. For texts that pass the fixed rules, ``rejected_by`` describes
    the learned rule that rejects them, if any.

    A null or empty text has no words and fails. Returns one row per input row, even for null or duplicate ids.
    Other columns are ignored.
    """
    counts = col("counts")
    return _with_counts(docs_df).select(
        "doc_id",
        *(counts[name].alias(name) for name in _COUNT_COLUMNS),
        _fails_fixed_rules(counts).alias("base_failed"),
        _passes_all_rules(counts, rules).alias("kept"),
        when(
            ~_fails_fixed_rules(counts),
            first_matching_rule(rules, _rule_features(counts)),
        ).alias("rejected_by"),
    )


def filter_by_quality(docs_df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    return docs_df.filter(
        _evaluate_once(
            text_counts(col("text")), lambda counts: _passes_all_rules(counts, rules)
        )
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the text statistics used by the quality rules."""
    text = coalesce(text, lit(""))

    def count_characters(character_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{character_class}+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_characters("[#*$%&|<>]"),
            "n_capitals": count_characters(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echoes": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    all_words = regexp_extract_all(text, lit(_WORD), 0)
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using hashing and sorting to avoid pairwise comparison."""

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("words"), start.alias("start")),
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    positions = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    all_ngrams = transform(
        positions, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW,
        _evaluate_once(all_ngrams, count_words_in_duplicates),
    ).otherwise(0)


def _rule_features(counts: Column) -> dict[str, Column]:
    """Return the features available to learned rules. All are ratios, so rules apply to texts of any length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "echoed_word_share": ratio("n_echoes", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _fails_fixed_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _passes_all_rules(counts: Column, rules: list[Rule]) -> Column:
    return (
        ~_fails_fixed_rules(counts)
        & first_matching_rule(rules, _rule_features(counts)).isNull()
    )


def _with_counts(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute ``counts`` in a generator expression so downstream filters and projections do not recompute it."""
    return docs_df.select(
        "doc_id",
        *extra_cols,
        explode_outer(array(text_counts(col("text")))).alias("counts"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. In a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]
