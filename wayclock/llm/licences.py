"""Licence detection with a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams labels each paragraph with a licence family or
``unknown``. Positive examples are licence templates augmented with word dropout and surrounding text; negative
examples are ordinary paragraphs from the corpus. The temperature and the ``unknown`` prior are calibrated on
held-out examples. A prediction is confirmed only if the paragraph also contains most of one of that family's
templates.
"""

import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    get,
    length,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_mod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wayclock.llm import ragged
from wayclock.llm.licence_templates import HARD_NEGATIVES, TEMPLATES
from wayclock.llm.texts import (
    as_list,
    split_texts_at,
    select_id_and_text,
    split_batches_by_size,
    split_words,
)
from wayclock.llm.workers import WorkerSingleton

UNKNOWN = "unknown"

Templates = Mapping[str, Sequence[str]]

_MAX_ORDER = 3
_LONGEST_EXAMPLE = 3000
_BLOCK_BYTES = 2 << 20
_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "match": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_paragraphs": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
    }
)

# Lowercase ASCII letters, keep digits and map every other byte to a space.
_WORD_BYTE_TABLE = np.array(
    [ord(chr(code).lower()) if bytes([code]).isalnum() else 32 for code in range(256)],
    np.uint8,
)


class NgramFeatures:
    """Binary bag-of-n-grams features, with a vocabulary of the word 1- to 3-grams in the given texts."""

    def __init__(self, texts: Sequence[str]):
        self.words = pc.unique(_tokenize_words(pa.array(texts))[0])
        self.codes = np.unique(self._ngrams(pa.array(texts))[1])

    def of(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct feature indices as a flat array and row offsets."""
        rows, codes = self._ngrams(paragraphs)
        features = np.searchsorted(self.codes, codes)
        in_vocabulary = self.codes.take(features, mode="clip") == codes
        flat_indices = np.sort(
            rows[in_vocabulary] * len(self.codes) + features[in_vocabulary]
        )
        rows, features = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self.codes)
        )
        return features, np.searchsorted(rows, np.arange(len(paragraphs) + 1))

    def _ngrams(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = _tokenize_words(paragraphs)
        word_ids = (
            pc.index_in(words, value_set=self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        word_ids = np.insert(word_ids, offsets[1:], 0)
        rows = ragged.row_numbers(offsets + np.arange(len(offsets)))
        ends = np.flatnonzero(word_ids)
        codes, ngrams = word_ids[ends], []
        for _ in range(_MAX_ORDER):
            ngrams.append((rows[ends], codes))
            can_extend = word_ids[ends + 1] > 0
            ends = ends[can_extend] + 1
            codes = codes[can_extend] * (len(self.words) + 1) + word_ids[ends]
        return tuple(np.concatenate(parts) for parts in zip(*ngrams))


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier whose ``classes`` are ``unknown`` followed by the families in ``templates``."""

    templates: Templates
    features: NgramFeatures
    weights: np.ndarray
    biases: np.ndarray

    @property
    def classes(self) -> list[str]:
        return [UNKNOWN, *self.templates]

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return class probabilities with shape ``(n_paragraphs, n_classes)``."""
        return _softmax(
            _logits(self.weights, self.biases, *self.features.of(paragraphs))
        )


def fit_licence_classifier(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    max_background: int = 1500,
    examples_per_family: int = 200,
    seed: int = 0,
) -> LicenceModel:
    """Train a classifier on augmented templates and at most ``max_background`` paragraphs from ``docs``.

    Background paragraphs are sampled by document id hash and have at most 3,000 characters. They serve as
    negative examples, so any that match a licence template are excluded.
    """
    rng = np.random.default_rng(seed)
    template_texts = list(itertools.chain(*templates.values()))
    sampled = _sample_paragraphs(docs, max_background)
    background = [
        *HARD_NEGATIVES,
        *(
            text
            for text, match in zip(
                sampled, score_template_matches(sampled, template_texts)
            )
            if match < 0.5
        ),
    ]
    synthetic_negatives = [
        " ".join(rng.choice(" ".join(template_texts).split(), 6))
        for _ in range(2 * examples_per_family)
    ]
    examples_by_class = [[*background, *HARD_NEGATIVES * 5, *synthetic_negatives]]
    for variants in templates.values():
        examples_by_class.append(
            [
                _augment_template(variants[i % len(variants)], background, rng)
                for i in range(examples_per_family)
            ]
        )

    texts = pa.array(itertools.chain(*examples_by_class))
    labels = np.repeat(
        np.arange(len(examples_by_class)),
        [len(examples) for examples in examples_by_class],
    )
    features = NgramFeatures([*template_texts, *HARD_NEGATIVES])
    held_out = rng.random(len(labels)) < 0.2
    shape = len(features.codes), len(examples_by_class)
    weights, biases = _fit_regression(
        *features.of(texts.filter(~held_out)), labels[~held_out], shape
    )
    scale, shift = _calibrate(
        _logits(weights, biases, *features.of(texts.filter(held_out))), labels[held_out]
    )
    return LicenceModel(templates, features, weights * scale, biases * scale + shift)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_paragraphs`` and the licences detected in its full text.

    ``findings`` lists the paragraphs classified as a licence, each with its index, ``family``, ``probability``
    and ``match`` (the fraction of the closest template it contains). A finding is confirmed if ``match`` is at
    least ``min_match``. ``families`` lists all confirmed families, and ``licence`` is the top-ranked one, or
    ``unknown`` if there are none. ``Proprietary`` ranks last; ties go to the higher match, then the earlier
    paragraph.

    Each line is a paragraph, except that wrapped lines are joined. Null or empty text has no paragraphs. Each
    input row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BLOCK_BYTES):
            paragraphs, offsets = split_paragraphs(batch["text"])
            findings = _classify_paragraphs(shared_model.get(), paragraphs, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_paragraphs": np.diff(offsets),
                    "findings": findings,
                }
            )

    def sort_key(finding: Column) -> Column:
        return struct(
            finding["family"] == "Proprietary",
            -finding["match"],
            finding.alias("finding"),
        )

    scanned = select_id_and_text(docs).mapInArrow(
        classify_batches, from_arrow_schema(_SCAN_SCHEMA)
    )
    confirmed = F.filter("findings", lambda finding: finding["match"] >= min_match)
    best_finding = array_min(transform(confirmed, sort_key))["finding"]
    return scanned.select(
        "doc_id",
        coalesce(best_finding["family"], lit(UNKNOWN)).alias("licence"),
        best_finding["probability"].alias("probability"),
        best_finding["match"].alias("match"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        "n_paragraphs",
        "findings",
    )


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at line breaks, returning a flat array of paragraphs and per-text offsets.

    A line that starts in lowercase mid-sentence is treated as wrapped and joined to the previous line.
    """
    data, offsets = ragged.to_bytes(texts)
    line_breaks = np.setdiff1d(np.flatnonzero(data[:-1] == ord("\n")), offsets)
    prev_bytes = data[line_breaks - 1]
    next_bytes = data[line_breaks + 1]
    is_wrapped = (
        (next_bytes >= ord("a"))
        & (next_bytes <= ord("z"))
        & ~np.isin(prev_bytes, [*b".!?\n"])
    )
    return split_texts_at(
        data, offsets, line_breaks[~is_wrapped & (next_bytes != ord("\n"))] + 1
    )


def score_template_matches(
    paragraphs: Sequence[str], template_texts: Sequence[str]
) -> list[float]:
    """Return, for each paragraph, the highest fraction of any template's word bigrams that it contains."""

    def extract_bigrams(text: str) -> set[tuple[str, str]]:
        return set(
            itertools.pairwise(
                re.findall("[a-z0-9]+", text.lower().replace("licence", "license"))
            )
        )

    template_bigrams = [extract_bigrams(template) for template in template_texts]
    return [
        max(
            len(bigrams & expected) / max(len(expected), 1)
            for expected in template_bigrams
        )
        for bigrams in map(extract_bigrams, paragraphs)
    ]


def _classify_paragraphs(
    model: LicenceModel, paragraphs: pa.Array, offsets: np.ndarray
) -> pa.Array:
    probabilities = model.probabilities(paragraphs)
    predicted = probabilities.argmax(axis=1)
    positions = ragged.positions_in_rows(np.diff(offsets))
    findings = {}
    for label in np.unique(predicted[predicted > 0]):
        family = model.classes[label]
        indices = np.flatnonzero(predicted == label)
        for index, match in zip(
            indices,
            score_template_matches(
                as_list(paragraphs.take(indices)), model.templates[family]
            ),
        ):
            findings[index] = (
                positions[index],
                family,
                float(probabilities[index, label]),
                match,
            )
    sorted_indices = sorted(findings)
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_indices, offsets),
        pa.array(map(findings.get, sorted_indices), _FINDING_TYPE),
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = ragged.to_bytes(texts)
    return split_words(ragged.from_bytes(_WORD_BYTE_TABLE[data], offsets, pa.string()))


def _sample_paragraphs(docs: DataFrame, n_paragraphs: int) -> list[str]:
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(docs.count(), 1)))
    lines = F.filter(split("text", "\n"), lambda line: length(line) <= _LONGEST_EXAMPLE)
    sampled_line = get(lines, try_mod(hash_bucket, size(lines)))
    sampled = (
        select_id_and_text(docs)
        .where(hash_bucket < n_paragraphs)
        .select(hash_bucket.alias("lot"), sampled_line.alias("line"))
        .dropna()
    )
    return [
        row.line for row in sampled.orderBy("lot", "line").limit(n_paragraphs).collect()
    ]


def _augment_template(
    template: str, background: Sequence[str], rng: np.random.Generator
) -> str:
    """Apply word dropout to a template and randomly add background text before and after it."""
    words = [word for word in template.split() if rng.random() > 0.05]
    prefix, suffix = (
        background[i] if rng.random() < 0.3 else ""
        for i in rng.integers(len(background), size=2)
    )
    return " ".join([prefix, *words, suffix])


def _fit_regression(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l1_penalty: float = 0.02,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases using proximal AdaGrad with momentum. The L1 penalty zeroes out uninformative n-grams."""
    rows = ragged.row_numbers(offsets)[np.argsort(features, kind="stable")]
    feature_offsets = ragged.lengths_to_offsets(
        np.bincount(features, minlength=shape[0])
    )
    parameters = np.zeros((shape[0] + 1, shape[1]), np.float32)
    squared_grad_sum = np.ones((shape[0] + 1, shape[1]), np.float32)
    previous = parameters
    for step in range(120):
        lookahead = parameters + step / (step + 3) * (parameters - previous)
        previous = parameters
        errors = _softmax(_logits(lookahead[:-1], lookahead[-1], features, offsets))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack(
            [ragged.row_sums(errors[rows], feature_offsets), errors.sum(axis=0)]
        )
        squared_grad_sum += gradient**2
        updated = lookahead - gradient / np.sqrt(squared_grad_sum)
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - l1_penalty / np.sqrt(squared_grad_sum), 0
        )
    return parameters[:-1], parameters[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and ``unknown`` logit shift that maximise held-out likelihood."""

    def log_loss(candidate: tuple[float, np.ndarray]) -> float:
        return -np.log(
            _softmax(logits * candidate[0] + candidate[1])[
                np.arange(len(labels)), labels
            ]
            + 1e-9
        ).sum()

    shifts = np.linspace(-3, 3, 13, dtype=np.float32)[:, None] * (
        np.arange(logits.shape[1]) == 0
    )
    return min(
        itertools.product(np.geomspace(0.25, 4, 13).tolist(), shifts), key=log_loss
    )


def _logits(
    weights: np.ndarray, biases: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return ragged.row_sums(weights.take(features, axis=0), offsets) + biases


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
