"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed byte n-grams. A text is assigned
the language with the nearest codeword under loss-weighted decoding (Escalera et al., 2010), which weights each
bit by its classifier's reliability for that language.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from wayclock.llm import ragged
from wayclock.llm.texts import block_ranges, sanitize_text
from wayclock.llm.workers import WorkerSingleton

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_HASH_BITS = 18
_BLOCK_BYTES, _SPAN_BYTES = 1 << 20, 1 << 16

# Added to the text length when normalising n-gram counts, so very short texts get low-confidence predictions.
_SHORT_TEXT_BYTES = 20

# Maps every ASCII byte except lowercase letters to a space.
_LETTER_BYTE_TABLE = np.array(
    [code if code > 127 or chr(code).islower() else 32 for code in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted classifier. Arrays have one column per bit; ``weights`` has one row per hash, the rest one per language."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language probabilities using loss-weighted decoding."""
        bit_weights = {
            bit: self.reliability * (self.codewords == bit) for bit in (1, -1)
        }
        losses = sum(
            np.logaddexp(0, -bit * margins) @ weights.T
            for bit, weights in bit_weights.items()
        )
        # Scale by the minimum Hamming distance, since the bits separating the two closest codewords are redundant.
        scores = np.exp(
            (losses.min(axis=1, keepdims=True) - losses)
            / _min_hamming_distance(self.codewords)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def fit_language_classifier(
    labelled_docs: DataFrame, max_examples: int = 4000, epochs: int = 4
) -> LanguageIdModel:
    """Train a classifier on the ``text`` of at most ``max_examples`` rows with a non-null ``lang``.

    Rows are sampled by hash and roughly balanced across languages. Texts without letters are skipped.
    """
    labelled_docs = labelled_docs.filter(col("lang").isNotNull())
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(max_examples + 1).collect()
    )
    if len(lang_counts) > max_examples:
        raise ValueError("there are more languages than max_examples")
    rates = [
        {"lang": row.lang, "rate": 0.9 * max_examples / len(lang_counts) / row["count"]}
        for row in lang_counts
    ]
    rates = pa.Table.from_pylist(
        rates, pa.schema({"lang": pa.string(), "rate": pa.float64()})
    )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 40)) / (1 << 40)
    sample = (
        labelled_docs.select(
            "lang", sanitize_text().alias("text"), sample_key.alias("lot")
        )
        .join(broadcast(labelled_docs.sparkSession.createDataFrame(rates)), "lang")
        .filter(col("lot") < col("rate"))
        .select("lang", (col("lot") / col("rate")).alias("lot"), "text")
        .mapInArrow(
            _count_ngrams,
            "lang string, lot double, hashes array<int>, shares array<float>",
        )
        .orderBy("lot", "lang")
        .limit(max_examples)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    examples = list(zip(sample["hashes"].to_numpy(), sample["shares"].to_numpy()))
    codewords = make_codewords(len(languages))
    weights = _fit_bit_classifiers(examples, codewords[labels], epochs)

    n_correct = np.ones(codewords.shape)
    for (hashes, frequencies), label in zip(examples, labels):
        n_correct[label] += (frequencies @ weights[hashes]) * codewords[label] > 0
    return LanguageIdModel(
        languages.tolist(),
        codewords,
        n_correct / n_correct.mean(axis=1, keepdims=True),
        weights,
    )


def predict_languages(
    docs: DataFrame, model: LanguageIdModel, min_score_gap: float = 0.05
) -> DataFrame:
    """Predict the language of each row's full text, returning ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1.

    A row is flagged ``ambiguous`` if its top two scores differ by less than ``min_score_gap``; exact ties are broken
    alphabetically. Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Each input row produces one output row, and predictions depend only on the text column.
    """
    return docs.select(
        "doc_id",
        _prediction_column(docs.sparkSession, model, min_score_gap).alias("verdict"),
    ).select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    languages: list[str] | None = None,
    min_score_gap: float = 0.05,
) -> DataFrame:
    """Keep rows unambiguously predicted as one of ``languages`` (default: any model language), with all columns.

    If the model has no languages and ``languages`` is None, every text containing a letter is kept.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model, min_score_gap)
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages) & ~prediction["ambiguous"]
    )


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for up to five languages, otherwise the best-separated random candidate."""
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= 5:
        return np.array(
            [
                (1.0, *rest)
                for rest in itertools.product((1.0, -1.0), repeat=n_languages - 1)
            ][1:]
        ).T
    rng = np.random.default_rng(seed)
    n_bits = int(np.ceil(6 * np.log2(n_languages)))
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)),
        key=_min_hamming_distance,
    )


def _prediction_column(
    spark: SparkSession, model: LanguageIdModel, min_score_gap: float
) -> Column:
    shared_model = WorkerSingleton(spark, lambda: model)

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        preds = [
            _predict_batch(shared_model.get(), texts[rows], min_score_gap)
            for rows in block_ranges(texts, _BLOCK_BYTES)
        ]
        return pa.concat_arrays(preds)

    return predict_language(sanitize_text())


def _predict_batch(
    model: LanguageIdModel, texts: pa.Array, min_score_gap: float
) -> pa.StructArray:
    margins = np.zeros((len(texts), model.weights.shape[1]))
    for rows, hashes in _iter_ngram_spans(texts):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        ngram_weights = sum(
            model.weights.take(order_hashes, axis=0) for order_hashes in hashes
        )
        margins[rows[starts]] += np.add.reduceat(ngram_weights, starts, dtype=float)
    margins /= (pc.binary_length(texts).to_numpy() + _SHORT_TEXT_BYTES)[:, None]

    is_scorable = _has_letter(texts).to_numpy(zero_copy_only=False) & bool(
        model.languages
    )
    probabilities = np.zeros((len(texts), 1 + max(len(model.languages), 1)))
    if model.languages:
        probabilities[is_scorable, 1:] = model.probabilities(margins[is_scorable])
    second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
    labels = pa.array([UNDETERMINED, *model.languages]).take(
        probabilities.argmax(axis=1)
    )
    fields = {
        "lang_pred": labels,
        "score": best,
        "ambiguous": is_scorable & (best - second_best < min_score_gap),
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_ngram_spans(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield n-gram row indices and per-order hashes for each byte span. N-grams never cross text boundaries."""
    data, offsets = ragged.to_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), "   ", "")
    )
    for span_start in range(0, len(data) - 3, _SPAN_BYTES):
        span = _LETTER_BYTE_TABLE[
            data[span_start : span_start + _SPAN_BYTES + 3]
        ].astype(np.uint32)
        ngrams = span[:-3] | span[1:-2] << 8 | span[2:-1] << 16 | span[3:] << 24
        starts = np.flatnonzero(ngrams & 0xFFFF != 0x2020)
        rows, ngrams = (
            ragged.row_numbers(np.searchsorted(starts, offsets - span_start)),
            ngrams[starts],
        )
        yield rows, [
            (ngrams & (1 << 8 * order) - 1) * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS
            for order in _NGRAM_ORDERS
        ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        all_hashes, all_frequencies = [], []
        for index, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            hash_arrays = [
                array
                for _, hashes in _iter_ngram_spans(batch["text"].slice(index, 1))
                for array in hashes
            ]
            hashes, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            all_hashes.append(hashes.astype(np.int32))
            all_frequencies.append(
                (counts / (length + _SHORT_TEXT_BYTES)).astype(np.float32)
            )
        batch = batch.drop_columns("text").append_column(
            "hashes", pa.array(all_hashes, pa.list_(pa.int32()))
        )
        yield batch.append_column(
            "shares", pa.array(all_frequencies, pa.list_(pa.float32()))
        )


def _fit_bit_classifiers(
    examples: list[tuple[np.ndarray, np.ndarray]], bits: np.ndarray, epochs: int
) -> np.ndarray:
    """Fit one logistic regression per column of ``bits`` with AdaGrad, vectorised across columns."""
    weights = np.zeros((1 << _HASH_BITS, bits.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-5)
    for _ in range(epochs):
        for (hashes, frequencies), signs in zip(examples, bits.astype(np.float32)):
            active_weights = weights[hashes]
            gradient = np.outer(
                frequencies,
                signs * (np.tanh(signs * (frequencies @ active_weights) / 2) - 1) / 2,
            )
            squared_grad_sums[hashes] = scale = squared_grad_sums[hashes] + gradient**2
            weights[hashes] = active_weights - gradient / np.sqrt(scale)
    return weights


def _min_hamming_distance(codewords: np.ndarray) -> float:
    distances = (codewords.shape[1] - codewords @ codewords.T) / 2
    return distances[np.triu_indices(len(codewords), 1)].min(initial=codewords.shape[1])


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")
