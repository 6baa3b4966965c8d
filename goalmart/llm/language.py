"""Language identification using averaged embeddings of hashed subwords.

Each text is represented by the mean embedding of its words' byte n-grams and classified with a linear softmax
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016). A held-out set is used to calibrate
the probabilities and choose the confidence threshold below which predictions are rejected.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import record
from goalmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    ranges,
    segment_sums,
)
from goalmart.llm.tables import with_struct_fields
from goalmart.llm.texts import (
    ALPHABETIC,
    lowercase_words,
    map_text_blocks,
    raw_bytes,
    text_or_empty,
)
from goalmart.llm.training import SampleLimits, sample_by_class

UNDETERMINED = "und"
SAMPLE_BOUND = SampleLimits(rows=8000, text_bytes=8 << 20)

_BUCKET_BITS = 18
_DIMENSIONS = 16
_LONGEST_SUBWORD = 5
_BATCH, _LEARNING_RATE = 32, 0.5
_LONGEST_TRAINING_SNIPPET = 16
_LONGEST_CALIBRATION_SNIPPET = 256
_CALIBRATION_SNIPPETS = 8000


def _subword_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each space-padded word. Return the flattened bucket ids and per-word offsets."""
    data, offsets = raw_bytes(vocabulary)
    lengths = np.diff(offsets) + 2
    starts = lengths_to_offsets(lengths)
    padded = np.full(starts[-1] + _LONGEST_SUBWORD, ord(" "), np.uint64)
    padded[ranges(starts[:-1] + 1, lengths - 2)] = data

    ngram_sizes = np.arange(2, _LONGEST_SUBWORD + 1)
    buckets = np.empty((starts[-1], len(ngram_sizes)), np.int32)
    hashes = padded[: starts[-1]] * GOLDEN_GAMMA
    for column, size in enumerate(ngram_sizes):
        hashes = (hashes + padded[size - 1 : size - 1 + starts[-1]]) * GOLDEN_GAMMA
        buckets[:, column] = hashes >> (64 - _BUCKET_BITS)
    remaining = np.repeat(starts[1:], lengths) - np.arange(starts[-1])
    ngrams_per_word = np.maximum(lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    return buckets[ngram_sizes <= remaining[:, None]], lengths_to_offsets(
        ngrams_per_word
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray  # shape: (dimensions, buckets)
    weights: np.ndarray  # shape: (dimensions, languages)
    sharpness: float = 1.0  # inverse temperature for long texts
    half_sharp_words: float = (
        0.0  # word count at which the inverse temperature is halved
    )
    least_confidence: float = 0.5

    def logits(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one row of logits per segment of word `codes`. Subwords are summed once per distinct word."""
        buckets, bucket_offsets = _subword_buckets(vocabulary)
        totals = [
            segment_sums(
                segment_sums(values.take(buckets), bucket_offsets).take(codes), offsets
            )
            for values in self.embeddings
        ]
        subword_counts = np.maximum(
            segment_sums(np.diff(bucket_offsets)[codes], offsets), 1
        )
        return np.einsum("dt,dl->tl", np.array(totals) / subword_counts, self.weights)

    def probabilities(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        inverse_temperature = (
            self.sharpness
            * word_counts
            / np.maximum(word_counts + self.half_sharp_words, 1)
        )
        return _softmax(logits * inverse_temperature[:, None])

    def guesses(self, texts: pa.Array) -> pa.StructArray:
        words = lowercase_words(texts, ALPHABETIC)
        probs = self.probabilities(
            self.logits(words.vocabulary, words.codes, words.offsets), words.per_text
        )
        best_languages = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [best_languages, probs.max(axis=1)], ["best_language", "confidence"]
        )


class _SnippetSampler:
    """Samples random word spans from labelled texts. Lengths are log-uniform because short spans are hardest."""

    def __init__(self, texts_by_language: list[list[str]], rng: np.random.Generator):
        texts = [text for texts in texts_by_language for text in texts]
        self.words = lowercase_words(pa.array(texts, pa.large_string()), ALPHABETIC)
        self._labels = parent_indices(
            np.array([len(texts) for texts in texts_by_language])
        )
        self._usable = np.flatnonzero(self.words.per_text)
        sample_weights = (
            1 / np.bincount(self._labels[self._usable])[self._labels[self._usable]]
        )
        self._cumulative_rarity = np.cumsum(sample_weights)
        self._generator = rng

    def __bool__(self) -> bool:
        return len(self._usable) > 0

    def draw(
        self, count: int, max_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample `count` snippets uniformly across languages. Return their word codes, offsets and labels."""
        text_draws, length_draws, start_draws = self._generator.random((3, count))
        text_indices = self._usable[
            np.searchsorted(
                self._cumulative_rarity, text_draws * self._cumulative_rarity[-1]
            )
        ]
        word_counts = (
            self.words.offsets[text_indices + 1] - self.words.offsets[text_indices]
        )
        lengths = np.minimum((max_length**length_draws).astype(np.int64), word_counts)
        starts = self.words.offsets[text_indices] + (
            start_draws * (word_counts - lengths + 1)
        ).astype(np.int64)
        return (
            self.words.codes[ranges(starts, lengths)],
            lengths_to_offsets(lengths),
            self._labels[text_indices],
        )


def _train_sgd(
    sampler: _SnippetSampler, language_count: int, steps: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights with SGD on cross-entropy loss, using linear learning rate decay."""
    # Zero-initialise the embeddings so that subwords unseen in training favour no language.
    embeddings = np.zeros((_DIMENSIONS, 1 << _BUCKET_BITS))
    weights = rng.normal(0, 1, (_DIMENSIONS, language_count))
    all_buckets, bucket_offsets = _subword_buckets(sampler.words.vocabulary)
    ngrams_per_word = np.diff(bucket_offsets)
    for step in range(steps):
        codes, offsets, labels = sampler.draw(_BATCH, _LONGEST_TRAINING_SNIPPET)
        buckets = all_buckets[ranges(bucket_offsets[codes], ngrams_per_word[codes])]
        counts = segment_sums(ngrams_per_word[codes], offsets)
        means = (
            np.add.reduceat(
                embeddings.take(buckets, axis=1),
                lengths_to_offsets(counts)[:-1],
                axis=1,
            )
            / counts
        )
        errors = _softmax(means.T @ weights)
        errors[np.arange(_BATCH), labels] -= 1
        errors *= _LEARNING_RATE * (1 - step / steps)
        for values, gradients in zip(
            embeddings, weights @ errors.T / counts, strict=True
        ):
            np.subtract.at(values, buckets, np.repeat(gradients, counts))
        weights -= means @ errors / _BATCH
    # The rank of the weights is at most the number of languages. Projecting onto that subspace makes scoring cheaper.
    basis, weights = np.linalg.qr(weights)
    return (basis.T @ embeddings).astype(np.float32), weights


def _calibrate(
    model: LanguageModel, holdout_sampler: _SnippetSampler, precision: float
) -> LanguageModel:
    """Tune the temperature by maximum likelihood, then pick the lowest confidence threshold that meets `precision`."""
    codes, offsets, labels = holdout_sampler.draw(
        _CALIBRATION_SNIPPETS, _LONGEST_CALIBRATION_SNIPPET
    )
    logits = model.logits(holdout_sampler.words.vocabulary, codes, offsets)
    lengths = np.diff(offsets)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, lengths)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    grid = product(2 ** np.arange(-2, 3.5, 0.5), (0, 1, 2, 4, 8))
    model = min(
        (
            replace(model, sharpness=sharpness, half_sharp_words=midpoint)
            for sharpness, midpoint in grid
        ),
        key=log_loss,
    )
    probs = model.probabilities(logits, lengths)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        (probs.argmax(axis=1) == labels)[confidence_order]
    ) / np.arange(1, len(labels) + 1)
    valid_thresholds = probs.max(axis=1)[confidence_order][precision_at_k >= precision]
    return replace(
        model,
        least_confidence=max(
            float(valid_thresholds.min(initial=1.0)), model.least_confidence
        ),
    )


def fit_language_model(
    texts: dict[str, list[str]], precision: float = 0.995, steps: int = 1500
) -> LanguageModel:
    """Fit a model on in-memory texts keyed by language, holding out every fifth text for calibration.

    If the training set contains no words, the model labels every text as undetermined.
    """
    languages = sorted(texts)
    rng = np.random.default_rng(0)
    train_texts = [
        [text for index, text in enumerate(texts[language]) if index % 5 != 4]
        for language in languages
    ]
    if not languages or not (train_sampler := _SnippetSampler(train_texts, rng)):
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((1, 1 << _BUCKET_BITS), np.float32),
            np.zeros((1, 1)),
        )
    model = LanguageModel(
        languages, *_train_sgd(train_sampler, len(languages), steps, rng)
    )
    holdout_sampler = _SnippetSampler(
        [texts[language][4::5] for language in languages], rng
    )
    return _calibrate(model, holdout_sampler, precision) if holdout_sampler else model


def train_language_model(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    precision: float = 0.995,
    limits: SampleLimits = SAMPLE_BOUND,
) -> LanguageModel:
    """Train on a sample of labelled texts capped by `limits`, targeting `precision` on accepted predictions."""
    sample = sample_by_class(examples, text_col, label_col, limits)
    return fit_language_model(sample, precision, steps=400 * len(sample))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add document-level `best_language`, `confidence` and `language` (`und` if below the confidence threshold).

    Null texts and texts without letters get `und` in both language columns and a confidence of 0. Ties go to the
    first language in model order. Preserves all rows, overwrites columns with these names and does not shuffle.
    """
    prediction = map_text_blocks(
        model.guesses, text_col, "best_language string, confidence double"
    )
    fallback = record(best_language=F.lit(UNDETERMINED), confidence=F.lit(0.0))
    scored_docs = with_struct_fields(
        docs,
        F.when(text_or_empty(text_col).rlike(r"\p{L}"), prediction).otherwise(fallback),
    )
    is_accepted = F.col("confidence") >= model.least_confidence
    return scored_docs.withColumn(
        "language", F.when(is_accepted, F.col("best_language")).otherwise(UNDETERMINED)
    )
