"""Toxicity scoring with a classifier trained on confirmed toxic texts and unlabelled texts.

Moderation confirms toxic texts but rarely clean ones. Positive-unlabelled (PU) learning needs no negative examples:
their loss is estimated as the unlabelled loss minus its positive share, given by the class prior. A flexible
model can drive that estimate below zero by memorising the positives, so it is constrained to be non-negative
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in the densities of *cues*: word and prefix features that are overrepresented in toxic texts.
Prefixes let one feature match all inflections of a stem. A text's score is the maximum over its *views* (the full
text and its overlapping sliding windows), so that a long document does not dilute an abusive paragraph.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    mix64,
    sigmoid,
)
from goalmart.llm.texts import (
    ALPHABETIC,
    iter_blocks,
    lowercase_words,
    map_text_blocks,
    raw_bytes,
    text_or_empty,
)
from goalmart.llm.training import SampleLimits, sample_by_class

_SHORTEST_STEM, _LONGEST_STEM = 3, 10
_MAX_CUES = 20_000
_MIN_EVIDENCE = 6.0
# Densities are per 100 words. Lengths are padded by this many words so that one word cannot dominate a short text.
_PADDING_WORDS = 100
# Sliding window stride in words. Windows are two strides long, so any span up to one stride fits within a window.
_PASSAGE_STEP = 50
_MIN_TERM = 2.0**-30
_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-5


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _concat_sparse(parts: Iterable[_SparseMatrix]) -> _SparseMatrix:
    return _SparseMatrix(*map(np.concatenate, zip(*parts, strict=True)))


def _word_features(
    vocabulary: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened prefix and whole-word hashes, and the number of features per word.

    If `among` (sorted hashes) is given, keep only matching features and return their indices into it.
    """
    data, offsets = raw_bytes(vocabulary)
    lengths = np.diff(offsets)
    word_ids = parent_indices(lengths)
    positions = ranges(0, lengths)
    hash_cumsum = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(mix64(positions << 8 | data)))
    )
    prefix_hashes = hash_cumsum[1:] - hash_cumsum[offsets[word_ids]]
    is_stem = (positions + 1 >= _SHORTEST_STEM) & (positions < _LONGEST_STEM)
    mask = np.column_stack((is_stem, positions + 1 == lengths[word_ids]))
    features = np.column_stack((prefix_hashes, ~prefix_hashes))[mask]
    word_ids = np.repeat(word_ids, mask.sum(axis=1))
    if among is not None:
        indices = np.searchsorted(among, features)
        is_match = np.append(among, np.uint64(0))[indices] == features
        features = indices[is_match]
        word_ids = word_ids[is_match]
    return features, np.bincount(word_ids, minlength=len(vocabulary))


def _feature_counts(
    rows: np.ndarray, codes: np.ndarray, features: np.ndarray, per_word: np.ndarray
) -> _SparseMatrix:
    """Count each word per row, emitting one entry per feature of the word. `per_word` is each word's feature count."""
    pairs, counts = np.unique(rows << 32 | codes, return_counts=True)
    row_ids = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    fanout = per_word[word_ids]
    columns = features[ranges(lengths_to_offsets(per_word)[word_ids], fanout)]
    return _SparseMatrix(
        np.repeat(row_ids.astype(np.int32), fanout),
        columns,
        np.repeat(counts.astype(np.float32), fanout),
    )


def _text_features(
    texts: list[str], among: np.ndarray | None = None
) -> Iterator[_SparseMatrix]:
    """Yield the full-text feature counts for each block of texts."""
    offset = 0
    for block in iter_blocks(pa.array(texts, pa.large_string())):
        words = lowercase_words(block, ALPHABETIC)
        yield _feature_counts(
            offset + parent_indices(words.per_text),
            words.codes,
            *_word_features(words.vocabulary, among),
        )
        offset += len(block)


class _Views(NamedTuple):
    """Cue densities for each view of a batch of texts. The first view of each text is the full text."""

    densities: _SparseMatrix
    per_text: np.ndarray

    @classmethod
    def of_block(cls, texts: pa.Array, cues: np.ndarray) -> "_Views":
        words = lowercase_words(texts, ALPHABETIC)
        features, per_word = _word_features(words.vocabulary, cues)
        num_windows = np.where(
            words.per_text > 2 * _PASSAGE_STEP, (words.per_text - 1) // _PASSAGE_STEP, 0
        )
        view_offsets = lengths_to_offsets(num_windows + 1)[:-1]
        lengths = np.full(len(texts) + num_windows.sum(), 2 * _PASSAGE_STEP)
        lengths[view_offsets] = words.per_text

        cue_positions = np.flatnonzero(per_word[words.codes])
        text_ids = np.searchsorted(words.offsets, cue_positions, "right") - 1
        step = (cue_positions - words.offsets[text_ids]) // _PASSAGE_STEP
        # A word is in up to three views: the full text, and the windows that end and start with its stride.
        views = np.stack((np.zeros_like(step), step, step + 1))
        mask = np.stack(
            (
                np.ones(len(step), bool),
                (step > 0) & (num_windows[text_ids] > 0),
                step < num_windows[text_ids],
            )
        )
        codes = np.broadcast_to(words.codes[cue_positions], views.shape)
        counts = _feature_counts(
            (view_offsets[text_ids] + views)[mask], codes[mask], features, per_word
        )
        # Cap the density at one occurrence per 100 words so that spam repeating a word gains no extra weight.
        densities = np.minimum(
            100 * counts.values / (lengths[counts.rows] + _PADDING_WORDS), 1
        )
        return cls(
            counts._replace(values=densities.astype(np.float32)), num_windows + 1
        )

    @classmethod
    def of_sample(cls, texts: list[str], cues: np.ndarray) -> "_Views":
        parts = [
            cls.of_block(block, cues)
            for block in iter_blocks(pa.array(texts, pa.large_string()))
        ]
        offsets = accumulate((int(part.per_text.sum()) for part in parts), initial=0)
        shifted = (
            part.densities._replace(rows=part.densities.rows + offset)
            for part, offset in zip(parts, offsets)
        )
        return cls(
            _concat_sparse(shifted), np.concatenate([part.per_text for part in parts])
        )

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum weighted cue sum over its views, and the index of the first view attaining it."""
        rows, columns, values = self.densities
        # Round to multiples of a power of two so that sums do not depend on order, and hence on partitioning.
        terms = np.rint(values * weights[columns] / _MIN_TERM) * _MIN_TERM
        view_scores = np.bincount(rows, terms, self.per_text.sum())
        view_offsets = lengths_to_offsets(self.per_text)
        max_scores = np.maximum.reduceat(view_scores, view_offsets[:-1])
        max_indices = np.flatnonzero(
            view_scores == np.repeat(max_scores, self.per_text)
        )
        return max_scores, max_indices[np.searchsorted(max_indices, view_offsets[:-1])]


def _select_cues(toxic: list[str], unlabelled: list[str], prior: float) -> np.ndarray:
    """Select features that occur in multiple toxic texts and pass the significance and lift thresholds."""
    matrix = _concat_sparse(_text_features(toxic))
    features, first_indices, observed = np.unique(
        matrix.columns, return_index=True, return_counts=True
    )
    feature_ids = np.searchsorted(features, matrix.columns)
    shared_ids = np.unique(
        feature_ids[matrix.rows != matrix.rows[first_indices][feature_ids]]
    )
    features, observed = features[shared_ids], observed[shared_ids]

    unlabelled_parts = _text_features(unlabelled, among=features)
    unlabelled_counts = sum(
        np.bincount(part.columns, minlength=len(features)) for part in unlabelled_parts
    )
    expected = (
        (unlabelled_counts + 1) * sum(map(len, toxic)) / sum(map(len, unlabelled))
    )
    # A feature exclusive to toxic texts has a lift of 1 / prior over the corpus; anything higher is sampling noise.
    expected = np.maximum(expected, observed * prior)
    llr = observed * np.log(observed / expected) - (observed - expected)
    candidates = np.flatnonzero(
        (llr >= _MIN_EVIDENCE * (1 - prior) ** 2) & (observed / expected >= prior**-0.5)
    )
    return np.sort(
        features[candidates[np.argsort(-llr[candidates], kind="stable")[:_MAX_CUES]]]
    )


def risk_gradient(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the per-margin gradient of the non-negative PU risk with sigmoid loss. `~is_toxic` means unlabelled.

    A negative risk estimate on clean text indicates overfitting, in which case the update only raises that estimate.
    """
    sample_weights = np.where(is_toxic, prior / is_toxic.sum(), 1 / (~is_toxic).sum())
    clean_weights = np.where(is_toxic, -sample_weights, sample_weights)
    probs = sigmoid(margins)
    sigmoid_grad = probs * (1 - probs)
    if clean_weights @ probs < 0:
        return -clean_weights * sigmoid_grad
    return (clean_weights - is_toxic * sample_weights) * sigmoid_grad


def _minimise_risk(
    views: _Views, is_toxic: np.ndarray, cue_count: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and a bias with full-batch Adam, using only each text's highest-scoring view."""
    params = np.append(np.zeros(cue_count), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rows, columns, densities = views.densities
    for step in range(1, _STEPS + 1):
        max_scores, top_views = views.worst(params[:-1])
        margin_grad = risk_gradient(params[-1] + max_scores, is_toxic, prior)
        view_grad = np.bincount(top_views, margin_grad, views.per_text.sum())
        cue_grad = np.bincount(columns, densities * view_grad[rows], cue_count)
        gradient = np.append(cue_grad + _WEIGHT_DECAY * params[:-1], margin_grad.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        max_scores, _ = _Views.of_block(texts, self.cues).worst(self.weights)
        return pa.array(sigmoid(self.bias + max_scores))


def fit_toxicity(
    toxic: list[str], unlabelled: list[str], prior: float
) -> ToxicityModel:
    """Fit the model on in-memory texts. If either list is empty, the model always predicts the prior."""
    prior = float(np.clip(prior, 1e-4, 1 - 1e-4))
    if not toxic or not unlabelled:
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros(0), np.log(prior / (1 - prior))
        )
    cues = _select_cues(toxic, unlabelled, prior)
    is_toxic = np.arange(len(toxic) + len(unlabelled)) < len(toxic)
    return ToxicityModel(
        cues,
        *_minimise_risk(
            _Views.of_sample(toxic + unlabelled, cues), is_toxic, len(cues), prior
        ),
    )


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    text_col: str = "text",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on confirmed `toxic` and `unlabelled` texts sampled within `limits`. `prior` is the latter's toxic share.

    The unlabelled texts must be representative of the corpus, so do not remove the confirmed toxic texts from them.
    """
    labelled_dfs = [
        df.select(
            text_or_empty(text_col).alias("text"), F.lit(is_toxic).alias("is_toxic")
        )
        for df, is_toxic in ((toxic, True), (unlabelled, False))
    ]
    sample = sample_by_class(
        labelled_dfs[0].union(labelled_dfs[1]), "text", "is_toxic", limits
    )
    return fit_toxicity(sample.get(True, []), sample.get(False, []), prior)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, the maximum over the full text and its sliding windows, without a shuffle.

    All rows are preserved, including duplicates, and an existing `toxicity` column is overwritten. Null and empty
    texts get the same score as any other text without cues.
    """
    return docs.withColumn(
        "toxicity", map_text_blocks(model.scores, text_col, "double")
    )
