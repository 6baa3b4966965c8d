"""Compression-based text quality scoring.

A text is closer to the class whose zstandard dictionary compresses it better. The difference between the two
compressed sizes, normalised by text length, is calibrated into the probability that the text is high quality.
"""

from dataclasses import dataclass
from itertools import zip_longest
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from goalmart.llm.arrays import sigmoid
from goalmart.llm.texts import map_text_blocks
from goalmart.llm.training import SampleLimits, fit_logistic, sample_by_class

# Compress the full text in independent chunks; otherwise a long text would act as its own dictionary.
_CHUNK_BYTES = 512
_DICTIONARY_BYTES = 128 << 10
_COMPRESSION_LEVEL = 3
_FOLDS = 3
_FRAME_BYTES = 9
# Smoothing term added to the length when normalising sizes, so very short texts give only a weak signal.
_PADDING_BYTES = 64


def _split_into_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[i * len(text) // num_chunks : (i + 1) * len(text) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: list[bytes], dict_size: int) -> bytes:
    # Interleave chunks round-robin so every part of the dictionary is trained on a mix of texts.
    chunks = [
        chunk
        for group in zip_longest(*map(_split_into_chunks, texts))
        for chunk in group
        if chunk
    ]
    try:
        return zstandard.train_dictionary(
            dict_size, chunks, k=64, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using the raw chunks as the dictionary.
        return b"".join(chunks)[:_DICTIONARY_BYTES]


def _train_class_dictionaries(
    good: list[bytes], bad: list[bytes], dict_size: int
) -> tuple[bytes, bytes]:
    """Train one dictionary per class with the same target size, excluding boilerplate lines found in both classes."""
    boilerplate = set.intersection(
        *(
            {line for text in texts for line in text.split(b"\n")}
            for texts in (good, bad)
        )
    )
    good, bad = (
        [
            b"\n".join(line for line in text.split(b"\n") if line not in boilerplate)
            for text in texts
        ]
        for texts in (good, bad)
    )
    return _train_dictionary(good, dict_size), _train_dictionary(bad, dict_size)


def _compression_features(
    texts: list[bytes], good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    """Return the normalised compressed size difference and the other calibration features for each text.

    The compressed size without a dictionary is included because neither dictionary helps on repetitive text.
    """
    chunked_texts = [_split_into_chunks(text) for text in texts]

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
        ).compress
        return np.array(
            [
                sum(len(compress(chunk)) - _FRAME_BYTES for chunk in chunks)
                for chunks in chunked_texts
            ],
            float,
        )

    lengths = np.array([len(text) + _PADDING_BYTES for text in texts], float)
    size_diff = compressed_sizes(bad_dictionary) - compressed_sizes(good_dictionary)
    return np.column_stack(
        (
            size_diff / lengths,
            compressed_sizes(b"") / lengths,
            _PADDING_BYTES / lengths,
            np.ones(len(texts)),
        )
    )


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _compression_features(
            texts.cast(pa.large_binary()).to_pylist(),
            self.good_dictionary,
            self.bad_dictionary,
        )
        return pa.array(sigmoid((features * self.calibration).sum(axis=1)))


def fit_quality_model(good: list[str], bad: list[str]) -> QualityModel:
    """Train the dictionaries on in-memory texts and calibrate their scores.

    A dictionary overfits its training texts, so calibration uses out-of-fold features.
    If either class has fewer texts than folds, the model always predicts the smoothed fraction of good examples.
    """
    if min(len(good), len(bad)) < _FOLDS:
        return QualityModel(
            b"", b"", np.array([0, 0, 0, np.log((len(good) + 1) / (len(bad) + 1))])
        )
    # Sort by checksum to spread each kind of text across the folds, regardless of input order.
    class_texts = [
        sorted((text.encode() for text in texts), key=crc32) for texts in (good, bad)
    ]
    dict_size = int(
        np.clip(
            min(sum(map(len, texts)) for texts in class_texts) // 4,
            1024,
            _DICTIONARY_BYTES,
        )
    )
    features, is_good = [], []
    for fold in range(_FOLDS):
        train_texts = (
            [text for i, text in enumerate(texts) if i % _FOLDS != fold]
            for texts in class_texts
        )
        held_out_good, held_out_bad = (texts[fold::_FOLDS] for texts in class_texts)
        features.append(
            _compression_features(
                held_out_good + held_out_bad,
                *_train_class_dictionaries(*train_texts, dict_size)
            )
        )
        is_good += [True] * len(held_out_good) + [False] * len(held_out_bad)
    return QualityModel(
        *_train_class_dictionaries(*class_texts, dict_size),
        fit_logistic(np.concatenate(features), np.array(is_good))
    )


def train_quality_model(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on a sample of the examples, capped by `limits`. Label 1 is good and 0 is bad; others are ignored."""
    sample = sample_by_class(examples, text_col, label_col, limits)
    return fit_quality_model(sample.get(1, []), sample.get(0, []))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `quality`, the probability that the full text is high quality, without a shuffle.

    All rows are preserved, including duplicates, and an existing `quality` column is replaced. Null text is scored
    as an empty string, which has a compressed size difference of zero.
    """
    return docs.withColumn("quality", map_text_blocks(model.scores, text_col, "double"))
