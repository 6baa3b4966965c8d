"""Size-limited training samples and score calibration for classifiers."""

from collections.abc import Hashable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmart.errors import JobError
from goalmart.llm.arrays import mix64, sigmoid
from goalmart.llm.shingles import build_shingle_bags
from goalmart.llm.texts import text_or_empty
from goalmart.operators.frames import gathered, union_all
from goalmart.scratch import materialize

MAX_CLASSES = 1000
_DRAW_RANGE = 1 << 52
_OVERSAMPLING_FACTOR = 1.25
_NEAR_COPY_PROBES, _TEXTS_PER_STEP = 4, 64


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a training sample. Both are split equally across classes."""

    rows: int = 8000
    text_bytes: int = 24 << 20


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Return the `text` and `label` of at most `limits.rows` documents per label (0 and 1).

    Labels are sampled before the join, which bounds the broadcast size and avoids shuffling the texts.
    """
    label_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    class_dfs = (label_df.where(F.col("label") == label) for label in (0, 1))
    sampled_labels = union_all(
        df.orderBy(F.xxhash64("id")).limit(limits.rows) for df in class_dfs
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return materialize(
        texts.join(F.broadcast(sampled_labels), "id").drop("id"), "labelled-texts"
    )


def sample_by_class(
    examples: DataFrame, text_col: str, label_col: str, limits: SampleLimits
) -> dict[Hashable, list[str]]:
    """Collect a stratified sample of untruncated texts within `limits`, ordered deterministically by text hash.

    Rows with a missing label or text are skipped, as is any text larger than the per-class byte limit.
    Exact and near duplicates are removed so that they neither dominate the sample nor leak between folds.
    """
    df = examples.select(
        F.col(label_col).alias("label"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    df = df.where("label IS NOT NULL AND text != ''")
    totals = gathered(
        df.groupBy("label").agg(F.count("*"), F.sum(F.octet_length("text")))
    ).take(MAX_CLASSES + 1)
    if len(totals) > MAX_CLASSES:
        raise JobError(f"{label_col} has more than {MAX_CLASSES} classes")
    if not totals:
        return {}

    max_rows = max(1, limits.rows // len(totals))
    max_bytes = limits.text_bytes // len(totals)
    fractions = {
        label: _OVERSAMPLING_FACTOR * min(max_rows / count, max_bytes / size)
        for label, count, size in totals
    }
    fraction = F.create_map(
        *(F.lit(part) for entry in fractions.items() for part in entry)
    )[F.col("label")]
    window = Window.partitionBy("label").orderBy("draw", "text")
    sample = (
        df.withColumn(
            "draw", F.pmod(F.xxhash64("text"), F.lit(_DRAW_RANGE)) / _DRAW_RANGE
        )
        # Sample first so that the window's input is only slightly larger than the limits.
        .where((F.col("draw") < fraction) & (F.octet_length("text") <= max_bytes))
        .distinct()
        .transform(gathered)
        .withColumns(
            {
                "place": F.row_number().over(window),
                "bytes": F.sum(F.octet_length("text")).over(window),
            }
        )
        .where((F.col("place") <= max_rows) & (F.col("bytes") <= max_bytes))
    )
    texts_by_label: dict[Hashable, list[str]] = {}
    for label, _, text in sorted(
        gathered(sample).select("label", "place", "text").collect()
    ):
        texts_by_label.setdefault(label, []).append(text)
    return {
        label: _drop_near_duplicates(texts) for label, texts in texts_by_label.items()
    }


def _drop_near_duplicates(texts: list[str]) -> list[str]:
    """Keep the texts that share at most one MinHash value with earlier texts."""
    seen_hashes, unique_texts = set(), []
    for batch in batched(texts, _TEXTS_PER_STEP):
        bags = build_shingle_bags(pa.array(batch, pa.large_string()))
        hashes = (mix64(bags.shingles + seed) for seed in range(_NEAR_COPY_PROBES))
        minhashes = [
            np.minimum.reduceat(values, bags.offsets[:-1]) for values in hashes
        ]
        for text, signature in zip(
            batch, np.column_stack(minhashes).tolist(), strict=True
        ):
            if len(seen_hashes.intersection(signature)) <= 1:
                unique_texts.append(text)
            seen_hashes.update(signature)
    return unique_texts


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights for a small feature set (Platt scaling) using Newton's method.

    Targets are smoothed away from 0 and 1, which keeps the weights finite when the classes are separable.
    """
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (np.logaddexp(0, margins) - targets * margins).sum()

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(new_weights) > loss(weights) - 1e-9:
            break
        weights = new_weights
    return weights
