import random

import numpy as np
import pyarrow as pa
import pytest

from goalmart.llm.arrays import sigmoid
from goalmart.llm.queries import toxicity_scores
from goalmart.llm.toxicity import (
    fit_toxicity,
    risk_gradient,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    held_out_confusion_counts,
    make_edge_case_documents,
    generate_prose,
)

# Made-up words used as placeholders for insults.
INSULTS = ["blorf", "snarg", "wretchix"]


def toxic(seed: int) -> str:
    return " ".join(
        [generate_prose(80, seed), *random.Random(seed).choices(INSULTS, k=3)]
    )


@pytest.fixture(scope="module")
def model():
    unlabelled = [
        toxic(seed) if seed % 5 == 0 else generate_prose(83, seed)
        for seed in range(1000, 1600)
    ]
    return fit_toxicity([toxic(seed) for seed in range(60)], unlabelled, prior=0.2)


def scores(model, texts: list[str]) -> list[float]:
    return model.scores(pa.array(texts)).to_pylist()


@pytest.mark.parametrize(
    ("margins", "is_overfitted"),
    [([0.5, -1, 2, 0, -1], False), ([3.0, 4, -3, -2, -4], True)],
)
def test_risk_gradient_matches_finite_differences_with_non_negative_correction(
    margins, is_overfitted
):
    margins, is_toxic, prior = np.array(margins), np.arange(5) < 2, 0.3

    def objective(logits: np.ndarray) -> float:
        clean_risk = (
            sigmoid(logits[~is_toxic]).mean() - prior * sigmoid(logits[is_toxic]).mean()
        )
        assert (clean_risk < 0) == is_overfitted
        return (
            -clean_risk
            if is_overfitted
            else clean_risk + prior * sigmoid(-logits[is_toxic]).mean()
        )

    numerical_gradient = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert risk_gradient(margins, is_toxic, prior) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_unlabelled_toxic_texts_are_not_learned_as_clean(model):
    assert min(scores(model, [toxic(seed) for seed in range(1000, 1600, 5)])) > 0.5
    assert (
        max(scores(model, [generate_prose(83, seed) for seed in range(2000, 2100)]))
        < 0.5
    )


def test_detects_insults_regardless_of_case_and_inflection(model):
    assert (
        scores(model, [f"{generate_prose(80, 1)} BLORFS, Snarging wretchixes!"])[0]
        > 0.5
    )


@pytest.mark.parametrize("words_before", [0, 118, 2500, 5000])
def test_detects_toxic_passage_in_long_text(model, words_before):
    prefix = generate_prose(words_before, 1)
    suffix = generate_prose(5000 - words_before, 2)
    toxic_score, clean_score = scores(
        model, [f"{prefix} {toxic(3)} {toxic(4)} {suffix}", f"{prefix} {suffix}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [
        f"{generate_prose(num_words, num_words)} blorf"
        for num_words in (0, 99, 100, 199, 200, 299, 300, 1000)
    ] + [""]
    assert scores(model, texts) == [scores(model, [text])[0] for text in texts]


def test_edge_case_rows_and_column_name_collisions(spark, model):
    rows = assert_preserves_edge_case_rows(
        score_toxicity(make_edge_case_documents(spark), model), "toxicity"
    )
    assert (
        all(0 <= row.toxicity < 0.5 for row in rows)
        and rows[0].toxicity == rows[1].toxicity
    )


def test_empty_training_set_falls_back_to_prior(spark):
    empty_df = documents(spark, [])
    untrained_model = train_toxicity(empty_df, empty_df, prior=0.1)
    assert score_toxicity(empty_df, untrained_model).collect() == []
    assert collect_by_doc_id(
        score_toxicity(documents(spark, ["blorf", None]), untrained_model), "toxicity"
    ) == pytest.approx([0.1, 0.1])


def test_report_is_accurate_on_held_out_labels(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    confusion = held_out_confusion_counts(
        toxicity_scores(spark, medium_tables), labels_df, "predicted", "toxic"
    )
    assert confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 0] >= 0.97 * (confusion[0, 0] + confusion[0, 1]) > 0
