import pyarrow as pa
import pytest

from goalmart.llm.quality import fit_quality_model, score_quality, train_quality_model
from goalmart.llm.queries import quality_scores
from goalmart.llm.training import SampleLimits, sample_by_class
from goalmart.operators.frames import create_small_df
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    documents,
    replace_words,
    held_out_confusion_counts,
    generate_junk,
    make_edge_case_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def model():
    return fit_quality_model(
        [generate_prose(20 + seed, seed) for seed in range(150)],
        [generate_junk(seed, -seed) for seed in range(20, 110)],
    )


def scores(model, *texts: str) -> list[float]:
    return model.scores(pa.array(texts)).to_pylist()


def test_classifies_unseen_texts_correctly(model):
    assert (
        min(scores(model, *(generate_prose(80, seed) for seed in range(1000, 1030))))
        > 0.7
    )
    assert (
        max(scores(model, *(generate_junk(80, seed) for seed in range(1000, 1030))))
        < 0.3
    )


def test_junk_text_with_high_quality_prefix_scores_low(model):
    assert (
        scores(model, f"{generate_prose(2000, 1)} {generate_junk(30_000, 1)}")[0] < 0.3
    )


def test_too_few_examples_fall_back_to_smoothed_prior():
    assert scores(fit_quality_model(["a", "b"], []), "", "any text") == pytest.approx(
        [0.75, 0.75]
    )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    near_duplicates = [
        (replace_words(generate_prose(200, 0), [7], i % 50), 0) for i in range(300)
    ]
    rows = (
        [(generate_prose(30, seed), 1) for seed in range(300)]
        + near_duplicates
        + [(None, 1), ("no label", None)]
    )
    examples_df = create_small_df(spark, rows, "text string, label int")
    limits = SampleLimits(rows=40)
    sample = sample_by_class(examples_df, "text", "label", limits)
    assert 10 <= len(sample[1]) <= 20 and len(sample[0]) == 1
    assert (
        sample_by_class(examples_df.repartition(5), "text", "label", limits) == sample
    )


def test_edge_case_rows_and_column_name_collisions(spark, model):
    rows = assert_preserves_edge_case_rows(
        score_quality(make_edge_case_documents(spark), model), "quality"
    )
    assert all(0 <= row.quality <= 1 for row in rows)
    assert (
        rows[0].quality == rows[1].quality
        and rows[3].quality > 0.7
        and rows[4].quality == rows[5].quality
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, train_quality_model(empty_df, label_col="n_chars")
        ).collect()
        == []
    )


def test_report_is_accurate_on_held_out_labels(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    confusion = held_out_confusion_counts(
        quality_scores(spark, medium_tables), labels_df, "predicted", "quality"
    )
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 0] >= 0.85 * (confusion[0, 0] + confusion[0, 1]) > 0
