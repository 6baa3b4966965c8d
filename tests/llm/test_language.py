import pyarrow as pa
import pytest

from goalmart.llm.language import (
    fit_language_model,
    identify_languages,
    train_language_model,
)
from goalmart.llm.queries import document_languages
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    held_out_confusion_counts,
    make_edge_case_documents,
    generate_prose,
)

# Syllables for three synthetic languages. "xx" and "yy" share half of their syllables.
SYLLABLES = {
    "xx": "ka lo mi ru te sa no vi de pa gu zé".split(),
    "yy": "ka lo mi ru te sa ach ein ung sch ber ö".split(),
    "zz": "да не по ли ко ст".split(),
}
ADDED_COLUMNS = ("best_language", "confidence", "language")


@pytest.fixture(scope="module")
def model():
    texts = {
        language: [generate_prose(60, seed, syllables) for seed in range(50)]
        for language, syllables in SYLLABLES.items()
    }
    return fit_language_model(texts, steps=400)


def test_classifies_short_unseen_texts_case_insensitively(model):
    for language, syllables in SYLLABLES.items():
        predictions = model.guesses(
            pa.array(
                [
                    generate_prose(12, seed, syllables).upper()
                    for seed in range(100, 150)
                ]
            )
        )
        assert set(predictions.field("best_language").to_pylist()) == {language}


def test_detects_dominant_language_and_rejects_unknown_script(spark, model):
    texts = [
        f"{generate_prose(1000, 1)} {generate_prose(9000, 1, SYLLABLES['zz'])}",
        "これは 何語 ですか",
    ]
    mixed_result, unknown_result = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), *ADDED_COLUMNS
    )
    assert mixed_result == ("zz", pytest.approx(1, abs=0.01), "zz")
    assert (
        unknown_result[0] in SYLLABLES
        and unknown_result[1] < 0.5
        and unknown_result[2] == "und"
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = assert_preserves_edge_case_rows(
        identify_languages(make_edge_case_documents(spark), model), *ADDED_COLUMNS
    )
    assert [row.best_language for row in rows] == ["und"] * 3 + ["xx"] * 5 + ["und"]
    assert all((row.confidence == 0) == (row.language == "und") for row in rows)


def test_language_is_undetermined_without_training_data(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).collect() == []
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["word"]), untrained_model), "language"
    ) == ["und"]


def test_report_is_accurate_on_held_out_documents(spark, medium_tables):
    docs_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    confusion_counts = held_out_confusion_counts(
        document_languages(spark, medium_tables), docs_df, "lang_pred", "lang"
    )
    assert (
        sum(
            count
            for (label, prediction), count in confusion_counts.items()
            if label == prediction
        )
        >= 0.97 * confusion_counts.total()
        > 0
    )
