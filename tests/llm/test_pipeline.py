from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    INTERNAL_COLUMN_NAMES,
    documents,
    replace_words,
    generate_junk,
    make_edge_case_documents,
    generate_prose,
)
from tests.samples import session_settings

BENCHMARK_QUESTION = generate_prose(30, seed=-1.5)
CLEAN_TEXTS = [generate_prose(100 + seed, 1000 + seed) for seed in range(120)]
DUPLICATE_AND_CONTAMINATED_TEXTS = [
    CLEAN_TEXTS[0].replace(" ", "", 1),
    replace_words(CLEAN_TEXTS[1], [50]),
    f"{generate_prose(90, 5000)} {BENCHMARK_QUESTION}",
]
JUNK_TEXTS = [generate_junk(100 + seed, 2000 + seed) for seed in range(60)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + DUPLICATE_AND_CONTAMINATED_TEXTS + JUNK_TEXTS
    doc_ids = range(len(texts))
    table_data = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "source": ["web" if doc_id % 2 else "books" for doc_id in doc_ids],
        },
        "labels": {
            "doc_id": doc_ids,
            "quality": [int(text not in JUNK_TEXTS) for text in texts],
        },
        "benchmark": {
            "item_id": [1, 2],
            "text": [BENCHMARK_QUESTION, " ".join(LONG_TEXT.split()[-10:])],
        },
    }
    for name, columns in table_data.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_mix_contains_only_clean_texts_and_upsamples_higher_weight_source(
    spark, tables
):
    mixed_rows = run(spark, tables).collect()
    assert all(
        row.doc_id < len(CLEAN_TEXTS) and row.text == CLEAN_TEXTS[row.doc_id]
        for row in mixed_rows
    )
    assert {row.doc_id for row in mixed_rows} > set(range(0, len(CLEAN_TEXTS), 2))
    word_counts = Counter(row.source for row in mixed_rows for _ in row.text.split())
    assert word_counts["books"] / word_counts["web"] == pytest.approx(5 / 2, rel=0.1)


# Indices into `EDGE_CASE_ROWS` of the rows each stage returns. Rows 0-2 have no words, and row 4 appears twice in the input.
RETAINED_EDGE_CASE_IDS = {
    "exact_dedup": [2, 3, 4, 6, 7, 8],
    "near_dedup": [0, 3, 4, 6, 7, 8],
    "decontamination": [0, 1, 2, 4, 4, 6, 7, 8],
    "mixing": [0, 0, 0, 1, 3, 4, 4, 4, 4, 4, 4, 6, 6, 6, 7, 7, 7, 8],
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_edge_case_rows_and_column_name_collisions(spark, tables, name, stage):
    docs_df = make_edge_case_documents(spark)
    result_df = stage(spark, docs_df, tables)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and all(
        row[column] == "extra" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    retained_indices = sorted(EDGE_CASE_ROWS.index(tuple(row[:5])) for row in rows)
    if name == "quality":
        assert Counter(retained_indices) >= Counter([3, 4, 4, 6, 7]) and (
            0 in retained_indices
        ) == (1 in retained_indices)
    else:
        assert retained_indices == RETAINED_EDGE_CASE_IDS[name]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_empty_input(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).collect() == []


@pytest.mark.parametrize(
    ("name", "wide_steps"), [("quality", 0), ("near_dedup", 1), ("decontamination", 0)]
)
def test_small_spark_stages_do_not_launch_one_task_per_shuffle_partition(
    spark, tables, many_slices, name, wide_steps
):
    sc = spark.sparkContext
    job_group = f"small-steps-{name}"
    num_partitions = 8 * sc.defaultParallelism
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            assert dict(STAGES)[name](
                spark, spark.read.parquet(f"{tables}/documents.parquet"), tables
            ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts = [
        stage_info.numCompletedTasks
        for stage_info in map(tracker.getStageInfo, stage_ids)
        if stage_info
    ]
    assert (
        task_counts
        and sum(count >= num_partitions for count in task_counts) <= wide_steps
    )
