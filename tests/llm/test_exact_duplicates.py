import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from goalmart.llm.exact_duplicates import (
    ARRIVALS,
    LOCATOR_COLUMNS,
    DocumentFiles,
    copy_groups,
    drop_exact_duplicates,
    start_deduplication,
)
from goalmart.llm.queries import exact_copies
from goalmart.llm.queries_sql import EXACT_COPIES
from goalmart.llm.tables import LookupTable
from goalmart.streaming.runner import finish
from tests.comparing import assert_matches_sql
from tests.llm.corpus import LONG_TEXT, collect_by_doc_id, documents, nothing_broadcast


def write_document_batch(output_dir, name: str, texts: dict[int, str | None]) -> None:
    output_dir.mkdir(exist_ok=True)
    table = pa.table(
        {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
        }
    )
    pq.write_table(table, output_dir / f"{name}.parquet")


def test_report_matches_sql(spark, small_tables):
    assert_matches_sql(exact_copies(spark, small_tables), EXACT_COPIES, small_tables)


def test_whitespace_ties_and_nulls_match_sql(spark, tmp_path):
    texts = [
        "a b",
        "ab",
        "a\tb",
        " a\x0b\x0c\r\nb",
        "a\xa0b",
        "A b",
        None,
        "",
        " ",
        "é😀",
        "é 😀",
        LONG_TEXT,
        LONG_TEXT,
    ]
    write_document_batch(tmp_path, "documents", dict(enumerate(texts)))
    assert_matches_sql(exact_copies(spark, str(tmp_path)), EXACT_COPIES, tmp_path)


def test_state_persists_across_restarts_and_keeps_first_id(spark, lake, tmp_path):
    input_dir = tmp_path / "in box"
    source = DocumentFiles(spark, str(input_dir))
    write_document_batch(input_dir, "first 100%", {7: "same text", 8: "other"})
    query = start_deduplication(source, lake)
    finish(query)
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics

    write_document_batch(input_dir, "second", {1: "same  text", 2: "new"})
    write_document_batch(input_dir, "third", {3: "sametext"})
    for _ in range(2):
        finish(start_deduplication(source, lake, files_per_batch=1))
    assert collect_by_doc_id(
        copy_groups(lake.read(ARRIVALS)),
        "first_id",
        "is_copy",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (7, True, 1, 3, True),
        (2, False, 2, 1, True),
        (7, True, 1, 3, False),
        (7, False, 1, 3, False),
        (8, False, 8, 1, True),
    ]


def test_hash_collisions_do_not_merge_different_texts(spark, lake, tmp_path):
    write_document_batch(tmp_path / "in", "first", {1: "aa", 2: "bb", 3: ""})
    write_document_batch(
        tmp_path / "in", "second", {4: "b b", 5: "aa", 6: "cc", 7: None}
    )
    source = DocumentFiles(spark, str(tmp_path / "in"))
    finish(
        start_deduplication(
            source, lake, files_per_batch=1, digest=lambda text: F.length(text) % 2
        )
    )
    assert collect_by_doc_id(copy_groups(lake.read(ARRIVALS)), "keep_id") == [
        1,
        4,
        3,
        4,
        1,
        6,
        3,
    ]


def test_fetch_reads_only_files_referenced_by_locators(spark, tmp_path):
    write_document_batch(tmp_path, "first", {1: "passed over", 2: "wanted"})
    selected_df = spark.read.parquet(str(tmp_path)).where("doc_id = 2")
    locators = LookupTable(
        selected_df.select("_metadata.file_path", "_metadata.row_index").toDF(
            *LOCATOR_COLUMNS
        ),
        LOCATOR_COLUMNS,
        "wanted",
    )
    # This file is deliberately corrupt, so any attempt to read it would fail.
    (tmp_path / "second.parquet").write_text("not Parquet")
    assert [
        row.text
        for row in DocumentFiles(spark, str(tmp_path)).fetch(locators).collect()
    ] == ["wanted"]


def test_deduplicates_skewed_group_without_broadcast_joins(spark):
    with nothing_broadcast(spark):
        deduplicated_df = drop_exact_duplicates(
            documents(spark, ["flood"] * 5000 + ["f lood", "calm"])
        )
        assert collect_by_doc_id(deduplicated_df, "text") == ["f lood", "calm"]
