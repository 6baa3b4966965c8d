import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from goalmart.llm.decontamination import decontaminate
from goalmart.llm.fm_index import FmIndex, build_suffix_array
from goalmart.llm.queries import benchmark_overlap
from goalmart.llm.queries_sql import BENCHMARK_OVERLAP
from goalmart.operators.frames import create_small_df
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    REPEATED_TEXT,
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
)

ADDED_COLUMNS = ("n_words", "n_hit", "item_ids", "hit_spans", "clean_text")


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@settings(deadline=None)
@given(st.lists(st.integers(1, 5), min_size=1, max_size=200), st.data())
def test_fm_index_finds_every_occurrence(text, data):
    pattern = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=4))
    index = FmIndex(np.array(text))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_suffixes_are_sorted_when_keys_are_too_wide_to_pack():
    text = [*random.Random(1).choices([1, 2, 1 << 25], k=300), 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_report_matches_sql(spark, small_tables):
    assert_matches_sql(
        benchmark_overlap(spark, small_tables), BENCHMARK_OVERLAP, small_tables
    )


def make_dense_overlap_case() -> tuple[list[str | None], list[tuple]]:
    """Build texts and benchmark items from a tiny vocabulary, so that n-grams often overlap, repeat and nearly match."""
    rng = random.Random(2)

    def generate_text(num_words: int) -> str:
        words = (
            rng.choices(["a", "A", "b", "É", "é"], [9, 9, 6, 1, 1])[0]
            for _ in range(num_words)
        )
        return "".join(word + rng.choice(" _,\n") for word in words)

    items = [(item_id, generate_text(rng.randint(6, 14))) for item_id in range(25)]
    edge_case_items = [items[0], (30, None), (31, "?!"), (None, "É é")]
    return [
        None,
        "",
        *(generate_text(rng.randint(1, 60)) for _ in range(150)),
    ], items + edge_case_items


def test_dense_overlap_matches_sql(spark, tmp_path):
    texts, items = make_dense_overlap_case()
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table(list(zip(*items, strict=True)), ["item_id", "text"]),
        tmp_path / "benchmark.parquet",
    )
    assert_matches_sql(
        benchmark_overlap(spark, str(tmp_path)), BENCHMARK_OVERLAP, tmp_path
    )


def test_result_is_independent_of_shard_and_block_size(spark):
    texts, items = make_dense_overlap_case()
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    sharded_df = decontaminate(docs_df, benchmark_df, shard_bytes=300, block_bytes=200)
    assert collect_by_doc_id(sharded_df, *ADDED_COLUMNS) == collect_by_doc_id(
        decontaminate(docs_df, benchmark_df), *ADDED_COLUMNS
    )


def test_overlapping_and_adjacent_hits_are_removed_as_one_span(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [(10, "one two three"), (9, "Three, four!"), (8, "five"), (7, "end start")],
    )
    docs_df = documents(
        spark, ["Ünë ONE two-three four five; six five. End", "start"]
    ).coalesce(1)
    assert collect_by_doc_id(decontaminate(docs_df, benchmark_df), *ADDED_COLUMNS) == [
        (9, 6, ["10", "8", "9"], [(6, 29), (35, 39)], "Ünë ; six . End"),
        (1, 0, [], [], "start"),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(LONG_TEXT.split()[-12:])), (2, REPEATED_TEXT)]
    )
    rows = assert_preserves_edge_case_rows(
        decontaminate(make_edge_case_documents(spark), benchmark_df), *ADDED_COLUMNS
    )
    assert [row.n_hit for row in rows] == [0, 0, 0, 12, 60, 60, 0, 0, 0]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = decontaminate(
        documents(spark, [generate_prose(20, 1)]), make_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit") == [(20, 0)]
