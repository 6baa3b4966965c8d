import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from goalmart.llm.mixing import count_copies, document_sizes, repeat_documents
from goalmart.llm.queries import mix_plan, source_mix
from goalmart.operators.frames import create_small_df
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    documents,
    nothing_broadcast,
    make_edge_case_documents,
)


def targets_by_brute_force(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        targets = {
            source: weight * size_per_weight for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_redistributes_excess_and_handles_skewed_source_without_broadcast(spark):
    counts = {"": 10, "Z": 500, "a": 300, "é": 1000, "😀": 9000, None: 2000}
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes_df = create_small_df(
        spark,
        [(*row, 1) for row in enumerate(sources)],
        "doc_id bigint, source string, size bigint",
    )
    with nothing_broadcast(spark):
        mixed_rows = repeat_documents(
            count_copies(sizes_df, mix_plan(sizes_df))
        ).collect()
    expected = targets_by_brute_force(counts)
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(expected)
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected, rel=0.01
    )
    assert all(
        int(row.rate) <= row.copies <= min(row.rate + 1, 3) for row in mixed_rows
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)


def test_edge_case_rows_and_column_name_collisions(spark):
    sizes_df = document_sizes(make_edge_case_documents(spark))
    assert sorted(row.size for row in sizes_df.collect()) == [
        0,
        0,
        0,
        4,
        60,
        60,
        60,
        60,
        400_000,
    ]
    copies_df = count_copies(make_edge_case_documents(spark), mix_plan(sizes_df))
    rows = assert_preserves_edge_case_rows(
        copies_df, "source_size", "target", "rate", "seed", "copies"
    )
    assert [row.copies for row in rows] == [3, 1, 0, 1, 3, 3, 3, 3, 1]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert count_copies(empty_df, mix_plan(document_sizes(empty_df))).collect() == []


def test_report_meets_targets_deterministically_without_python_udfs(
    spark, medium_tables
):
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist():
        source_sizes[doc["source"]] += len(
            re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or "")
        )
    report_df = source_mix(spark, medium_tables)
    rows = sorted(report_df.collect())
    for row in rows:
        assert row.source_size == source_sizes[row.source] and row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert {row.source: row.target for row in rows} == pytest.approx(
        targets_by_brute_force(source_sizes)
    )
    assert sampled_sizes == pytest.approx(targets_by_brute_force(source_sizes), rel=0.1)
    assert sorted(source_mix(spark, medium_tables).collect()) == rows
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
