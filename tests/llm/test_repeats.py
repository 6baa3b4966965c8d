import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from goalmart.llm.anchors import choose_anchors
from goalmart.llm.queries import repeated_passages
from goalmart.llm.repeats import remove_repeated_spans
from tests.llm.corpus import (
    LONG_TEXT,
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    nothing_broadcast,
    make_edge_case_documents,
    generate_prose,
)


def repeats_by_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        encoded[start : start + length]
        for encoded in encoded_texts
        for start in range(len(encoded) - length + 1)
    )
    results = []
    for encoded in encoded_texts:
        is_repeated = np.zeros(len(encoded), bool)
        for start in range(len(encoded) - length + 1):
            if window_counts[encoded[start : start + length]] > 1:
                is_repeated[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                list(map(tuple, spans.tolist())),
                np.frombuffer(encoded, np.uint8)[~is_repeated].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(spark, texts: list[str | None], length: int) -> None:
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), length=length),
        "repeated_spans",
        "kept_bytes",
    )
    assert actual == repeats_by_brute_force(texts, length)


def test_each_window_has_one_anchor_and_identical_windows_share_its_offset():
    texts = [
        generate_prose(80, 1),
        "",
        generate_prose(9, 2) + generate_prose(80, 1),
        "a" * 300,
        "short",
    ]
    offsets_by_window = {}
    for text_index, anchor_pos, first_start, last_start in zip(
        *choose_anchors(pa.array(texts), 200), strict=True
    ):
        for start in range(first_start, last_start + 1):
            assert 0 <= anchor_pos - start < 96
            offsets_by_window.setdefault(
                texts[text_index].encode()[start : start + 200], []
            ).append(anchor_pos - start)
    assert sum(map(len, offsets_by_window.values())) == sum(
        max(len(text.encode()) - 199, 0) for text in texts
    )
    assert all(len(set(offsets)) == 1 for offsets in offsets_by_window.values())


def test_span_removal_is_byte_exact_near_length_threshold(spark):
    rng, texts = random.Random(1), []
    for size in [*range(190, 215), 104, 128, 272, 273, 295, 296, 400, 1000] * 3:
        passage = "".join(rng.choices("abcdefghij ", k=size))
        padding = [
            generate_prose(rng.choice([0, 1, 30]), rng.random()) for _ in range(4)
        ]
        texts += [padding[0] + passage + padding[1], padding[2] + passage + padding[3]]
    passage = generate_prose(60, 7)
    texts += [
        passage,
        passage[:150],
        passage[150:300],
        f"{generate_prose(50, 8)} | {generate_prose(50, 8)}",
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 100 + "a",
        "cd" * 101,
        "é" + generate_prose(50, 9),
        "Ω©" + generate_prose(50, 9),
        "ü" * 3000,
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("length", [16, 50])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    weights = [1, 1 if length == 16 else 6]
    assert_matches_brute_force(
        spark,
        [
            "".join(rng.choices("a\0", weights, k=rng.randint(0, 400)))
            for _ in range(150)
        ],
        length,
    )


def test_frequent_passage_is_salted_and_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("goalmart.llm.repeats._BLOCK_BYTES", 1)
    passage = generate_prose(42, 0)
    with nothing_broadcast(spark):
        assert_matches_brute_force(
            spark,
            [
                f"{generate_prose(4, seed)} {passage} {generate_prose(4, -seed - 0.5)}"
                for seed in range(1, 3000)
            ],
            200,
        )


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = assert_preserves_edge_case_rows(
        remove_repeated_spans(make_edge_case_documents(spark)),
        "repeated_spans",
        "kept_bytes",
    )
    assert [row.kept_bytes for row in rows[:6]] == [
        b"",
        b"",
        b" \t\n",
        LONG_TEXT.encode(),
        b"",
        b"",
    ]
    assert all(row.kept_bytes == row.text.encode() for row in rows[6:])


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_tables):
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, repeats_by_brute_force(texts, 200), strict=True
        )
    ]
    assert (
        collect_by_doc_id(
            repeated_passages(spark, small_tables),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
