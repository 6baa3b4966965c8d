import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from goalmart.llm.arrays import lengths_to_offsets, mix64
from goalmart.llm.bagminhash import compute_signatures
from goalmart.llm.components import connected_components
from goalmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from goalmart.llm.queries import near_copies
from goalmart.llm.shingles import Bags, build_shingle_bags
from goalmart.llm.similarity_tiles import pairwise_overlaps
from goalmart.operators.frames import create_small_df
from goalmart.scratch import workspace
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    replace_words,
    nothing_broadcast,
    make_edge_case_documents,
    generate_prose,
)


def bag_of(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def clusters_by_brute_force(texts: list[str | None]) -> list[int]:
    bags, cluster_ids = list(map(bag_of, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if cluster_ids[left] != cluster_ids[right] and not bags[left].keys().isdisjoint(
            bags[right]
        ):
            if (
                5 * (bags[left] & bags[right]).total()
                >= 4 * (bags[left] | bags[right]).total()
            ):
                min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def make_weighted_bags(*weight_lists: list[int]) -> Bags:
    """Build one bag per weight vector over a shared set of elements."""
    weight_vectors = [np.array(weights) for weights in weight_lists]
    elements = np.concatenate([np.flatnonzero(vector) for vector in weight_vectors])
    counts = np.array([np.count_nonzero(vector) for vector in weight_vectors])
    return Bags(
        mix64(elements),
        np.concatenate([vector[vector > 0] for vector in weight_vectors]),
        lengths_to_offsets(counts),
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [2]),
        ([3], [4]),
        ([5], [7]),
        ([1000, 1], [700, 300]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([9, 0], [0, 9]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    num_hashes = 4096
    jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    left_signature, right_signature = compute_signatures(
        make_weighted_bags(left, right), num_hashes
    )
    assert abs((left_signature == right_signature).mean() - jaccard) <= 4 * np.sqrt(
        jaccard * (1 - jaccard) / num_hashes
    )


def test_signature_is_independent_of_other_texts_in_block():
    texts = pa.array(
        [generate_prose(num_words, num_words) for num_words in (0, 1, 6, 40, 3000)]
        + ["la " * 500]
    )
    block_signatures = compute_signatures(build_shingle_bags(texts), 160)
    assert all(
        (
            compute_signatures(build_shingle_bags(texts[i : i + 1]), 160)
            == block_signatures[i]
        ).all()
        for i in range(6)
    )


def test_tile_overlaps_match_brute_force():
    texts = [
        generate_prose(30, seed, ["a"])
        + " "
        + generate_prose(40, seed % 4)
        + " "
        + generate_prose(9, seed % 25)
        for seed in range(70)
    ]
    overlaps = pairwise_overlaps(
        build_shingle_bags(pa.array(texts[:40])),
        build_shingle_bags(pa.array(texts[40:])),
    )
    assert overlaps.tolist() == [
        [(bag_of(left) & bag_of(right)).total() for right in texts[40:]]
        for left in texts[:40]
    ]


def test_connected_components_of_chains_spanning_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:598], nodes[598:]]
    edges = [
        edge for chain in chains for edge in zip(chain, chain[1:], strict=False)
    ] + [(700, 700)]
    with workspace(spark) as scratch:
        components = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"),
            scratch,
            links_per_task=100,
        )
        assert dict(components.rows.collect()) == {
            node: min(chain) for chain in chains for node in sorted(chain)[1:]
        }


def make_near_threshold_texts() -> list[str]:
    """Build groups where most pairs are just below the threshold, so comparing only to one representative would miss edges."""
    rng = random.Random(3)
    base_text = generate_prose(104, 1)
    shared_prefix = generate_prose(70, 2)
    chain_base = generate_prose(104, 3)
    texts = [
        replace_words(base_text, rng.sample(range(104), 2), variant)
        for variant in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(rng.randint(1, 60), seed)}"
        for seed in range(100, 200)
    ]
    texts += [
        replace_words(chain_base, range(5, 5 + 6 * num_edits, 6))
        for num_edits in range(0, 16, 2)
    ]
    at_threshold = generate_prose(104, 4).split()
    below_threshold = generate_prose(104, 5).split()
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    texts += [
        "la " * 104,
        "la " * 90,
        "la " * 30,
        "Two  WORDS",
        "two words",
        "two words more",
    ]
    return rng.sample(texts, len(texts))


def test_clusters_match_brute_force(spark):
    texts = make_near_threshold_texts()
    assert collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    ) == clusters_by_brute_force(texts)


def test_deduplication_matches_brute_force_with_small_tiles_and_no_broadcast(spark):
    texts = make_near_threshold_texts()
    with nothing_broadcast(spark):
        deduplicated_df = drop_near_duplicates(
            documents(spark, texts + texts[:1] * 3000),
            likeness=SimilarityConfig(block_shingles=6000),
        )
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
            set(clusters_by_brute_force(texts))
        )


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = assert_preserves_edge_case_rows(
        cluster_near_duplicates(make_edge_case_documents(spark)),
        "class_id",
        "class_size",
    )
    assert [row.class_id for row in rows] == [1, 1, 1, 4, 5, 5, 5, None, None]
    assert [row.class_size for row in rows] == [3, 3, 3, 1, 2, 2, 1, 1, 1]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, medium_tables):
    texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_by_doc_id(
        near_copies(spark, medium_tables), "class_id"
    ) == clusters_by_brute_force(texts)
