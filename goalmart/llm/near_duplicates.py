"""Near-duplicate detection using BagMinHash.

Each distinct text is a graph *node*. Two nodes share an edge if the weighted Jaccard similarity of their word
shingle multisets meets a threshold, and each connected component is a *cluster* (the `class` column). LSH banding
of the signatures groups candidates into buckets, and every edge is verified against the actual multisets. With
32 bands of 5 rows, a pair with similarity 0.8 has a three in a million chance of sharing no bucket.

A bucket may hold a third of the corpus, so all of its edges are accounted for without enumerating its pairs:

1. Each node is verified against one *leader*: the member of its buckets with the most collisions, typically the
   original of many edited copies. This clusters such groups in linear time.
2. Only buckets that still span multiple clusters can contain further edges. Their nodes are pruned if too few of
   their shingles occur in other clusters, as with texts that only share a passage.
3. The remaining nodes are compared exactly, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmart.functions.columns import total
from goalmart.llm.bagminhash import band_buckets, compute_signatures
from goalmart.llm.components import connected_components
from goalmart.llm.shingles import (
    BAG_SCHEMA,
    SHINGLE_WORDS,
    Bags,
    paired_similarity,
    build_shingle_bags,
)
from goalmart.llm.similarity_tiles import BLOCK_SHINGLES, find_similarity_edges
from goalmart.llm.tables import LookupTable, unique_column_name
from goalmart.llm.texts import digest_of, map_text_blocks, text_or_empty
from goalmart.operators.frames import gathered
from goalmart.operators.joins import salted_join, find_hot_keys
from goalmart.scratch import Workspace, workspace
from goalmart.session import default_settings

# Texts and bags take kilobytes per row, so Spark's default batch size of 4096 rows would use about 100 MB.
_WIDE_ROW_READER_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the settings for candidate generation and comparison."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = BLOCK_SHINGLES

    def buckets(self, texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, self.shingle_words)
        buckets = band_buckets(
            compute_signatures(bags, self.bands * self.band_rows), self.bands
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * self.bands, buckets.ravel()
        )

    def bags(self, texts: pa.Array) -> pa.Array:
        return build_shingle_bags(texts, self.shingle_words).to_arrow()

    def are_similar(self, left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            paired_similarity(Bags.from_arrow(left), Bags.from_arrow(right))
            >= self.threshold
        )


def _find_shared_buckets(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Return (`node`, `bucket`) pairs for multi-node buckets, with `meetings` as the total size of the node's shared buckets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = LookupTable(
        members.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        "shared-buckets",
        work,
    )
    collision_count = F.sum("count").over(Window.partitionBy("node")).alias("meetings")
    return work.store(
        shared_buckets.join(members).select("node", "bucket", collision_count),
        "bucket-members",
    )


def _filter_multi_cluster_buckets(members: DataFrame, work: Workspace) -> DataFrame:
    """Keep members of buckets that span multiple clusters, adding the bucket's minimum node as `least`."""
    is_mixed = (F.min("class") < F.max("class")).alias("is_mixed")
    buckets = members.groupBy("bucket").agg(F.min("node").alias("least"), is_mixed)
    mixed_buckets = LookupTable(
        buckets.where("is_mixed").drop("is_mixed"), ["bucket"], "mixed-buckets", work
    )
    return work.store(
        mixed_buckets.join(members.select("bucket", "node", "class")), "bucket-members"
    )


def _with_root(df: DataFrame, components: LookupTable, output_col: str) -> DataFrame:
    return (
        components.join(df, "left", may_be_skewed=False)
        .withColumn(output_col, F.coalesce("root", "node"))
        .drop("root")
    )


def _build_candidate_bags(
    keyed_docs: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    work: Workspace,
) -> DataFrame:
    """Build the shingle `bag` and its `size` for each candidate `node`. Only candidates are shingled a second time."""
    candidate_lookup = LookupTable(
        candidates.select("node", "name"), ["name"], "candidates", work
    )
    texts = (
        candidate_lookup.join(keyed_docs, may_be_skewed=False)
        .select("node", "text")
        .distinct()
    )
    bags = texts.select(
        "node", map_text_blocks(likeness.bags, "text", BAG_SCHEMA).alias("bag")
    )
    return work.store(bags.withColumn("size", F.col("bag.size")), "bags")


def _verify_leader_edges(
    members: DataFrame, bags: DataFrame, likeness: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Compare each node to the leader it shares the most buckets with, and return the edges that meet the threshold."""
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("meetings", "node")).node.alias("leader")
    )
    candidate_edges = (
        LookupTable(leaders, ["bucket"], "leaders", work)
        .join(members)
        .where("node != leader")
    )
    chosen_leaders = candidate_edges.groupBy("node").agg(
        F.mode("leader", deterministic=True).alias("leader")
    )
    pairs = LookupTable(chosen_leaders, ["node"], "chosen-leaders", work)
    leader_bags = bags.select(
        F.col("node").alias("leader"), F.col("bag").alias("leader_bag")
    )
    hot_keys = find_hot_keys(pairs.rows, ["leader"])
    paired_bags = salted_join(
        pairs.join(bags, may_be_skewed=False),
        leader_bags,
        ["leader"],
        "inner",
        left_hot=hot_keys,
    )
    is_similar = F.arrow_udf(likeness.are_similar, "boolean").asNondeterministic()(
        "bag", "leader_bag"
    )
    return paired_bags.where(is_similar).select("node", "leader")


def _find_cross_cluster_candidates(
    clustered_bags: DataFrame, threshold: float, work: Workspace
) -> DataFrame:
    """Return nodes that share at least `threshold` of their shingle weight with other clusters.

    Only these nodes can be similar to a node in another cluster.
    """
    shingle_weights = F.inline(
        F.arrays_zip(
            F.col("bag.shingles").alias("shingle"), F.col("bag.weights").alias("weight")
        )
    )
    occurrences = clustered_bags.select("node", "class", "size", shingle_weights)
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("class") < F.max("class")).alias("is_contested")
    )
    shared_shingles = LookupTable(
        shingle_flags.where("is_contested").select("shingle"),
        ["shingle"],
        "contested-shingles",
        work,
    )
    overlap_ratios = (
        shared_shingles.join(occurrences)
        .groupBy("node")
        .agg((F.sum("weight") / F.max("size")).alias("share"))
    )
    return overlap_ratios.where(F.col("share") >= threshold).select("node")


def _cluster_nodes(
    keyed_docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig, work: Workspace
) -> LookupTable:
    members = _find_shared_buckets(nodes, work)
    bags = _build_candidate_bags(
        keyed_docs,
        nodes.join(gathered(members.select("node").distinct()), "node"),
        likeness,
        work,
    )
    clusters = connected_components(
        _verify_leader_edges(members, bags, likeness, work), work
    )

    unresolved_members = _filter_multi_cluster_buckets(
        _with_root(members, clusters, "class"), work
    )
    unresolved_nodes = LookupTable(
        unresolved_members.select("node", "class").distinct(),
        ["node"],
        "open-nodes",
        work,
    )
    if not unresolved_nodes.count:
        return clusters
    unresolved_bags = unresolved_nodes.join(bags, may_be_skewed=False)
    candidates = LookupTable(
        _find_cross_cluster_candidates(unresolved_bags, likeness.threshold, work),
        ["node"],
        "doubtful-nodes",
        work,
    )
    if not candidates.count:
        return clusters

    candidate_members = _filter_multi_cluster_buckets(
        candidates.join(unresolved_members, may_be_skewed=False), work
    )
    neighbourhoods = connected_components(
        candidate_members.select("node", "least").distinct(), work
    )
    candidate_bags = _with_root(
        candidates.join(unresolved_bags, may_be_skewed=False),
        neighbourhoods,
        "neighbourhood",
    )
    new_edges = find_similarity_edges(
        work.store(candidate_bags, "doubtful-bags"),
        likeness.threshold,
        work,
        likeness.block_shingles,
    )
    return connected_components(clusters.rows.union(new_edges), work)


def _clusters_by_digest(
    docs: DataFrame, id_col: str, text_col: str, likeness: SimilarityConfig
) -> LookupTable:
    """Map each text digest in a multi-row cluster to the cluster's minimum document key (`keeper`) and `class_size`."""
    text = text_or_empty(text_col)
    doc_key = F.struct(
        F.isnull(id_col).alias("is_nameless"),
        F.col(id_col).alias("id"),
        digest_of(text).alias("digest"),
    )
    keyed_docs = docs.select(doc_key.alias("name"), text.alias("text"))
    with workspace(docs.sparkSession) as work, default_settings(
        docs.sparkSession, _WIDE_ROW_READER_CONF
    ):
        docs_with_buckets = keyed_docs.withColumn(
            "buckets", map_text_blocks(likeness.buckets, "text", "array<bigint>")
        )
        distinct_texts = docs_with_buckets.groupBy("name.digest").agg(
            F.min("name").alias("name"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
        )
        nodes = work.store(
            distinct_texts.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        work.fit_to(nodes.agg(total("copies")).first()[0])
        clustered_nodes = _with_root(
            nodes, _cluster_nodes(keyed_docs, nodes, likeness, work), "class"
        )
        cluster_stats = clustered_nodes.groupBy("class").agg(
            F.min("name").alias("keeper"), F.sum("copies").alias("class_size")
        )
        duplicate_clusters = LookupTable(
            cluster_stats.where("class_size > 1"), ["class"], "classes", work
        )
        return LookupTable(
            duplicate_clusters.join(clustered_nodes).select(
                "digest", "keeper", "class_size"
            ),
            ["digest"],
            "near-duplicates",
        )


def cluster_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add `class_id` (the minimum id in the row's cluster) and `class_size` (the cluster's row count).

    Matching ignores case and whitespace. A text shorter than one shingle only matches texts with the same words,
    and all texts without words, including nulls, form one cluster. `class_id` is null only if every id in the
    cluster is null. Preserves all rows, including duplicates, and overwrites columns with these two names.
    """
    clusters = _clusters_by_digest(docs, id_col, text_col, likeness)
    cluster_col = unique_column_name(docs, "_class")
    digest = digest_of(text_or_empty(text_col))
    joined = clusters.attach(
        docs, [digest], **{cluster_col: F.struct("keeper.id", "class_size")}
    )
    output_columns = {
        "class_id": F.coalesce(f"{cluster_col}.id", id_col),
        "class_size": F.coalesce(f"{cluster_col}.class_size", F.lit(1)),
    }
    return joined.withColumns(output_columns).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one unchanged row per cluster (see `cluster_near_duplicates`): the minimum id, nulls last.

    Ties on id are broken by the smallest text digest. If the text is also identical, an arbitrary row is kept.
    """
    clusters = _clusters_by_digest(docs, id_col, text_col, likeness)
    canonical_col = unique_column_name(docs, "_keeper")
    has_canonical_text = (F.col("keeper.digest") == F.col("digest")).alias("has_text")
    canonical_info = F.when(
        F.isnotnull("keeper"), F.struct("keeper.id", has_canonical_text)
    )
    joined = clusters.attach(
        docs, [digest_of(text_or_empty(text_col))], **{canonical_col: canonical_info}
    )
    is_canonical = F.col(canonical_col).has_text & F.col(canonical_col).id.eqNullSafe(
        F.col(id_col)
    )
    if (
        gathered(docs.groupBy(F.col(id_col).alias("id")).count())
        .where("count > 1")
        .isEmpty()
    ):
        return joined.where(F.isnull(canonical_col) | is_canonical).drop(canonical_col)
    canonical_docs = (
        joined.where(is_canonical)
        .withColumn(canonical_col, digest_of(text_or_empty(text_col)))
        .dropDuplicates([canonical_col])
    )
    return (
        joined.where(F.isnull(canonical_col))
        .drop(canonical_col)
        .union(canonical_docs.drop(canonical_col))
    )
