"""Exact substring deduplication using a sparse suffix array built by distributed prefix doubling.

A *window* is a substring of `length` bytes within one text. A byte is removed if a window covering it occurs elsewhere
(Lee et al., "Deduplicating Training Data Makes Language Models Better", 2021). Ranking every suffix would shuffle
about 100 times the corpus size. Ranking only a few percent of the suffixes gives the same result:

1. Each window selects a content-defined *anchor* in its first half, so identical windows select the same one. Its
   *core*, the 104 bytes starting at the anchor, lies inside the window. (These figures assume 200-byte windows.)
2. Anchor suffixes are ranked by their first 26 bytes, then by rank pairs at offsets 26 and 52. After each sort,
   unique suffixes are pruned, along with all windows that selected them.
3. Suffixes that are still tied have identical cores. Their ranks are refined using the *rim*, the context on both
   sides of the core, until each rank identifies a full window. Windows that are still tied are duplicates.

Ranks come from sorting bytes and earlier ranks. Checksums are only used to rule out matches, so the result is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmart.functions.columns import record
from goalmart.llm.anchors import (
    KEY_BYTES,
    hash_anchors,
    choose_anchors,
    anchor_search_width,
)
from goalmart.llm.arrays import build_list_array
from goalmart.llm.spans import let, merge_spans, empty_spans, remove_byte_spans
from goalmart.llm.tables import LookupTable
from goalmart.llm.texts import digest_of, map_text_blocks, text_or_empty
from goalmart.operators.frames import union_all
from goalmart.operators.joins import find_hot_keys
from goalmart.scratch import Workspace, materialize, workspace

WINDOW_SIZE_BYTES = 200

_NUM_SEGMENTS = 4
_BLOCK_BYTES = 128 << 10
_ANCHORS_TYPE = "array<struct<at: int, first: int, last: int, checksum: bigint, is_repeated: boolean>>"
_ANCHOR_KEY = ["text_no", "at"]


@dataclass(frozen=True)
class _WindowLayout:
    """Layout of the windows around an anchor. Window 0 starts `rim` bytes before it, and window `rim` starts at it."""

    length: int

    @property
    def piece(self) -> int:
        return (self.length - anchor_search_width(self.length) + 1) // _NUM_SEGMENTS

    @property
    def core(self) -> int:
        return self.piece * _NUM_SEGMENTS

    @property
    def rim(self) -> int:
        return self.length - self.core

    def covered(self) -> Column:
        """Return the span covered by windows `first` through `last` of the anchor at position `at`."""
        return record(
            start=F.col("at") - self.rim + F.col("first"),
            end=F.col("at") + F.col("last") + self.core,
        )

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return each text's anchors, with their `first` and `last` windows and a checksum of half the core.

        A text that repeats one word has an anchor at every repetition, so anchors with identical windows in a block
        are marked as repeated up front. Only one representative keeps its checksum and needs to be ranked.
        """
        anchors = choose_anchors(texts, self.length)
        first, last = (
            starts - anchors.positions + self.rim
            for starts in (anchors.first_starts, anchors.last_starts)
        )
        checksums = hash_anchors(texts, anchors, self.core // 2)
        _, checksum_ids, checksum_counts = np.unique(
            checksums, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(checksum_counts[checksum_ids] > 1)

        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        first_seen = {}
        canonical_idx = np.arange(len(checksums))
        columns = (
            canonical_idx,
            anchors.texts,
            first,
            anchors.first_starts,
            anchors.last_starts + self.length,
        )
        canonical_idx[candidates] = [
            first_seen.setdefault((window, text_bytes[text_idx][start:end]), anchor_idx)
            for anchor_idx, text_idx, window, start, end in zip(
                *(column[candidates].tolist() for column in columns), strict=True
            )
        ]
        fields = {
            "at": anchors.positions.astype(np.int32),
            "first": first.astype(np.int32),
            "last": last.astype(np.int32),
            "checksum": pa.array(
                checksums, mask=canonical_idx != np.arange(len(canonical_idx))
            ),
            "is_repeated": np.bincount(canonical_idx)[canonical_idx] > 1,
        }
        return build_list_array(
            anchors.texts,
            pa.StructArray.from_arrays(fields.values(), list(fields)),
            len(texts),
        )


def _rank_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows by key and add `new_rank` (shared by equal keys), `is_tied` and `is_leader`.

    Every key has at least one leader. Only ties matter, so rows are hash-partitioned and sorted within partitions.
    Hot keys too large for one task are salted and get their rank from a lookup of at most a few hundred keys.
    """
    columns, partition_cols = df.columns, list(keys)
    if hot_keys := find_hot_keys(df, keys):
        hot_key_lookup = (
            df.where(hot_keys.pieces_of(keys) > 1)
            .groupBy(*keys)
            .count()
            .where("count > 1")
        )
        hot_rank = (-1 - F.monotonically_increasing_id()).alias("hot_rank")
        hot_key_lookup = materialize(
            hot_key_lookup.select(*keys, hot_rank), "hot-ranks"
        )
        salt = F.when(
            F.isnotnull("hot_rank"),
            F.pmod(F.xxhash64(*_ANCHOR_KEY), hot_keys.pieces_of(keys)),
        )
        df = df.join(F.broadcast(hot_key_lookup), partition_cols, "left").withColumn(
            "salt", salt
        )
        partition_cols = [*keys, "salt"]

    indexed = (
        df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .withColumn("place", F.monotonically_increasing_id())
    )
    key_window = Window.partitionBy(*partition_cols)
    with_bounds = indexed.withColumns(
        {
            "lowest": F.min("place").over(key_window),
            "highest": F.max("place").over(key_window),
        }
    )
    rank = F.coalesce("hot_rank", "lowest") if hot_keys else F.col("lowest")
    return with_bounds.select(
        *columns,
        rank.alias("new_rank"),
        ((F.col("lowest") < F.col("highest")) | (rank < 0)).alias("is_tied"),
        (F.col("place") == F.col("lowest")).alias("is_leader"),
    )


def _rank_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with duplicate keys, along with each key's `rank`."""
    duplicates = _rank_by_keys(df, keys).where("is_tied")
    return duplicates.drop("rank", "is_tied", "is_leader").withColumnRenamed(
        "new_rank", "rank"
    )


def _extract_anchor_contexts(
    texts: DataFrame, anchors: DataFrame, layout: _WindowLayout
) -> DataFrame:
    """Add `core` and `rim` to each anchor. Window `w` is the core plus `layout.rim` rim bytes from offset `w`."""

    def extract_contexts(text_bytes: Column) -> Column:
        return F.transform(
            F.sort_array("anchors"), lambda anchor: extract_context(text_bytes, anchor)
        )

    def extract_context(text_bytes: Column, anchor: Column) -> Column:
        before = F.substring(
            text_bytes,
            anchor["at"] - layout.rim + anchor["first"] + 1,
            layout.rim - anchor["first"],
        )
        after = F.substring(text_bytes, anchor["at"] + layout.core + 1, anchor["last"])
        rim = F.concat(F.lpad(before, layout.rim, F.lit(b"\0")), after)
        return anchor.withField(
            "core", F.substring(text_bytes, anchor["at"] + 1, layout.core)
        ).withField("rim", rim)

    anchors_by_text = anchors.groupBy("text_no").agg(
        F.collect_list(F.struct("at", "first", "last")).alias("anchors")
    )
    contexts = let(F.col("text").cast("binary"), extract_contexts)
    return texts.join(anchors_by_text.hint("shuffle_hash"), "text_no").select(
        "text_no", F.inline(contexts)
    )


def _rank_by_prefix_doubling(
    contexts: DataFrame, layout: _WindowLayout, scratch: Workspace
) -> DataFrame:
    """Return the anchors with duplicate cores, along with each core's `rank`."""
    offsets = F.explode(F.lit(list(range(0, layout.core, layout.piece)))).alias(
        "offset"
    )
    segment = F.substring("core", F.col("offset") + 1, layout.piece).alias("piece")
    ranks = _rank_duplicate_keys(
        contexts.select(*_ANCHOR_KEY, "core", offsets).select(
            *_ANCHOR_KEY, "offset", segment
        ),
        ["piece"],
    )
    prefix_length = layout.piece
    while prefix_length < layout.core:
        offset_in_pair = F.col("offset") % (2 * prefix_length)
        pairs = ranks.groupBy(
            *_ANCHOR_KEY, (F.col("offset") - offset_in_pair).alias("offset")
        ).agg(
            F.max(F.when(offset_in_pair == 0, F.col("rank"))).alias("left"),
            F.max(F.when(offset_in_pair > 0, F.col("rank"))).alias("right"),
        )
        ranks = _rank_duplicate_keys(
            scratch.store(pairs.dropna(), "rank-pairs"), ["left", "right"]
        )
        prefix_length *= 2
    return ranks.select(*_ANCHOR_KEY, "rank")


def _refine_window_ranks(df: DataFrame, rim_length: int, step: int) -> DataFrame:
    """Split each row's windows into runs of `step` and rank each run by the additional bytes its windows share.

    A row's rim starts at window `origin` and contains `rim_length` unranked bytes for each window.
    """
    run = F.explode(
        F.sequence(F.col("first") - F.col("first") % step, F.col("last"), F.lit(step))
    ).alias("run")
    run_offset = F.col("run") - F.col("origin")
    rim_parts = (
        F.substring("rim", run_offset + start, step - 1)
        for start in (1, rim_length + 1)
    )
    runs = df.select("*", run).select(
        *_ANCHOR_KEY,
        "rank",
        F.col("run").alias("origin"),
        F.greatest("first", "run").alias("first"),
        F.least("last", F.col("run") + step - 1).alias("last"),
        F.substring("rim", run_offset + step, rim_length - step + 1).alias("shared"),
        F.concat(*rim_parts).alias("rim"),
    )
    return _rank_duplicate_keys(runs, ["rank", "origin", "shared"]).drop("shared")


def _find_repeated_spans(
    texts: DataFrame, layout: _WindowLayout, scratch: Workspace
) -> DataFrame:
    """Return (`text_no`, `span`) rows that cover exactly the repeated windows of each text. Spans may overlap."""
    span_cols = ["text_no", layout.covered().alias("span")]
    anchors_expr = map_text_blocks(layout.anchors, "text", _ANCHORS_TYPE, _BLOCK_BYTES)
    anchors = scratch.store(texts.select("text_no", F.inline(anchors_expr)), "anchors")
    intra_block_spans = scratch.store(
        anchors.where("is_repeated").select(*span_cols), "spans"
    )
    unranked = anchors.where("checksum IS NOT NULL").drop("is_repeated")
    candidates = scratch.store(
        _rank_duplicate_keys(unranked, ["checksum"]).drop("checksum", "rank"),
        "candidates",
    )
    scratch.release(anchors)

    contexts = scratch.store(
        _extract_anchor_contexts(texts, candidates, layout), "contexts"
    )
    core_ranks = scratch.store(
        _rank_by_prefix_doubling(contexts, layout, scratch), "core-ranks"
    )
    # Inside a long repeat the rims also match, so all of an anchor's windows are duplicates. Only one
    # representative of those anchors is needed when windows at repeat boundaries are ranked individually.
    rim_groups = _rank_by_keys(
        contexts.drop("core").join(core_ranks, _ANCHOR_KEY), ["rank", "first", "rim"]
    ).drop("new_rank")
    rim_groups = scratch.store(
        rim_groups.withColumn("rim", F.when(F.col("is_leader"), F.col("rim"))), "rims"
    )
    scratch.release(candidates, contexts, core_ranks)

    leaders = (
        rim_groups.where("is_leader")
        .drop("is_tied", "is_leader")
        .withColumn("origin", F.lit(0))
    )
    step = isqrt(layout.rim) + 1
    runs = scratch.store(
        _refine_window_ranks(
            scratch.store(_rank_duplicate_keys(leaders, ["rank"]), "rivals"),
            layout.rim,
            step,
        ),
        "window-runs",
    )
    window_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    windows = (
        _refine_window_ranks(runs, step - 1, 1)
        .groupBy(*_ANCHOR_KEY)
        .agg(*window_bounds)
    )
    return union_all(
        [
            intra_block_spans,
            rim_groups.where("is_tied").select(*span_cols),
            windows.select(*span_cols),
        ]
    )


def remove_repeated_spans(
    docs: DataFrame, text_col: str = "text", length: int = WINDOW_SIZE_BYTES
) -> DataFrame:
    """Add `repeated_spans` (maximal UTF-8 byte ranges covered by repeated windows) and `kept_bytes` (the remainder).

    All occurrences are removed, within or across texts, even if they overlap. A span may split a multi-byte character.
    Null text is treated as empty, and texts shorter than `length` are kept in full. Duplicate rows count as repeats
    of each other. All rows are preserved, and existing columns with these two names are replaced.
    """
    if length < 2 * KEY_BYTES:
        raise ValueError(f"windows must have at least {2 * KEY_BYTES} bytes")
    text = F.make_valid_utf8(text_or_empty(text_col))
    with workspace(docs.sparkSession) as scratch:
        text_counts = (
            docs.select(text.alias("text"))
            .where(F.octet_length("text") >= length)
            .groupBy("text")
            .count()
        )
        with_metadata = text_counts.withColumns(
            {"digest": digest_of(F.col("text")), "size": F.octet_length("text")}
        )
        texts = scratch.store(
            with_metadata.withColumn("text_no", F.monotonically_increasing_id()),
            "distinct-texts",
        )
        full_text_spans = texts.where("count > 1").select(
            "text_no", record(start=F.lit(0), end=F.col("size")).alias("span")
        )
        spans = full_text_spans.union(
            _find_repeated_spans(texts, _WindowLayout(length), scratch)
        )
        spans_by_text = spans.groupBy("text_no").agg(
            F.collect_list("span").alias("spans")
        )
        merged_spans = spans_by_text.select(
            "text_no", merge_spans(F.col("spans")).alias("runs")
        )
        span_lookup = LookupTable(
            texts.join(merged_spans, "text_no").select("digest", "runs"),
            ["digest"],
            "repeated-spans",
        )
    with_spans = span_lookup.attach(
        docs, [digest_of(text)], repeated_spans=F.coalesce("runs", empty_spans())
    )
    return with_spans.withColumn(
        "kept_bytes", remove_byte_spans(text, F.col("repeated_spans"))
    )
