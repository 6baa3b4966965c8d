"""Detect and remove benchmark contamination in training texts.

Each task splits its documents into shards, builds a word-level FM-index for one shard at a time, and runs a
backward search for every benchmark *window*: each sequence of ten consecutive words of an item, or all the words
of a shorter item. The corpus is never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import record, total
from goalmart.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from goalmart.llm.fm_index import FmIndex
from goalmart.llm.spans import (
    SPANS_TYPE,
    covered_length,
    merge_spans,
    remove_byte_spans,
)
from goalmart.llm.tables import unique_column_name
from goalmart.llm.texts import (
    ALPHANUMERIC,
    Words,
    map_text_blocks,
    raw_bytes,
    split_words,
    text_or_empty,
)
from goalmart.operators.frames import gathered
from goalmart.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20

_HITS_SCHEMA = (
    f"n_words bigint, words {SPANS_TYPE}, bytes {SPANS_TYPE}, item_ids array<string>"
)
_BOUNDARY, _FIRST_WORD = 1, 2


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _build_span_lists(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_count: int
) -> pa.Array:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return build_list_array(text_indices, spans, text_count)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = starts[1:] > ends[:-1]
    return starts[is_break[:-1]], ends[is_break[1:]]


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a block of benchmark items, stored as word ranges."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window_words: int) -> "Windows":
        words = _words(texts)
        lengths = np.minimum(words.per_text, window_words)
        counts = np.where(lengths > 0, words.per_text - lengths + 1, 0)
        items = parent_indices(counts)
        columns = (ranges(words.offsets[:-1], counts), lengths[items], items)
        return cls(
            words.vocabulary,
            words.codes,
            *(column.astype(np.int32) for column in columns),
            item_ids,
        )

    def hits(self, shard: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched word and byte spans, and matching benchmark item ids."""
        words = _words(shard)
        # Insert a boundary symbol after each text so that a window cannot match across texts.
        index = FmIndex(
            np.insert(words.codes + _FIRST_WORD, words.offsets[1:], _BOUNDARY)
        )
        text_starts = words.offsets + np.arange(len(words.offsets))
        symbols = (
            pc.add(pc.index_in(self.vocabulary, words.vocabulary), _FIRST_WORD)
            .fill_null(-1)
            .to_numpy()
        )
        first_rows, counts = index.search(
            symbols[self.codes], self.starts, self.lengths
        )

        # Deduplicate identical windows so that each distinct phrase is located only once.
        matched = np.flatnonzero(counts)
        _, first_indices, window_to_phrase = np.unique(
            first_rows[matched] << 32 | self.lengths[matched], True, True
        )
        phrases = matched[first_indices]
        positions = index.locate(ranges(first_rows[phrases], counts[phrases]))
        hit_to_phrase = parent_indices(counts[phrases])

        starts, ends = _merge_spans(
            positions, positions + self.lengths[phrases][hit_to_phrase]
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        first_byte = raw_bytes(shard)[1][text_indices]
        byte_starts = words.starts[starts - text_indices] - first_byte
        byte_ends = words.ends[ends - text_indices - 1] - first_byte
        columns = {
            "n_words": pa.array(words.per_text),
            "words": _build_span_lists(
                text_indices,
                starts - text_starts[text_indices],
                ends - text_starts[text_indices],
                len(shard),
            ),
            "bytes": _build_span_lists(
                text_indices, byte_starts, byte_ends, len(shard)
            ),
            "item_ids": self._item_lists(
                np.unique(
                    np.searchsorted(text_starts, positions, "right") - 1 << 32
                    | hit_to_phrase
                ),
                np.unique(window_to_phrase << 32 | self.items[matched]),
                len(shard),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _item_lists(
        self, text_phrases: np.ndarray, phrase_items: np.ndarray, text_count: int
    ) -> pa.Array:
        """Return each text's item ids by joining sorted (text, phrase) and (phrase, item) pairs of packed 32-bit ids."""
        item_counts = np.bincount(phrase_items >> 32)
        phrase = text_phrases & 0xFFFFFFFF
        items = (
            phrase_items[
                ranges(lengths_to_offsets(item_counts)[phrase], item_counts[phrase])
            ]
            & 0xFFFFFFFF
        )
        text_items = np.unique(
            np.repeat(text_phrases >> 32, item_counts[phrase]) << 32 | items
        )
        return build_list_array(
            text_items >> 32, self.item_ids.take(text_items & 0xFFFFFFFF), text_count
        )


def _merge_hits(previous: Column, current: Column) -> Column:
    arrays = {
        name: F.concat(previous[name], current[name])
        for name in ("words", "bytes", "item_ids")
    }
    return record(n_words=current.n_words, **arrays)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with `benchmark`, a table of `item_id` and `text`.

    - `n_words` and `n_hit`: the total word count and the number of words covered by a matching window;
    - `item_ids`: the distinct ids of the items with a matching window, sorted as strings;
    - `hit_spans` and `clean_text`: the merged byte spans to remove, and the text without them.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, compared after ASCII lowercasing.
    A null text has no words. An item with a null id produces hits but is omitted from `item_ids`. All rows are
    preserved, and existing columns with these names are overwritten. The benchmark is sent to tasks in blocks of
    about `block_bytes`, with one pass over the corpus per block.
    """
    item_text = F.make_valid_utf8(text_or_empty("text")).alias("text")
    items = gathered(
        benchmark.select(F.col("item_id").cast("string"), item_text).distinct()
    )
    (total_bytes,) = items.agg(
        total(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    block_count = max(1, math.ceil(total_bytes / block_bytes))
    hits_col = unique_column_name(docs, "_hits")
    for block in range(block_count):
        table = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block
        ).toArrow()
        windows = Windows.of(
            *(column.combine_chunks() for column in table.columns), window_words
        )
        hits = map_text_blocks(windows.hits, text_col, _HITS_SCHEMA, shard_bytes)
        if block:
            docs = materialize(docs, "partly-searched")
            hits = _merge_hits(F.col(hits_col), hits)
        docs = docs.withColumn(hits_col, hits)

    hits = F.col(hits_col)
    hit_spans = merge_spans(hits.bytes, gauge=hits.words)
    output_columns = {
        "n_words": hits.n_words,
        "n_hit": covered_length(merge_spans(hits.words)),
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(hits.item_ids))),
        "hit_spans": hit_spans,
        "clean_text": remove_byte_spans(
            F.make_valid_utf8(text_or_empty(text_col)), hit_spans
        ).cast("string"),
    }
    return docs.withColumns(output_columns).drop(hits_col)
