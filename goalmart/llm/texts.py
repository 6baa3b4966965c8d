"""Utilities for processing a text column on executors in size-bounded blocks."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from goalmart.llm.arrays import lengths_to_offsets, ranges, mix64, segment_sums

BLOCK_BYTES = 512 << 10
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table of the byte values that match `pattern`."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest_of(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of the full text in shuffles."""
    return F.unhex(F.sha2(text, 256))


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array],
    text_col: str,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to a text column block by block in an Arrow UDF, treating nulls as empty strings.

    Each Arrow batch has several off-heap copies, so this sets a low batch size limit if the session has none.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_SIZE))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(block) for block in iter_blocks(texts, block_bytes)]
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return results

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty(text_col))
    )


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of at most `block_bytes`. An oversized text gets its own slice, unsplit."""
    _, offsets = raw_bytes(texts)
    start = 0
    while True:
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield texts[start:end]
        if end >= len(texts):
            return
        start = end


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """The words in a block of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    offsets: np.ndarray  # index of each text's first word, plus a final end offset
    starts: np.ndarray  # start byte offset of each word in the block
    ends: np.ndarray  # end byte offset of each word (exclusive)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Tokenise each text into maximal runs of `word_bytes`."""
    data, offsets = raw_bytes(texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def lowercase_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    return split_words(pc.utf8_lower(texts), word_bytes)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = raw_bytes(vocabulary)
    return segment_sums(mix64(ranges(0, np.diff(offsets)) << 8 | data), offsets)
