"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from goalmart.llm.tables import BROADCAST_THRESHOLD_KEY
from goalmart.operators.frames import create_small_df
from goalmart.session import default_settings
from tests.samples import session_settings

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = """_result _hits _class _keeper _column_0 _metadata at bag class copies count digest file first key
    keeper label name node rank root row runs size start term with.dot""".split()

_SYLLABLES = "ka lo mi ru te sa no vi de pa gu zé".split()


def generate_prose(
    num_words: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_junk(num_words: int, seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or a single repeated word, depending on the seed."""
    words = generate_prose(num_words, seed).split()
    variants = (
        [word.upper() + "!!" for word in words],
        [word + "$$$" for word in words],
        words[:1] * num_words,
    )
    return " ".join(variants[seed % len(variants)])


def replace_words(text: str, positions: Iterable[int], marker: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"new{marker}at{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text, using its index as `doc_id`."""
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


LONG_TEXT = generate_prose(400_000, seed=1)
REPEATED_TEXT = generate_prose(60, seed=2)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "xx", "web", 0),
    (3, " \t\n", "xx", "", 3),
    (4, LONG_TEXT, "xx", "web", len(LONG_TEXT)),
    (5, REPEATED_TEXT, "xx", "news", 1),
    (5, REPEATED_TEXT, "xx", "news", 1),
    (5, generate_prose(60, seed=3), "xx", "news", 1),
    (None, generate_prose(60, seed=4), "xx", None, 1),
    (None, "😀 \x00 12 ﻿", "xx", "web", 1),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS`, adding a map column and columns that collide with internal names."""
    extra_columns = {name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES} | {
        "tags": F.create_map(F.lit("a"), F.lit(1))
    }
    return create_small_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).withColumns(
        extra_columns
    )


def assert_preserves_edge_case_rows(
    result_df: DataFrame, *added_columns: str
) -> list[Row]:
    """Assert that all edge-case documents are unchanged apart from `added_columns`, and return them in input order."""
    assert set(result_df.columns) == {
        *make_edge_case_documents(result_df.sparkSession).columns,
        *added_columns,
    }
    rows = sorted(
        result_df.collect(), key=lambda row: EDGE_CASE_ROWS.index(tuple(row[:5]))
    )
    assert [tuple(row[:5]) for row in rows] == EDGE_CASE_ROWS
    assert all(
        row[name] == "extra"
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in added_columns
    )
    return rows


def collect_by_doc_id(result_df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by `doc_id`."""
    rows = sorted(
        result_df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def held_out_confusion_counts(
    report_df: DataFrame, labels_df: DataFrame, prediction_col: str, label_col: str
) -> Counter:
    """Count each (label, prediction) pair among the labelled held-out documents."""
    return Counter(
        map(
            tuple,
            report_df.where("held_out")
            .join(labels_df, "doc_id")
            .select(label_col, prediction_col)
            .dropna()
            .collect(),
        )
    )


@contextmanager
def nothing_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to simulate a corpus whose lookup tables are too large to broadcast."""
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}), session_settings(
        spark, shuffle_settings
    ):
        yield
