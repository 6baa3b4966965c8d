"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes the Spark session, the output of the previous stage, and the input table directory.
Columns other than `doc_id`, `text` and `source` pass through unchanged, regardless of their names. Null values
and duplicate rows are allowed, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart.llm.decontamination import decontaminate
from goalmart.llm.exact_duplicates import drop_exact_duplicates
from goalmart.llm.mixing import count_copies, document_sizes, repeat_documents
from goalmart.llm.near_duplicates import drop_near_duplicates
from goalmart.llm.quality import score_quality
from goalmart.llm.queries import GOOD_FROM, mix_plan, quality_model
from goalmart.llm.tables import apply_row_selector
from goalmart.scratch import materialize
from goalmart.session import start_session
from goalmart.sources.dataset import Dataset


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null text is scored as an empty string."""
    model = quality_model(Dataset(spark, sf_dir))
    return apply_row_selector(
        docs,
        ["text"],
        lambda df: score_quality(df, model).where(F.col("quality") >= GOOD_FROM),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, since text around a leaked question may include its answer."""
    benchmark = Dataset(spark, sf_dir).table("benchmark")
    return apply_row_selector(
        docs, ["text"], lambda df: decontaminate(df, benchmark).where("n_hit = 0")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the mix plan. Null is treated as its own source."""
    plan = mix_plan(document_sizes(docs))
    return apply_row_selector(
        docs, ["doc_id", "source"], lambda df: repeat_documents(count_copies(df, plan))
    )


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents` table in `sf_dir`, materializing the output of each stage."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(start_session(), tables).write.parquet(output)
