"""Corpus operator reports over a directory with the `documents`, `labels`, `pages` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart.llm import mixing
from goalmart.llm.decontamination import decontaminate
from goalmart.llm.exact_duplicates import DocumentFiles, deduplicate_files
from goalmart.llm.extraction import extract_main_text, learn_weights
from goalmart.llm.language import identify_languages, train_language_model
from goalmart.llm.near_duplicates import cluster_near_duplicates
from goalmart.llm.personal_data import PATTERNS, sanitise
from goalmart.llm.quality import QualityModel, score_quality, train_quality_model
from goalmart.llm.repeats import remove_repeated_spans
from goalmart.llm.spans import covered_length
from goalmart.llm.tables import LookupTable
from goalmart.llm.toxicity import score_toxicity, train_toxicity
from goalmart.llm.training import labelled_texts
from goalmart.operators.frames import repartition_if_needed
from goalmart.sources.dataset import Dataset

GOOD_FROM, TOXIC_FROM = 0.7, 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the row is in the fold held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float, held_out: Column
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col(score_col).alias("score"), predicted
    )


def quality_model(dataset: Dataset) -> QualityModel:
    """Train the quality classifier on the labels outside its held-out fold."""
    labels = dataset.table("labels").where(~_is_held_out(4, 2))
    return train_quality_model(
        labelled_texts(dataset.table("documents"), labels, "quality")
    )


def mix_plan(sizes: DataFrame) -> LookupTable:
    """Plan a mix that preserves corpus size, cycles through source weights 5, 2, 1 and caps upsampling at 3x."""
    return mixing.plan_mix(
        sizes, mixing.cyclic_weights(mixing.source_sizes(sizes), SOURCE_WEIGHTS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    dataset = Dataset(spark, data_dir)
    scored = score_quality(
        repartition_if_needed(dataset.table("documents")), quality_model(dataset)
    )
    return _select_predictions(scored, "quality", GOOD_FROM, _is_held_out(4, 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and whether the prediction was rejected for low confidence."""
    docs = Dataset(spark, data_dir).table("documents")
    held_out = _is_held_out(4, 2)
    return identify_languages(
        repartition_if_needed(docs), train_language_model(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("language") != F.col("best_language")).alias("rejected"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = Dataset(spark, data_dir).table("pages")
    extracted = extract_main_text(repartition_if_needed(pages), learn_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes = mixing.document_sizes(Dataset(spark, data_dir).table("documents"))
    copy_counts = mixing.count_copies(sizes, mix_plan(sizes))
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the ID of the retained document."""
    clustered = cluster_near_duplicates(
        repartition_if_needed(Dataset(spark, data_dir).table("documents"))
    )
    return clustered.select(
        "doc_id",
        "class_id",
        "class_size",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the group's retained document."""
    groups = deduplicate_files(
        DocumentFiles(spark, Dataset(spark, data_dir).path("documents"))
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages and a digest of the matched item IDs."""
    dataset = Dataset(spark, data_dir)
    return decontaminate(
        repartition_if_needed(dataset.table("documents")), dataset.table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all detected spans, including sensitive terms."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(Dataset(spark, data_dir).table("documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_findings(filter_findings(*PATTERNS)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in repeated 200-byte passages and a digest of the remaining bytes."""
    removed_bytes = covered_length(F.col("repeated_spans"))
    return remove_repeated_spans(Dataset(spark, data_dir).table("documents")).select(
        "doc_id",
        (F.length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels supply positive examples and the class prior, but no negative examples."""
    dataset = Dataset(spark, data_dir)
    held_out = _is_held_out(5, 0)
    docs = dataset.table("documents")
    labels = dataset.table("labels").where(~held_out)
    num_toxic, num_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    toxic_examples = labelled_texts(docs, labels.where(F.col("toxic") == 1), "toxic")
    model = train_toxicity(
        toxic_examples, docs.where(~held_out), prior=num_toxic / max(num_labelled, 1)
    )
    return _select_predictions(
        score_toxicity(repartition_if_needed(docs), model),
        "toxicity",
        TOXIC_FROM,
        held_out,
    )
