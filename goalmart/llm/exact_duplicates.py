"""Streaming exact deduplication over a growing directory of Parquet documents.

Texts are duplicates if they are identical after removing ASCII whitespace. For every digest seen, the stream keeps
state in RocksDB, with no TTL: the id of the first document with that digest and its *locator* (file path and row
index). The state holds no text. When a digest repeats, both texts are fetched by locator and compared in full, so
hash collisions never cause different texts to be treated as duplicates.

Each micro-batch appends its rows to the arrivals log, from which `copy_groups` determines which documents to keep.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmart.llm.tables import LookupTable, temp_column_names
from goalmart.llm.texts import digest_of, text_or_empty
from goalmart.operators.frames import gathered
from goalmart.scratch import Workspace, scratch_path, workspace
from goalmart.session import default_settings
from goalmart.sources.lake import Lake, Table
from goalmart.sources.parquet_stream import stream_parquet
from goalmart.streaming.runner import finish, start

ARRIVALS = Table("corpus", "arrivals", appended=True)
LOCATOR_COLUMNS = ["file", "row"]

_WHITESPACE = " \t\n\x0b\x0c\r"
_DUPLICATES_PER_CHUNK = 256
_FILE_GROUPS = 1 << 14
# A one-off stream does not need to keep each partition's state store loaded, so free the memory for later jobs.
_UNLOAD_STATE_STORE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


@dataclass(frozen=True)
class DocumentFiles:
    """A Parquet file or directory of documents. Files may be added, but must not be modified or deleted."""

    spark: SparkSession
    path: str
    id_col: str = "doc_id"
    text_col: str = "text"

    def _located(self, df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            metadata.file_path.alias("file"),
            metadata.row_index.alias("row"),
            F.col(self.id_col).alias("doc_id"),
            text_or_empty(self.text_col).alias("text"),
        )

    def _schema(self) -> str:
        docs = self.spark.read.parquet(self.path, recursiveFileLookup=True)
        return docs.select(self.id_col, self.text_col).schema.toDDL()

    def stream(self, files_per_batch: int | None) -> DataFrame:
        return self._located(
            stream_parquet(self.spark, self.path, self._schema(), files_per_batch)
        )

    def fetch(self, locators: LookupTable) -> DataFrame:
        """Join each row of `locators` to the `text` it references.

        Files are hashed into a fixed number of buckets, and only the referenced buckets are scanned. A small
        batch therefore reads few files, and the filter stays small regardless of the file count.
        """
        bucket = F.pmod(F.xxhash64("file"), F.lit(_FILE_GROUPS))
        bucket_ids = [
            bucket_id
            for (bucket_id,) in gathered(
                locators.rows.select(bucket).distinct()
            ).collect()
        ]
        docs = self._located(
            self.spark.read.schema(self._schema()).parquet(
                self.path, recursiveFileLookup=True
            )
        )
        return locators.join(
            docs.where(bucket.isin(bucket_ids)).drop("doc_id"), may_be_skewed=False
        )


def normalize_text(text: Column) -> Column:
    for character in _WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _negated_length() -> Column:
    return (-F.col("n_chars")).alias("shortness")


def _find_hash_collisions(
    hits: DataFrame, source: DocumentFiles, scratch: Workspace
) -> LookupTable:
    """Map locators to normalized text (`variant`) for hits that differ from the first text with their digest."""
    # Salt each digest into chunks to avoid skew, and replicate the first text once per chunk for comparison.
    num_chunks = F.ceil(F.col("seen") / _DUPLICATES_PER_CHUNK)
    salted = hits.withColumn("piece", F.pmod(F.xxhash64(*LOCATOR_COLUMNS), num_chunks))
    candidates = salted.select(
        *LOCATOR_COLUMNS, "digest", "piece", F.lit(False).alias("is_first")
    )
    first_seen = salted.select(
        "first.file", "first.row", "digest", "piece", F.lit(True)
    ).distinct()
    fetched = source.fetch(
        LookupTable(
            candidates.union(first_seen), LOCATOR_COLUMNS, "wanted-texts", scratch
        )
    )

    normalized = fetched.withColumn("variant", normalize_text(F.col("text"))).drop(
        "text"
    )
    first_text = F.max(F.when(F.col("is_first"), F.col("variant"))).over(
        Window.partitionBy("digest", "piece")
    )
    collisions = normalized.withColumn(
        "is_equal", F.col("variant").eqNullSafe(first_text)
    ).where("NOT is_equal")
    return LookupTable(
        collisions.select(*LOCATOR_COLUMNS, "variant"),
        LOCATOR_COLUMNS,
        "collisions",
        scratch,
    )


def start_deduplication(
    source: DocumentFiles,
    lake: Lake,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    digest: Callable[[Column], Column] = digest_of,
) -> StreamingQuery:
    """Start logging source documents to `ARRIVALS`. Without a `trigger_interval`, process available data and stop.

    Each logged row has its locator, `doc_id`, `n_chars`, `digest`, `first_id` (the first document with that digest)
    and `is_copy`, which is true if it duplicates that first text. `variant` is null unless the texts differ.
    Restarting on the same lake resumes from the checkpoint without logging any row twice.
    """
    hashed = source.stream(files_per_batch).select(
        *LOCATOR_COLUMNS,
        "doc_id",
        F.length("text").alias("n_chars"),
        digest(normalize_text(F.col("text"))).alias("digest")
    )
    # Both branches below reuse this shuffle of narrow rows, so each text is read and hashed once.
    arrivals = gathered(hashed.repartition(*LOCATOR_COLUMNS))
    timestamped = arrivals.withColumn("batch_time", F.current_timestamp())
    sort_key = F.struct("batch_time", _negated_length(), "doc_id", *LOCATOR_COLUMNS)
    # Partial aggregation combines a hot key's rows before the shuffle; a per-key state function would get them all.
    state = timestamped.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("seen")
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with workspace(lake.spark) as scratch:
            combined = scratch.store(batch, "arrivals-and-state")
            scratch.fit_to(combined.where("seen IS NULL").count())
            repeated = LookupTable(
                combined.where("seen > 1").select(*state.columns),
                ["digest"],
                "repeated-digests",
                scratch,
            )
            matched = repeated.join(
                combined.where("seen IS NULL").select(*arrivals.columns), "left"
            )
            is_hit = F.isnotnull("first") & (
                F.struct(*LOCATOR_COLUMNS) != F.struct("first.file", "first.row")
            )
            verified = _find_hash_collisions(
                matched.where(is_hit), source, scratch
            ).join(matched, "left", may_be_skewed=False)
            output_columns = {
                "first_id": F.nvl2("first", "first.doc_id", "doc_id"),
                "is_copy": is_hit & F.isnull("variant"),
            }
            lake.append_once(
                ARRIVALS,
                verified.withColumns(output_columns).drop("first", "seen"),
                batch_name,
            )

    return start(
        arrivals.unionByName(state, allowMissingColumns=True),
        lake,
        ARRIVALS,
        write_batch,
        trigger_interval,
    )


def copy_groups(arrivals: DataFrame) -> DataFrame:
    """Annotate logged rows with their duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Exactly one row per group is kept: the longest in code points, with ties broken by smallest id (nulls last)
    and then by locator. Null text is treated as empty. The result does not depend on batch boundaries.
    """
    keyed = arrivals.withColumn("text_key", F.struct("digest", "variant"))
    sort_key = F.struct(
        _negated_length(),
        F.isnull("doc_id").alias("is_nameless"),
        "doc_id",
        *LOCATOR_COLUMNS
    )
    group_stats = keyed.groupBy("text_key").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("copies")
    )
    groups = LookupTable(
        gathered(group_stats.where("copies > 1")), ["text_key"], "copy-groups"
    )
    canonical = F.coalesce("keeper", sort_key)
    output_columns = {
        "keep_id": canonical.doc_id,
        "group_size": F.coalesce("copies", F.lit(1)),
        "kept": canonical == sort_key,
    }
    return (
        groups.join(keyed, "left")
        .withColumns(output_columns)
        .select(*arrivals.columns, *output_columns)
    )


def deduplicate_files(source: DocumentFiles) -> DataFrame:
    """Run the stream once over the source's current files with fresh state and return the `copy_groups`."""
    lake = Lake.scratch(source.spark)
    with default_settings(source.spark, _UNLOAD_STATE_STORE_CONF):
        query = start_deduplication(source, lake)
    finish(query)
    return copy_groups(lake.read(ARRIVALS))


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `copy_groups` keeps, unchanged. Input columns may have any name.

    Locators refer to files, so the rows are first written to scratch space.
    """
    spark = docs.sparkSession
    temp_cols = temp_column_names(docs)
    path = scratch_path(spark, "documents")
    docs.toDF(*temp_cols).write.parquet(path)
    staged_cols = (temp_cols[docs.columns.index(name)] for name in (id_col, text_col))
    groups = deduplicate_files(DocumentFiles(spark, path, *staged_cols))
    duplicates = LookupTable(
        groups.where("NOT kept").select(*LOCATOR_COLUMNS, "kept"),
        LOCATOR_COLUMNS,
        "dropped-copies",
    )
    staged = spark.read.parquet(path).selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS `row`"
    )
    deduplicated = duplicates.join(staged, "left", may_be_skewed=False).where(
        "kept IS NULL"
    )
    return deduplicated.select(*temp_cols).toDF(*docs.columns)
