"""Streaming source for Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from goalmart.session import get_parallelism

_BYTES_PER_TASK = 128 * 1024**2

# By default Spark silently skips files over a week older than the newest it has seen, which can drop restored files.
_MAX_FILE_AGE = "365000d"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or all files under a folder, as a stream.

    By default each micro-batch reads about one split per task, so a large backlog is processed in
    batches that fit the cluster and are committed separately.
    """
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": get_parallelism(spark) * _BYTES_PER_TASK}
    # The file source only accepts folders and globs. A glob with a single alternative also matches a file.
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **rate_limit
    )
    return reader.parquet(f"{parent}{slash}{{{name}}}")
